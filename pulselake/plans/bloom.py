"""Bloom filters for prefiltering a large table against a large key set without a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from pulselake.plans.reuse import checkpointed

# Each key sets 5 bits of one 64-bit word. At 12 bits per key, the false positive rate is about 1%.
BITS_PER_KEY = 12
_NUM_HASHES = 5
_WORDS_PER_BLOCK = 16
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


class GroupedBloomFilter:
    """One Bloom filter per group of ``members``, sized by the group's key count.

    The filters are built by an aggregation, stay in the JVM and are broadcast, so their total size
    is capped at ``max_bytes``. Space is allocated to the smallest groups first. A group without a
    filter matches all its rows, which costs least where most rows are members anyway. Groups must
    have low cardinality, like a table's partitions.
    """

    def __init__(
        self,
        members: DataFrame,
        group: Sequence[str],
        key: Sequence[str],
        max_bytes: int,
    ):
        self._group = xxhash64(*group).alias("_group")
        self._hash = xxhash64(*key).alias("_hash")
        num_blocks = ceil(count("*") * BITS_PER_KEY / (8 * _BLOCK_BYTES)).alias(
            "_blocks"
        )
        end_block = F.sum("_blocks").over(Window.orderBy("_blocks", "_group"))
        first_block = when(
            end_block * _BLOCK_BYTES <= max_bytes, end_block - col("_blocks")
        )
        group_sizes = members.groupBy(self._group).agg(num_blocks)
        self._layout = checkpointed(group_sizes.withColumn("_first_block", first_block))

        words = [
            bit_or(when(col("_word") == word, col("_mask")).otherwise(0))
            for word in range(_WORDS_PER_BLOCK)
        ]
        bit_positions = self._placed(members).dropna(subset=["_block"])
        self._blocks = checkpointed(
            bit_positions.groupBy("_block").agg(array(*words).alias("_words"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches on group and key."""
        probed = self._placed(df).join(broadcast(self._blocks), "_block", "left")
        masked_bits = col("_words")[col("_word")].bitwiseAND(col("_mask"))
        all_bits_set = masked_bits.eqNullSafe(col("_mask"))
        might_match = col("_blocks").isNotNull() & (
            col("_block").isNull() | all_bits_set
        )
        return probed.filter(might_match).select(df.columns), probed.filter(
            ~might_match
        ).select(df.columns)

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the block index, word index and bit mask for each row's key."""
        secondary_hash = xxhash64("_hash")
        bits = [
            _bit_mask(shiftright(secondary_hash, 6 * i)) for i in range(_NUM_HASHES)
        ]
        hashed = df.select("*", self._group, self._hash)
        return hashed.join(broadcast(self._layout), "_group", "left").withColumns(
            {
                "_block": col("_first_block") + pmod("_hash", "_blocks"),
                "_word": pmod(
                    shiftright(secondary_hash, 32), lit(_WORDS_PER_BLOCK)
                ).cast("int"),
                "_mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
            }
        )


def _bit_mask(hash_value: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), hash_value.bitwiseAND(63).cast("int")
    )
