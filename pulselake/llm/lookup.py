"""Skew-aware joins to a narrow lookup table, where one key may cover a third of the large side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from pulselake.plans.bloom import GroupedBloomFilter
from pulselake.plans.reuse import new_scratch_path

BROADCAST_ROWS_SETTING = "spark.pulselake.llm.broadcastRows"
_BROADCAST_ROWS = 200_000
_NUM_SALTS = 16_384

# Keys are bucketed so that some buckets still get a Bloom filter when the total exceeds the budget.
_FILTER_BYTES, _FILTER_PARTS = 128_000_000, 64


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    Unlike a checkpoint, this also resets the plan's size estimate. Joins multiply those
    estimates, so in a chain of joins they grow until planning takes longer than execution.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Lookup:
    """A materialized, counted lookup table of a few fixed-width columns, keyed by the first."""

    def __init__(self, table: DataFrame):
        self.table = materialize(table)
        self.size = self.table.count()
        threshold = table.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS)
        )
        self.is_small = self.size <= int(threshold)

    def narrowed(self, df: DataFrame, on: str) -> DataFrame:
        """Filter ``df`` to keys in the table without a shuffle, allowing a few false positives."""
        if self.is_small:
            return self.join(df, on, "left_semi")
        return self._filtered(df, on)[0]

    def excluded_from(self, df: DataFrame, on: str) -> DataFrame:
        """Anti-join ``df`` against the table, shuffling only the rows that might match."""
        if self.is_small:
            return self.join(df, on, "left_anti")
        candidates_df, unmatched_df = self._filtered(df, on)
        return self.join(candidates_df, on, "left_anti").unionByName(unmatched_df)

    def join_few(self, df: DataFrame, on: str) -> DataFrame:
        """Run an inner :meth:`join`, prefiltering ``df`` to avoid shuffling wide unmatched rows."""
        return self.join(df if self.is_small else self.narrowed(df, on), on)

    def join(
        self, df: DataFrame, on: str, how: str = "inner", spread_by: str | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table, using its column ``on`` as the join key.

        The table is broadcast only if its row count is within the session's threshold. Otherwise
        both sides are shuffled. If ``df`` may have hot keys, set ``spread_by`` to a column that
        varies within a key: ``df`` is salted by that column, and each lookup row is replicated
        only to the salts that occur for its key.
        """
        table = self.table.toDF(on, *self.table.columns[1:])
        if self.is_small:
            return df.join(broadcast(table), on, how)
        if spread_by is None:
            return df.join(table.hint("merge"), on, how)
        salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
        replicated_df = (
            salted_df.select(on, "_salt").distinct().join(table.hint("merge"), on)
        )
        return salted_df.join(replicated_df.hint("merge"), [on, "_salt"], how).drop(
            "_salt"
        )

    def _filtered(self, df: DataFrame, on: str) -> list[DataFrame]:
        """Split ``df`` into possible matches and definite non-matches using a Bloom filter."""
        bucket = pmod(F.hash(on), lit(_FILTER_PARTS)).alias("_part")
        keys_df = self.table.toDF(on, *self.table.columns[1:]).select(on, bucket)
        bloom_filter = GroupedBloomFilter(keys_df, ["_part"], [on], _FILTER_BYTES)
        return [
            split_df.drop("_part")
            for split_df in bloom_filter.split(df.select("*", bucket))
        ]
