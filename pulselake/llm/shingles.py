"""TF-IDF weights of word shingles, with exact document frequencies over a whole corpus.

A corpus has about as many distinct shingles as words, so one row per shingle would be several times
its size. Instead, distinct texts are hash-partitioned into *blocks* of a few megabytes, and shingle
ids are partitioned into *ranges*. Each block emits one packed row of pre-aggregated counts per
range and receives one packed row of totals back. Even a frequent shingle is shuffled only once per
block. The number of ranges is capped at a few thousand to keep rows densely packed. When there are
too many blocks for one task per range, a tree aggregation merges the rows of each group of blocks
(the ``team`` column) and splits the range into subranges.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from pulselake.llm.batches import (
    buffers,
    from_buffers,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)
from pulselake.llm.weighted_minhash import mix64
from pulselake.llm.words import Words, insert_word_breaks

BLOCK_BYTES = 4 << 20
FAN_IN = 1 << 13

_COUNTS_SCHEMA = "range long, sender long, ids binary, counts binary"
_TOTALS_SCHEMA = "range long, sender long, totals binary"

# Frequencies are keyed on the top 56 bits of each 64-bit id. The range determines at least eight of
# those, so six bytes uniquely identify an id within its range.
_COUNTED_BITS, _SENT_BYTES = 56, 6
_MIN_RANGE_BITS, _MAX_RANGE_BITS = 8, 12
_MAX_CACHED_TEXTS = 200_000


def smooth_idf(n_texts: int, frequencies: np.ndarray) -> np.ndarray:
    """Compute the standard inverse document frequency, ``1 + ln(n / frequency)``."""
    return 1 + np.log(n_texts / frequencies)


def damped_idf(n_texts: int, frequencies: np.ndarray) -> np.ndarray:
    """Compute ``1 + ln(smooth_idf)``, which is better suited to deduplication.

    The shingles of a heavily duplicated text have high document frequencies. With ``smooth_idf``,
    one changed word can then outweigh dozens of shared ones, so the largest duplicate clusters
    are missed.
    """
    return 1 + np.log(smooth_idf(n_texts, frequencies))


@dataclass(frozen=True)
class ShingleBlock:
    """Shingles for one block of texts, with the texts sorted by digest.

    Text ``t`` has at least one entry, in the slice ``offsets[t]:offsets[t + 1]``. Each entry holds
    a shingle id, its count in that text, and its document frequency across the corpus.
    """

    number: int
    digests: pa.Array
    offsets: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    frequencies: np.ndarray


def map_blocks(
    texts: DataFrame,
    total_bytes: int,
    shingle_size: int,
    process_block: Callable[[ShingleBlock], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Partition distinct texts into blocks and apply ``process_block`` to each block's shingles.

    ``texts`` has ``digest`` and ``text`` columns, and ``total_bytes`` is the size of its distinct
    texts. Texts with no words are dropped, and those with fewer than ``shingle_size`` words form a
    single shingle. ``block_bytes`` and ``fan_in`` limit task memory without affecting frequencies.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, got {fan_in}")
    n_blocks = max(
        1 + total_bytes // block_bytes,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    range_bits = max(_range_bits_for(n_blocks // 2), _MIN_RANGE_BITS)
    blocks = (
        texts.mapInArrow(_tokenizable_texts, "digest string, text string")
        .withColumn("block", pmod(xxhash64("digest"), lit(n_blocks)))
        .repartition("block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )

    def count_block(block: pa.Table) -> pa.Table:
        return _counts_by_range(block, shingle_size, range_bits)

    def process_with_totals(block: pa.Table, totals: pa.Table) -> pa.Table:
        block = block.sort_by("digest")
        ids, text_idx, shingle_idx, counts = _compute_shingles(block, shingle_size)
        frequencies = _unpack(totals.sort_by("range")["totals"], np.int64)
        return process_block(
            ShingleBlock(
                number=block["block"][0].as_py(),
                digests=block["digest"].combine_chunks(),
                offsets=np.searchsorted(text_idx, np.arange(len(block) + 1)),
                ids=ids[shingle_idx],
                counts=counts,
                frequencies=frequencies[shingle_idx],
            )
        )

    totals = _totals(
        blocks.applyInArrow(count_block, _COUNTS_SCHEMA), n_blocks, range_bits, fan_in
    )
    return blocks.cogroup(totals.groupBy("sender")).applyInArrow(
        process_with_totals, schema
    )


def _range_bits_for(n_ranges: int) -> int:
    return min((n_ranges - 1).bit_length(), _MAX_RANGE_BITS)


def _totals(
    partials: DataFrame, n_senders: int, range_bits: int, fan_in: int
) -> DataFrame:
    """Compute totals for each row of partial counts, with at most ``fan_in`` senders per group.

    Above that limit, use tree aggregation: each group of senders merges its counts, emits them by
    subrange as a block would, and distributes the resulting totals back to its members.
    """
    if n_senders <= fan_in:
        return partials.groupBy("range").applyInArrow(
            _aggregate_range_counts, _TOTALS_SCHEMA
        )
    n_groups = math.ceil(n_senders / fan_in)
    extra_bits = min(_range_bits_for(n_groups), _COUNTED_BITS - range_bits)

    def merge_counts(rows: pa.Table) -> pa.Table:
        return _merge_group_counts(rows, range_bits, extra_bits)

    groups = partials.withColumn("team", col("sender") % n_groups).groupBy(
        "range", "team"
    )
    totals = _totals(
        groups.applyInArrow(merge_counts, _COUNTS_SCHEMA),
        n_groups,
        range_bits + extra_bits,
        fan_in,
    )
    keyed_totals = totals.withColumn("wider", shiftright("range", extra_bits))
    return groups.cogroup(keyed_totals.groupBy("wider", "sender")).applyInArrow(
        _distribute_totals, _TOTALS_SCHEMA
    )


def _tokenizable_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert word breaks and drop texts with no words, with best-effort per-task deduplication."""
    seen = set()
    for batch in batches:
        for rows in iter_slices(buffers(batch["text"])[1]):
            if len(seen) > _MAX_CACHED_TEXTS:
                seen.clear()
            digests = batch["digest"][rows].to_pylist()
            unseen = {
                digest: row for row, digest in enumerate(digests) if digest not in seen
            }
            seen.update(unseen)
            texts = batch[rows].take(np.fromiter(unseen.values(), np.int64))
            segmented = insert_word_breaks(texts["text"]).cast(pa.string())
            has_words = pc.match_substring_regex(segmented, r"[0-9a-z]|[^\0-\x7F]")
            yield pa.record_batch(
                {"digest": texts["digest"], "text": segmented}
            ).filter(has_words)


def _hash_words(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and text offsets, zero-padding short texts to ``shingle_size``."""
    words = Words(texts)
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)
    word_counts = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = hashes[words.codes]
    return padded, offsets


def _compute_shingles(block: pa.Table, shingle_size: int) -> tuple[np.ndarray, ...]:
    """Return sorted distinct shingle ids and each entry's text index, shingle index and count."""
    word_hashes, offsets = _hash_words(block["text"].combine_chunks(), shingle_size)
    window_hashes = np.ones(len(word_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        window_hashes = mix64(
            window_hashes + word_hashes[shift : shift + len(window_hashes)]
        )
    shingles_per_text = np.diff(offsets) - shingle_size + 1
    shingle_hashes = window_hashes[concat_ranges(offsets[:-1], shingles_per_text)]
    ids, shingle_idx = np.unique(shingle_hashes, return_inverse=True)
    text_idx = np.repeat(np.arange(len(shingles_per_text)), shingles_per_text)
    entries, counts = np.unique(text_idx << 32 | shingle_idx, return_counts=True)
    return ids, entries >> 32, entries & 0xFFFFFFFF, counts


def _counts_by_range(block: pa.Table, shingle_size: int, range_bits: int) -> pa.Table:
    ids, _, shingle_idx, _ = _compute_shingles(block, shingle_size)
    keys = ids >> np.uint64(64 - _COUNTED_BITS)
    counts = np.bincount(shingle_idx).astype(np.int32)
    return _pack_count_rows(block["block"][0].as_py(), keys, counts, range_bits)


def _aggregate_range_counts(partials: pa.Table) -> pa.Table:
    """Sum the partial counts in one range and return the totals for each input row."""
    _, shingle_idx, sums = _sum_counts_by_id(partials)
    return _attach_totals(partials, sums[shingle_idx])


def _merge_group_counts(
    partials: pa.Table, range_bits: int, extra_bits: int
) -> pa.Table:
    """Merge a group's partial counts for one range into one row per subrange."""
    low_bytes, _, sums = _sum_counts_by_id(partials)
    ids = low_bytes | np.uint64(
        partials["range"][0].as_py() << _COUNTED_BITS - range_bits
    )
    return _pack_count_rows(
        partials["team"][0].as_py(), ids, sums, range_bits + extra_bits
    )


def _distribute_totals(partials: pa.Table, totals: pa.Table) -> pa.Table:
    """Map the totals for a group's merged rows back to the original senders."""
    _, shingle_idx, _ = _sum_counts_by_id(partials)
    return _attach_totals(
        partials, _unpack(totals.sort_by("range")["totals"], np.int64)[shingle_idx]
    )


def _sum_counts_by_id(partials: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ids, the inverse indices, and the summed count for each id."""
    low_bytes = _unpack(partials["ids"], np.uint8).reshape(-1, _SENT_BYTES)
    input_ids = np.pad(low_bytes, ((0, 0), (0, 8 - _SENT_BYTES))).view("<u8").ravel()
    ids, shingle_idx = np.unique(input_ids, return_inverse=True)
    # Block counts are int32, while merged group counts are int64.
    counts = _unpack(partials["counts"], np.uint8)
    counts = counts.view(f"i{len(counts) // len(input_ids)}")
    return ids, shingle_idx, np.bincount(shingle_idx, counts).astype(np.int64)


def _pack_count_rows(
    sender: int, ids: np.ndarray, counts: np.ndarray, range_bits: int
) -> pa.Table:
    """Pack sorted ids and their counts into one row per non-empty range."""
    range_ids = (ids >> np.uint64(_COUNTED_BITS - range_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    offsets = np.append(starts, len(ids))
    low_bytes = ids.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_SENT_BYTES]
    return pa.table(
        {
            "range": range_ids[starts],
            "sender": np.full(len(starts), sender),
            "ids": _pack(low_bytes.ravel(), offsets * _SENT_BYTES),
            "counts": _pack(counts, offsets),
        }
    )


def _attach_totals(partials: pa.Table, totals: np.ndarray) -> pa.Table:
    """Return each row's range and sender with its totals, packed in the same order as its ids."""
    offsets = buffers(partials["ids"].combine_chunks())[1] // _SENT_BYTES
    return partials.select(["range", "sender"]).append_column(
        "totals", _pack(totals, offsets)
    )


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_buffers(values, offsets * values.itemsize, pa.binary())


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return buffers(packed.combine_chunks())[0].view(dtype)
