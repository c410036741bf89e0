"""Detect and remove benchmark contamination in training documents, using an FM-index per shard.

Each task splits its documents into shards of a few megabytes and builds a word-level index of each.
Benchmark phrases (word n-grams) are matched by backward search and located through the sampled
suffix array. Overlapping or adjacent matches are merged into removal spans. Documents are scanned
once and never shuffled. The phrases are stored in the shared scratch directory, in blocks of about
``block_bytes`` of text, and a task searches each index one block at a time.
"""

from collections.abc import Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from pulselake.llm.batches import (
    SLICE_BYTES,
    from_buffers,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    text_or_empty,
)
from pulselake.llm.fm_index import ABSENT, FmIndex
from pulselake.llm.locations import arrow_uri
from pulselake.llm.words import Words, vocabulary_indices
from pulselake.plans.reuse import new_scratch_path
from pulselake.sources import files

WINDOW_WORDS = 10
BLOCK_BYTES = 4 << 20

_SPANS_SCHEMA = "array<struct<start:long,end:long,first_word:long,n_words:long>>"
_FINDINGS_SCHEMA = f"struct<n_words:long,n_hit:long,spans:{_SPANS_SCHEMA},item_ids:array<string>,rest:string>"
_BLOCK_SCHEMA = (
    "item_ids array<string>, vocabulary array<string>, phrases array<int>, items array<long>,"
    " item_offsets array<long>, block long"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each input row.

    ``benchmark`` has the columns ``item_id`` and ``text``. An item's phrases are its n-grams of
    ``window_words`` words, or the whole item if it is shorter and has at least one word. ``n_hit``
    counts the document's words covered by a match, ``spans`` holds the merged matches, and
    ``item_ids`` holds the distinct ids of the matched items, sorted as strings.

    A null text has no words. An item with a null id counts towards matches but is omitted from
    ``item_ids``. Null document ids and duplicate rows are preserved, an empty benchmark matches
    nothing, and empty input returns no rows. Supported options are ``text_column``,
    ``window_words``, ``block_bytes`` and ``shard_bytes``.
    """
    return _search(docs, benchmark, **options).select(
        col("doc")[id_column].alias("doc_id"),
        "found.n_words",
        "found.n_hit",
        "found.spans",
        array_sort(array_distinct("found.item_ids")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows that contain no benchmark phrase, with all columns unchanged."""
    return _search(docs, benchmark, **options).filter("found.n_hit = 0").select("doc.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Return all rows with contaminated spans removed from the text. Null texts stay null."""
    results = _search(docs, benchmark, text_column, with_rest=True, **options)
    cleaned_doc = col("doc").withField(text_column, col("found.rest"))
    doc = when(col("found.n_hit") > 0, cleaned_doc).otherwise(col("doc"))
    return results.select(doc.alias("doc")).select("doc.*")


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SLICE_BYTES,
    with_rest: bool = False,
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its benchmark matches in ``found``."""
    block_uris = _write_blocks(benchmark, window_words, block_bytes)
    searcher_factory = partial(_ShardSearch, block_uris, window_words, with_rest)
    findings = map_texts(
        searcher_factory, _FINDINGS_SCHEMA, text_column, slice_bytes=shard_bytes
    )
    return docs.select(struct("*").alias("doc"), findings.alias("found"))


def _write_blocks(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> list[str]:
    """Hash-partition distinct items into blocks, write their phrases and return the file URIs."""

    def extract_block(block: pa.Table) -> pa.Table:
        return _extract_phrases(block, window_words)

    spark = benchmark.sparkSession
    scratch_dir = new_scratch_path(benchmark.sparkSession)
    items = benchmark.select(
        col("item_id").cast("string"),
        make_valid_utf8(text_or_empty("text")).alias("text"),
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    block_id = pmod(xxhash64("item_id", "text"), lit(1 + total_bytes // block_bytes))
    blocks = (
        items.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(extract_block, _BLOCK_SCHEMA)
    )
    blocks.write.parquet(scratch_dir, partitionBy="block")
    return [
        arrow_uri(spark, file)
        for file in files.find(spark, f"{scratch_dir}/block=*/*.parquet")
    ]


def _extract_phrases(items: pa.Table, window_words: int) -> pa.Table:
    """Return one row with a block's distinct phrases and a phrase-to-item inverted index."""
    item_ids = items["item_id"].combine_chunks()
    words = Words(items["text"].combine_chunks())
    word_counts = np.diff(words.offsets)
    window_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window_words + 1, 1), 0
    )
    item_idx = np.repeat(np.arange(len(word_counts)), window_counts)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    windows = np.full((len(item_idx), window_words), ABSENT, np.int32)
    for column in range(window_words):
        in_bounds = word_counts[item_idx] > column
        windows[in_bounds, column] = words.codes[starts[in_bounds] + column]
    phrases, phrase_idx = np.unique(windows, axis=0, return_inverse=True)
    has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)[item_idx]
    phrase_idx, item_idx = _distinct_pairs(phrase_idx[has_id], item_idx[has_id])
    fields = {
        "item_ids": item_ids,
        "vocabulary": words.vocabulary,
        "phrases": phrases.ravel(),
        "items": item_idx,
        "item_offsets": np.searchsorted(phrase_idx, np.arange(len(phrases) + 1)),
    }
    row = {
        name: to_list_array(values, np.array([0, len(values)]))
        for name, values in fields.items()
    }
    return pa.table({**row, "block": items["block"][:1]})


class _PhraseBlock:
    """A block of phrases produced by ``_extract_phrases``, loaded from its Parquet file."""

    def __init__(self, window_words: int, uri: str):
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_input_file(path) as file:
            row = pq.ParquetFile(file).read(use_threads=False)
        self._item_ids, self._vocabulary, *int_arrays = (
            column[0].values for column in row.columns
        )
        phrases, self._items, self._item_offsets = (
            array.to_numpy() for array in int_arrays
        )
        self._phrases = phrases.reshape(-1, window_words)
        self.lengths = (self._phrases != ABSENT).sum(axis=1)

    def occurrences(
        self, words: Words, index: FmIndex
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and shard position of every match."""
        codes = vocabulary_indices(self._vocabulary, words.vocabulary)
        symbols = np.where(codes < 0, ABSENT, codes + len(words.offsets) - 1).astype(
            np.int32
        )
        first_rows, counts = index.search(symbols[self._phrases], self.lengths)
        return np.repeat(np.arange(len(counts)), counts), index.locate(
            concat_ranges(first_rows, counts)
        )

    def items_found(self, text_idx: np.ndarray, phrase_idx: np.ndarray) -> pa.Table:
        """Return ``(text, item_id)`` rows mapping each text to the benchmark items it matched."""
        text_idx, phrase_idx = _distinct_pairs(text_idx, phrase_idx)
        counts = np.diff(self._item_offsets)[phrase_idx]
        items = self._items[concat_ranges(self._item_offsets[phrase_idx], counts)]
        text_idx, item_idx = _distinct_pairs(np.repeat(text_idx, counts), items)
        return pa.table({"text": text_idx, "item_id": self._item_ids.take(item_idx)})


class _ShardSearch:
    """A callable that indexes a shard once and searches it for the phrases of every block."""

    def __init__(self, block_uris: Sequence[str], window_words: int, with_rest: bool):
        self._blocks = block_uris
        self._with_rest = with_rest
        self._read = lru_cache(maxsize=1)(partial(_PhraseBlock, window_words))

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        rows = np.arange(len(texts) + 1)
        # Concatenate the words of all texts, ending each text with a unique separator symbol.
        index = FmIndex(
            np.insert(words.codes + len(texts), words.offsets[1:], rows[:-1])
        )
        text_starts = words.offsets + rows
        starts = lengths = np.empty(0, np.int64)
        item_matches = [
            pa.table({"text": starts, "item_id": pa.array([], pa.string())})
        ]
        for block in map(self._read, self._blocks):
            phrase_idx, positions = block.occurrences(words, index)
            starts = np.append(starts, positions)
            lengths = np.append(lengths, block.lengths[phrase_idx])
            starts, lengths = _merge_intervals(starts, lengths)
            hit_text_idx = np.searchsorted(text_starts, positions, "right") - 1
            item_matches.append(block.items_found(hit_text_idx, phrase_idx))

        text_idx = np.searchsorted(text_starts, starts, "right") - 1
        byte_starts = words.starts[starts - text_idx]
        byte_ends = words.ends[starts - text_idx + lengths - 1]
        spans = to_struct_array(
            start=words.code_points(text_idx, byte_starts),
            end=words.code_points(text_idx, byte_ends),
            first_word=starts - text_starts[text_idx],
            n_words=lengths,
        )
        span_offsets = np.searchsorted(starts, text_starts)
        hit_text_idx, item_ids = pa.concat_tables(item_matches).sort_by("text").columns
        return to_struct_array(
            n_words=np.diff(words.offsets),
            n_hit=np.diff(lengths_to_offsets(lengths)[span_offsets]),
            spans=to_list_array(spans, span_offsets),
            item_ids=to_list_array(
                item_ids.combine_chunks(),
                np.searchsorted(hit_text_idx.to_numpy(), rows),
            ),
            rest=(
                _remove_byte_ranges(words, byte_starts, byte_ends)
                if self._with_rest
                else pa.nulls(len(texts), pa.string())
            ),
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.sort(np.unique(first << 32 | second)), 1 << 32)


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return the resulting starts and lengths."""
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]] - starts[is_gap[:-1]]


def _remove_byte_ranges(
    words: Words, byte_starts: np.ndarray, byte_ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte ranges removed."""
    removed_idx = concat_ranges(byte_starts, byte_ends - byte_starts)
    offsets = words.text_starts - np.searchsorted(removed_idx, words.text_starts)
    return from_buffers(np.delete(words.data, removed_idx), offsets)
