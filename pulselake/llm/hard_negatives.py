"""Hard negative mining for contrastive training, using exact scores of anchors against all rows.

Vectors are quantized and packed into bit planes once (``bit_planes``). Anchors and candidates are
hash-partitioned into blocks by id, regardless of label, and each pair of blocks forms a *tile* of
bounded size. Each tile returns only its top-k rows per anchor, so the cross join is never
materialized and nothing is broadcast. The first pass over the tiles finds the positives, and the
second finds the negatives in the score band below each positive.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from pulselake.llm.batches import lengths_to_offsets
from pulselake.llm.bit_planes import PackedVectors, pack, subset_sums
from pulselake.llm.lookup import materialize
from pulselake.llm.vectors import is_finite_vector, iter_matrix_batches
from pulselake.plans.ordering import keep_first_per_key

# The inner product of two vectors is bounded by the larger of their squared norms.
MAX_SCORE = 2**62

_PACKED_SCHEMA = "id long, label string, is_anchor boolean, depth int, planes binary"
_MATCHES_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, id long, score long"
)
_ANCHOR_BATCH_SIZE = 64


@dataclass(frozen=True)
class MiningConfig:
    """Per-anchor mining parameters and per-task block sizes.

    Each component ``x`` is quantized to ``floor(scale * x)``. A negative must score between
    ``min_percent`` and ``max_percent`` (inclusive) of its positive's score: lower ones are too
    easy, and higher ones are likely mislabeled positives. Block sizes do not affect the results.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    anchors_per_block: int = 16_384
    candidates_per_block: int = 65_536


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return the top negatives for each anchor-positive pair, with a 1-based ``rank``.

    The columns are ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. An anchor's positives are the top-scoring other rows with the same
    label, and negatives have a different label. Ranking is by descending score, then ascending id.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or
    if its quantized squared norm exceeds ``MAX_SCORE``. Shorter vectors, including empty ones, are
    treated as zero-padded. Rows are deduplicated by id. Other columns are ignored, and empty input
    returns no rows.
    """
    input_df = embeddings.select(
        col(id_column).cast("long").alias("id"),
        col(label_column).cast("string").alias("label"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
        col(vector_column).alias("vector"),
    )
    valid_df = input_df.dropna().filter(is_finite_vector(col("vector")))
    packed_df = valid_df.mapInArrow(
        partial(_quantize_and_pack, config.scale), _PACKED_SCHEMA
    )
    dedup_order = [desc("is_anchor"), "label", "depth", "planes"]
    candidates = materialize(keep_first_per_key(packed_df, ["id"], dedup_order))
    anchors = candidates.filter("is_anchor")
    grid = _TileGrid(candidates, config)

    null_long = lit(None).cast("long")
    full_band = _score_band(null_long, null_long, lit(-(2**63)), lit(2**63 - 1))
    positives = grid.best(
        anchors.withColumn("bands", array(full_band)), True, config.positives
    )
    one_percent = col("score").cast("decimal(19,0)") / 100
    low = ceil(one_percent * config.min_percent)
    high = floor(one_percent * config.max_percent)
    bands = collect_list(_score_band(col("id"), col("score"), low, high))
    bands_by_anchor = materialize(
        positives.groupBy("anchor_id").agg(bands).toDF("id", "bands")
    )
    anchors_with_bands = anchors.join(bands_by_anchor.hint("merge"), "id")
    return grid.best(anchors_with_bands, False, config.negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _score_band(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    """Build a struct of a positive and the inclusive score range to search for it."""
    return struct(
        positive_id.alias("positive_id"),
        positive_score.alias("positive_score"),
        low.cast("long").alias("low"),
        high.cast("long").alias("high"),
    )


def _quantize_and_pack(
    scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, vectors in iter_matrix_batches(batches):
        quantized = np.floor(scale * vectors.clip(-MAX_SCORE, MAX_SCORE))
        in_range = (quantized * quantized).sum(axis=1) <= MAX_SCORE
        if in_range.any():
            depths, planes = pack(quantized[in_range].astype(np.int64))
            yield batch.filter(in_range).append_column("depth", depths).append_column(
                "planes", planes
            )


class _TileGrid:
    """A grid of tiles that covers each anchor-candidate pair exactly once."""

    def __init__(self, candidates: DataFrame, config: MiningConfig):
        spark = candidates.sparkSession
        cores = spark.sparkContext.defaultParallelism
        n_candidates, n_anchors = candidates.agg(
            count("*"), count_if("is_anchor")
        ).first()
        self._candidates = candidates
        self._height = max(math.ceil(n_anchors / config.anchors_per_block), 1)
        self._width = max(math.ceil(n_candidates / config.candidates_per_block), 1)
        self._width = max(self._width, math.ceil(cores / self._height))
        n_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
        self._tasks = min(self._height * self._width, n_partitions)

    def best(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` candidates in each of the anchors' ``bands``, with a ``rank``."""

        def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            return _top_k_in_tile(left, right, same_label, k)

        def hash_block(n_blocks: int) -> Column:
            return pmod(xxhash64("id"), lit(n_blocks))

        def explode_blocks(n_blocks: int) -> Column:
            return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))

        anchor_tiles = self._tiles(
            anchors, hash_block(self._height), explode_blocks(self._width)
        )
        candidate_tiles = self._tiles(
            self._candidates, explode_blocks(self._height), hash_block(self._width)
        )
        window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            desc("score"), "id"
        )
        matches = anchor_tiles.cogroup(candidate_tiles).applyInArrow(
            search_tile, _MATCHES_SCHEMA
        )
        return matches.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= k
        )

    def _tiles(self, df: DataFrame, row: Column, column: Column) -> GroupedData:
        tile = col("row") * self._width + col("column")
        # Re-alias the columns, since Spark prunes those shared by both sides of a cogroup.
        tiled_df = df.toDF(*df.columns).select(
            "*", row.alias("row"), column.alias("column")
        )
        tiled_df = tiled_df.withColumns(
            {"tile": tile, "task": (tile % self._tasks).cast("int")}
        )
        # Tiles are small but compute-heavy, so assign them to partitions round-robin, not by size.
        return tiled_df.repartitionById(self._tasks, "task").groupBy("task", "tile")


def _top_k_in_tile(
    anchors: pa.Table, candidates: pa.Table, same_label: bool, k: int
) -> pa.Table:
    anchors, candidates = anchors.sort_by("label"), candidates.sort_by("id")
    all_labels = pa.concat_arrays(
        [side["label"].combine_chunks() for side in (anchors, candidates)]
    )
    anchor_labels, labels = np.split(
        all_labels.dictionary_encode().indices.to_numpy(), [len(anchors)]
    )
    anchor_ids = anchors["id"].to_numpy()
    ids = candidates["id"].to_numpy()
    band_lists = anchors["bands"].combine_chunks()
    bands = band_lists.flatten()
    band_offsets = lengths_to_offsets(band_lists.value_lengths().to_numpy())
    low = bands.field("low").to_numpy()
    high = bands.field("high").to_numpy()

    candidate_idx = np.arange(len(candidates))
    vectors = _to_packed_vectors(candidates)
    matches = np.zeros((len(bands), k, 2), np.int64)
    has_match = np.zeros((len(bands), k), bool)
    for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
        batch_slice = slice(start, start + _ANCHOR_BATCH_SIZE)
        if same_label:
            candidate_idx = np.flatnonzero(np.isin(labels, anchor_labels[batch_slice]))
            vectors = _to_packed_vectors(candidates.take(candidate_idx))
        candidate_ids = ids[candidate_idx]
        candidate_labels = labels[candidate_idx]
        lookup_tables = subset_sums(_to_packed_vectors(anchors[batch_slice]).unpack())
        for anchor, scores in enumerate(vectors.scores(lookup_tables), start):
            is_eligible = (candidate_labels == anchor_labels[anchor]) == same_label
            is_eligible &= candidate_ids != anchor_ids[anchor]
            for band in range(*band_offsets[anchor : anchor + 2]):
                in_band = np.flatnonzero(
                    is_eligible & (scores >= low[band]) & (scores <= high[band])
                )
                top_k = in_band[_top_k_indices(scores[in_band], k)]
                matches[band, : len(top_k)] = np.column_stack(
                    [candidate_ids[top_k], scores[top_k]]
                )
                has_match[band, : len(top_k)] = True

    band = has_match.nonzero()[0]
    return pa.table(
        {
            "anchor_id": np.repeat(anchor_ids, np.diff(band_offsets))[band],
            "positive_id": bands.field("positive_id").take(band),
            "positive_score": bands.field("positive_score").take(band),
            "id": matches[has_match, 0],
            "score": matches[has_match, 1],
        }
    )


def _to_packed_vectors(table: pa.Table) -> PackedVectors:
    return PackedVectors(table["depth"].to_numpy(), table["planes"].combine_chunks())


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]
