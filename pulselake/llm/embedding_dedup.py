"""Find near-duplicate embeddings: prune pairs with binary codes, then verify by exact cosine.

1. Identical vectors are deduplicated into one *node*. Each node gets a rotated binary code
   (``rotation_codes``) and one bucket per band from random-hyperplane locality-sensitive hashing
   (LSH).
2. Only the codes are shuffled to the buckets. A pair in a bucket is a *candidate* if the confidence
   bound of its estimated cosine similarity reaches the threshold and it did not collide in an
   earlier band, so each candidate is generated only once.
3. Candidates are joined to their vectors and verified by exact cosine similarity. A task returns
   each node's link count and one node it is connected to. Pairs are never materialised as rows.

An oversized bucket is split into segments, and each pair of segments forms a *tile* processed by
one task. Large clusters of near-duplicates (``vector_families``) skip pairwise comparison: their
members are all linked, so they are only counted and compared with vectors outside the cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from pulselake.llm.batches import to_list_array
from pulselake.llm.components import relabel_by_component
from pulselake.llm.lookup import Lookup, materialize
from pulselake.llm.rotation_codes import CODE_COLUMNS, Codes, Encoder
from pulselake.llm.vector_families import VectorClusters, find_clusters
from pulselake.llm.vectors import (
    as_matrix,
    is_finite_vector,
    iter_matrix_batches,
    rescale,
    unit_vectors,
)

# Members of a cluster share a negative label. Every other node uses its node id as its label.
_SKETCH_SCHEMA = f"node long, label long, length long, keys array<int>, {CODE_COLUMNS}"
_LINKS_SCHEMA = "node long, label long, connected_label long, n_links long"
_TILE_KEY_COLUMNS = ("bucket", "first_segment", "second_segment")

_MAX_BAND_BITS = 31
_ROW_BATCH_SIZE = 256
_PRODUCT_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Similarity, recall and partitioning settings for embedding deduplication.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        miss_probability: False negative rate for a pair exactly at the threshold, independent of
            table size. It is split evenly between LSH banding and the confidence bounds. The rate
            is much lower for more similar pairs.
        bucket_vectors: Target average bucket size, which determines the bits per band. If it is
            at least the table size, there is a single bucket and every pair is estimated.
        segment_vectors: Segment size used to split oversized buckets.
        sample_size: Approximate number of vectors sampled per pass to fit cluster centres, capped
            at twice this value. Clustering is an optimisation and does not affect the links.
        family_vectors: Minimum size for a cluster to get a centre, independent of table size.
        family_passes: Maximum number of passes over the table to find more clusters.
        seed: Random seed for the rotation, rounding and hyperplanes.
    """

    threshold: float = 0.95
    miss_probability: float = 1e-6
    bucket_vectors: int = 1024
    segment_vectors: int = 4096
    sample_size: int = 2048
    family_vectors: int = 256
    family_passes: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )

    def banding(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of LSH bands and bits per band for ``n_vectors`` distinct vectors."""
        n_bits = min(
            math.ceil(math.log2(max(n_vectors / self.bucket_vectors, 1))),
            _MAX_BAND_BITS,
        )
        if not n_bits:
            return 1, 0
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** n_bits
        return (
            math.ceil(
                math.log(self.miss_probability / 2) / math.log1p(-collision_prob)
            ),
            n_bits,
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    rule: EmbeddingDedupConfig = EmbeddingDedupConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other rows whose cosine similarity to this row, in double precision, is
    at or above the threshold. ``component_id`` is the smallest id in the row's connected component,
    and is null only if all its ids are null. Rows with that id are marked ``kept``.

    A vector has no links if it is null, empty or all zeros, or has a null or non-finite element.
    Vectors of different dimensions are never linked. Duplicate rows are linked to each other.
    Other columns are ignored, and empty input returns no rows.
    """
    vector = col(vector_column)
    is_valid = is_finite_vector(vector) & (
        (array_min(vector) < 0) | (array_max(vector) > 0)
    )
    digest_parts = [xxhash64(lit(part), vector).alias(part) for part in ("low", "high")]
    hashed_df = embeddings.select(
        col(id_column).alias("vec_id"),
        when(is_valid, struct(*digest_parts)).alias("digest"),
        vector.alias("vector"),
    )
    nodes = materialize(
        hashed_df.dropna(subset=["digest"])
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            any_value("vector").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    n_nodes = nodes.count()
    cluster_args = rule.family_vectors, rule.sample_size, rule.family_passes
    clusters = find_clusters(
        nodes, n_nodes, rule.threshold, *cluster_args, seed=rule.seed
    )
    sketch_fn = partial(_compute_sketches, rule, n_nodes, clusters)
    sketches = materialize(
        nodes.select("node", "vector").mapInArrow(sketch_fn, _SKETCH_SCHEMA)
    )
    links = _links(_assign_tiles(sketches, n_nodes, rule), nodes, rule)
    component_lookup = _build_component_lookup(nodes, sketches, links)

    component_id = coalesce("component_id", "vec_id")
    return component_lookup.join(
        hashed_df.drop("vector"), "digest", "left", spread_by="vec_id"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _compute_sketches(
    rule: EmbeddingDedupConfig,
    n_nodes: int,
    clusters: VectorClusters,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_bands, n_bits = rule.banding(n_nodes)

    @cache
    def get_projections(dim: int) -> tuple[Encoder, np.ndarray]:
        rng = np.random.default_rng([rule.seed, dim])
        return Encoder(dim, rng), rng.standard_normal((dim, n_bands * n_bits))

    for batch, vectors in iter_matrix_batches(batches):
        n_rows, dim = vectors.shape
        unit_vecs, (encode, hyperplanes) = unit_vectors(vectors), get_projections(dim)
        keys = (unit_vecs @ hyperplanes >= 0).reshape(n_rows, n_bands, n_bits) @ (
            1 << np.arange(n_bits)
        )
        cluster_labels = clusters.labels(unit_vecs)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "label": np.where(
                    cluster_labels < 0, cluster_labels, batch["node"].to_numpy()
                ),
                "length": np.full(n_rows, dim),
                "keys": to_list_array(
                    keys.ravel().astype(np.int32), np.arange(n_rows + 1) * n_bands
                ),
                **encode(unit_vecs),
            }
        )


def _assign_tiles(
    sketches: DataFrame, n_nodes: int, rule: EmbeddingDedupConfig
) -> DataFrame:
    """Return one row per node and tile it belongs to, keeping only the ``keys`` of earlier bands.

    The largest cluster in an oversized bucket is assigned to the bucket's last segments, which are
    never paired with each other.
    """
    n_bands, n_bits = rule.banding(n_nodes)
    bucket = shiftleft(col("length") * n_bands + col("band"), n_bits) + col("key")
    bucketed_df = sketches.select(
        "*", posexplode("keys").alias("band", "key")
    ).withColumns({"bucket": bucket, "keys": F.slice("keys", 1, col("band"))})
    cluster_label = when(col("label") < 0, col("label")).alias("family")
    cluster_size = when(col("family").isNotNull(), col("count")).otherwise(0)
    mixed_segments = ceil((F.sum("count") - F.max(cluster_size)) / rule.segment_vectors)
    oversized_buckets = Lookup(
        bucketed_df.groupBy("bucket", cluster_label)
        .count()
        .groupBy("bucket")
        .agg(
            max_by("family", cluster_size).alias("main_family"),
            greatest(mixed_segments, lit(1)).alias("mixed_segments"),
            ceil(F.max(cluster_size) / rule.segment_vectors).alias("family_segments"),
            F.sum("count").alias("size"),
        )
        .filter(col("size") > rule.segment_vectors)
    )
    in_main_cluster = col("label") == col("main_family")
    n_mixed = coalesce("mixed_segments", lit(1))
    salt = xxhash64("node")
    segment = when(in_main_cluster, n_mixed + pmod(salt, "family_segments")).otherwise(
        pmod(salt, n_mixed)
    )
    n_tiles = when(in_main_cluster, n_mixed).otherwise(
        n_mixed + coalesce("family_segments", lit(0))
    )
    return (
        oversized_buckets.join(bucketed_df, "bucket", "left", spread_by="node")
        .withColumn("segment", segment)
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .select(
            "bucket",
            least("segment", "partner").alias("first_segment"),
            greatest("segment", "partner").alias("second_segment"),
            "segment",
            *sketches.drop("length").columns,
        )
    )


def _links(tiles: DataFrame, nodes: DataFrame, rule: EmbeddingDedupConfig) -> DataFrame:
    """Return the link count and one connected label for each linked node in each tile."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        tile, is_candidate = _sort_tile(tile), np.zeros(len(tile), bool)
        for left, right in _iter_candidate_pairs(tile, rule):
            is_candidate[left] = is_candidate[right] = True
        return tile.filter(is_candidate)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(_sort_tile(tile), rule)

    candidates = tiles.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
        filter_candidates, tiles.schema
    )
    with_vectors = candidates.join(
        nodes.select("node", "copies", "vector").hint("merge"), "node"
    )
    return materialize(
        with_vectors.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
            verify_tile, _LINKS_SCHEMA
        )
    )


def _build_component_lookup(
    nodes: DataFrame, sketches: DataFrame, links: DataFrame
) -> Lookup:
    """Build a lookup from digest to ``n_links`` and ``component_id`` for vectors with links."""
    cluster_members = sketches.filter("label < 0").select(
        "node", "label", lit(0).alias("n_links")
    )
    degrees = (
        links.drop("connected_label")
        .unionByName(cluster_members)
        .groupBy("node")
        .agg(F.min("label").alias("label"), F.sum("n_links").alias("n_links"))
    )
    linked_nodes = materialize(
        nodes.drop("vector")
        .join(degrees.hint("merge"), "node", "left")
        .filter("label IS NOT NULL OR copies > 1")
        .withColumn("label", coalesce("label", "node"))
    )
    clique_sizes = Lookup(
        linked_nodes.groupBy("label").agg(F.sum("copies").alias("clique_rows"))
    )
    with_link_counts = clique_sizes.join(
        linked_nodes, "label", spread_by="node"
    ).withColumn("n_links", coalesce("n_links", lit(0)) + col("clique_rows") - 1)
    edges = links.select(col("label").alias("a"), col("connected_label").alias("b"))
    labelled = relabel_by_component(
        with_link_counts, edges.distinct(), spread_by="node"
    )
    components = Lookup(
        labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    )
    with_component_ids = components.join(labelled, "label", spread_by="node")
    return Lookup(with_component_ids.select("digest", "n_links", "component_id"))


def _sort_tile(tile: pa.Table) -> pa.Table:
    return tile.sort_by([("segment", "ascending"), ("node", "ascending")])


def _iter_candidate_pairs(
    tile: pa.Table, rule: EmbeddingDedupConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of a sorted tile's candidate pairs in bounded batches."""
    codes = Codes(tile)
    labels = tile["label"].to_numpy()
    earlier_keys = as_matrix(tile["keys"], np.int32).T
    is_diagonal = tile["first_segment"][0] == tile["second_segment"][0]
    n_first = int(
        np.sum(tile["segment"].to_numpy() == tile["first_segment"][0].as_py())
    )
    for start in range(0, n_first, _ROW_BATCH_SIZE):
        left_slice = slice(start, min(start + _ROW_BATCH_SIZE, n_first))
        right_slice = slice(start + 1 if is_diagonal else n_first, len(tile))
        if right_slice.start == right_slice.stop:
            break
        left, right = codes.may_reach(
            left_slice, right_slice, rule.threshold, rule.miss_probability / 2
        )
        left, right = left[left < right], right[left < right]
        for keys in (labels, *earlier_keys):
            keys_differ = keys[left] != keys[right]
            left = left[keys_differ]
            right = right[keys_differ]
        yield left, right


def _verify_candidate_pairs(tile: pa.Table, rule: EmbeddingDedupConfig) -> pa.Table:
    vectors = rescale(as_matrix(tile["vector"]))
    row_counts = tile["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    batch_size = 1 + _PRODUCT_BATCH_SIZE // vectors.shape[1]
    for left_rows, right_rows in _iter_candidate_pairs(tile, rule):
        for start in range(0, len(left_rows), batch_size):
            left = left_rows[start : start + batch_size]
            right = right_rows[start : start + batch_size]
            cosines = np.vecdot(vectors[left], vectors[right]) / (
                norms[left] * norms[right]
            )
            left = left[cosines >= rule.threshold]
            right = right[cosines >= rule.threshold]
            np.add.at(n_links, left, row_counts[right])
            np.add.at(n_links, right, row_counts[left])
            _union_sets(roots, left, right)
    link_columns = {"connected_label": tile["label"].take(roots), "n_links": n_links}
    return pa.table(
        {"node": tile["node"], "label": tile["label"], **link_columns}
    ).filter(n_links > 0)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. A set's root is its smallest row index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
