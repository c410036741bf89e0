"""Near-duplicate clustering using weighted MinHash LSH over TF-IDF shingles.

1. Compute shingle weights and MinHash signatures (``shingles``, ``weighted_minhash``). Two texts
   are candidates if they share a band key, and get an edge if their exact weighted Jaccard
   similarity meets the threshold. Clusters are the connected components of this graph.
2. Assign each text a ``home``: the text with the lowest mean IDF in any of its buckets. Texts with
   the same home are partitioned into bounded-size *cells*, and each cell is verified in one task
   along with its home. This clusters highly similar texts in linear time at any cluster size.
3. For buckets that still span multiple clusters, compare their members in one task per pair of
   cells. Every candidate pair is therefore either verified or already connected.
4. Templated pages create large buckets of false positives. Near duplicates must also share one of
   their rarest shingles (prefix filtering), so those shingles replace such buckets without losing
   any edges.

Tasks return only the label merges they found. Text pairs are never materialized as rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    every,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from pulselake.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    text_or_empty,
)
from pulselake.llm.components import relabel_by_component
from pulselake.llm.lookup import Lookup, materialize
from pulselake.llm.shingles import (
    BLOCK_BYTES,
    FAN_IN,
    ShingleBlock,
    damped_idf,
    map_blocks,
)
from pulselake.llm.weighted_minhash import band_keys, weighted_samples
from pulselake.plans.reuse import checkpointed

_SKETCH_SCHEMA = (
    "digest string, node long, size long, rarity double, weight double, shared_weight double,"
    " bands array<long>, ids array<long>, weights array<float>, rarest array<long>, rivals long"
)

# Prevents float32 rounding error from dropping a pair that is exactly at the threshold.
_TOLERANCE = 1e-6

# Minimum shingle count used when sizing a text, which bounds the number of texts in a cell.
_MIN_SIZE = 256


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity settings and per-task size limits for near-duplicate detection.

    Shingle weights are ``(1 + ln count) * idf``, so a heavily repeated line cannot make two
    different texts look similar. With 40 bands of 5 samples, the LSH false negative rate is one in
    eight million at similarity 0.8, and lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    samples_per_band: int = 5
    idf: Callable[[int, np.ndarray], np.ndarray] = damped_idf
    block_bytes: int = BLOCK_BYTES
    fan_in: int = FAN_IN
    cell_shingles: int = 400_000


def find_near_duplicates(
    docs: DataFrame,
    rule: NearDedupConfig = NearDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each input row.

    ``class_id`` is the smallest document id in the cluster, and is null only if all its ids are.
    Identical texts always share a cluster and count once toward document frequencies, so duplicate
    rows do not affect weights. Null text is treated as empty. Texts without words have no near
    duplicates, texts shorter than a shingle form a single shingle, and long texts are not
    truncated. In scripts without spaces, each character is a word. Empty input returns no rows.
    """
    members, clusters = _find_duplicate_clusters(docs, rule, id_column, text_column)
    return clusters.join(members, "digest", "left", spread_by="doc_id").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
    )


def drop_near_copies(
    docs: DataFrame,
    rule: NearDedupConfig = NearDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unmodified row, with the smallest id, per ``find_near_duplicates`` cluster.

    Rows to drop are selected by id and digest, so few of the retained texts are shuffled.
    """
    members, clusters = _find_duplicate_clusters(docs, rule, id_column, text_column)
    is_canonical = col("doc_id").eqNullSafe(col("class_id")) & col("is_first_text")
    key_counts = materialize(
        clusters.join(members, "digest", spread_by="doc_id")
        .groupBy(
            struct("digest", "doc_id").alias("row"), is_canonical.alias("is_first")
        )
        .count()
    )
    row_key = struct(_digest(text_column), col(id_column).alias("doc_id"))
    keyed_docs = docs.select(row_key.alias("row"), struct("*").alias("doc"))
    duplicate_keys = Lookup(
        key_counts.filter("NOT is_first OR count > 1").select("row")
    )
    deduplicated = duplicate_keys.excluded_from(keyed_docs, "row")
    repeated_canonical_keys = Lookup(
        key_counts.filter("is_first AND count > 1").select("row")
    )
    if repeated_canonical_keys.size:
        canonical_docs = repeated_canonical_keys.narrowed(
            keyed_docs, "row"
        ).dropDuplicates(["row"])
        deduplicated = deduplicated.unionByName(
            repeated_canonical_keys.join(canonical_docs, "row", "left_semi")
        )
    return deduplicated.select("doc.*")


def _digest(text_column: str) -> Column:
    return sha2(text_or_empty(text_column), 256).substr(1, 32).alias("digest")


def _find_duplicate_clusters(
    docs: DataFrame, rule: NearDedupConfig, id_column: str, text_column: str
) -> tuple[DataFrame, Lookup]:
    """Return each row's id and digest, plus a lookup of multi-row clusters keyed by digest."""
    text = make_valid_utf8(text_or_empty(text_column))
    rows = docs.select(
        col(id_column).alias("doc_id"), _digest(text_column), text.alias("text")
    )
    members = checkpointed(
        rows.select("doc_id", "digest", octet_length("text").alias("bytes"))
    )
    text_stats = members.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("rows"),
        F.max("bytes").alias("bytes"),
    )
    n_texts, total_bytes = text_stats.agg(count("*"), F.sum("bytes")).first()
    sketches = checkpointed(
        map_blocks(
            rows.select("digest", "text"),
            total_bytes or 0,
            rule.shingle_words,
            partial(_compute_sketches, rule, n_texts),
            _SKETCH_SCHEMA,
            rule.block_bytes,
            rule.fan_in,
        )
    )
    labels = _label_components(sketches, rule).select("digest", "label")
    clustered_texts = checkpointed(
        text_stats.join(labels.hint("merge"), "digest", "left")
        .filter(col("label").isNotNull() | (col("rows") > 1))
        .withColumn("class", coalesce(col("label").cast("string"), "digest"))
    )
    canonical = F.min(struct(col("doc_id").isNull(), "doc_id", "digest"))
    clusters = Lookup(
        clustered_texts.groupBy("class")
        .agg(canonical.alias("first"), F.sum("rows").alias("class_size"))
        .filter("class_size > 1")
    )
    clusters_by_digest = clusters.join(
        clustered_texts, "class", spread_by="digest"
    ).select(
        "digest",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("digest") == col("first.digest")).alias("is_first_text"),
    )
    return members, Lookup(clusters_by_digest)


def _compute_sketches(
    rule: NearDedupConfig, n_texts: int, block: ShingleBlock
) -> pa.Table:
    """Compute weighted shingles and band keys for a block's texts that may have a near duplicate.

    A text's similarity to any other is bounded by the fraction of its weight in shingles that also
    occur in other texts. This bound alone prunes most texts.
    """
    idf = rule.idf(n_texts, block.frequencies)
    weights = ((1 + np.log(block.counts)) * idf).astype(np.float32)
    starts = block.offsets[:-1]
    sizes = np.diff(block.offsets)
    total_weight = np.add.reduceat(weights, starts, dtype=np.float64)
    shared_weight = np.add.reduceat(
        weights * (block.frequencies > 1), starts, dtype=np.float64
    )
    eligible = np.flatnonzero(
        shared_weight >= (rule.threshold - _TOLERANCE) * total_weight
    )
    bands = np.empty((len(eligible), rule.bands), np.int64)
    for row, text_idx in enumerate(eligible):
        span = slice(*block.offsets[text_idx : text_idx + 2])
        samples = weighted_samples(
            block.ids[span], weights[span], rule.bands * rule.samples_per_band
        )
        bands[row] = band_keys(samples, rule.bands)
    entries = concat_ranges(starts[eligible], sizes[eligible])
    offsets = lengths_to_offsets(sizes[eligible])
    prefix_entries, prefix_offsets = _select_prefix_shingles(
        block.frequencies[entries], weights[entries], offsets, rule
    )
    prefix_entries = entries[prefix_entries]
    return pa.table(
        {
            "digest": block.digests.take(eligible),
            "node": block.number << 32 | eligible,
            "size": np.maximum(sizes[eligible], _MIN_SIZE),
            "rarity": (np.add.reduceat(idf, starts) / sizes)[eligible],
            "weight": total_weight[eligible],
            "shared_weight": shared_weight[eligible],
            "bands": to_list_array(
                bands.ravel(), np.arange(len(eligible) + 1) * rule.bands
            ),
            "ids": to_list_array(block.ids[entries].view(np.int64), offsets),
            "weights": to_list_array(weights[entries], offsets),
            "rarest": to_list_array(
                block.ids[prefix_entries].view(np.int64), prefix_offsets
            ),
            "rivals": np.diff(
                lengths_to_offsets(block.frequencies[prefix_entries] - 1)[
                    prefix_offsets
                ]
            ),
        }
    )


def _select_prefix_shingles(
    frequencies: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    rule: NearDedupConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and per-text offsets of the shingles used for prefix filtering.

    All texts sort their shingles by frequency, then id. Starting at the first shingle that two near
    duplicates share, each suffix must hold at least the threshold fraction of its text's weight.
    A text therefore shares at least one prefix shingle with each of its near duplicates.
    """
    text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((frequencies, text_idx))
    cumulative = np.concatenate([[0], np.cumsum(weights[order], dtype=np.float64)])
    suffix_weight = cumulative[offsets[1:]][text_idx] - cumulative[:-1]
    total_weight = np.diff(cumulative[offsets])[text_idx]
    in_prefix = suffix_weight >= (rule.threshold - 2 * _TOLERANCE) * total_weight
    positions = np.flatnonzero(in_prefix & (frequencies[order] > 1))
    return order[positions], np.searchsorted(positions, offsets)


def _label_components(sketches: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Assign a connected component ``label`` to each text that has a candidate match."""
    keys = checkpointed(_assign_buckets(sketches, rule.threshold - _TOLERANCE))
    nodes = _assign_cells(keys, rule.cell_shingles)

    cell_pivots = nodes.select("cell", col("home").alias("node"))
    cell_groups = nodes.select("cell", "node").union(cell_pivots).distinct()
    cell_groups = cell_groups.select(
        "node", col("cell").alias("meeting"), col("node").alias("label")
    )
    nodes = relabel_by_component(
        nodes, _verify(cell_groups, sketches, rule), spread_by="node"
    )

    unresolved = _get_unresolved_bucket_members(keys, nodes)
    nodes_to_rebucket = unresolved.filter("is_coarse").select("node")
    if not nodes_to_rebucket.isEmpty():
        prefix_keys = sketches.join(
            nodes_to_rebucket.distinct().hint("merge"), "node"
        ).select(explode("rarest").alias("bucket"), "node", "rarity", "rivals")
        unresolved = unresolved.filter("NOT is_coarse").union(
            _get_unresolved_bucket_members(checkpointed(prefix_keys), nodes)
        )
    cross_cell_groups = _get_candidate_cell_pairs(unresolved)
    return relabel_by_component(
        nodes, _verify(cross_cell_groups, sketches, rule), spread_by="node"
    )


def _assign_buckets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return a row per text and LSH bucket that may hold a near duplicate, with the bucket's pivot.

    The pivot is the text with the lowest mean IDF (``rarity``). A text's overlap with another is at
    most its shared weight, which bounds the total weight of any near duplicate. A text is pruned
    from a bucket if the bucket's minimum weight exceeds that bound.
    """
    max_match_weight = col("shared_weight") * (1 + 1 / threshold) - col("weight")
    keys = sketches.withColumn("bucket", explode("bands"))
    buckets = keys.groupBy("bucket").agg(
        count("*").alias("texts"),
        F.min("weight").alias("lightest"),
        F.min(struct("rarity", "node")).alias("pivot"),
    )
    return (
        Lookup(buckets.filter("texts > 1"))
        .join(keys, "bucket", spread_by="node")
        .filter(col("lightest") <= max_match_weight)
        .select("bucket", "node", "digest", "size", "rarity", "rivals", "pivot")
    )


def _assign_cells(keys: DataFrame, cell_shingles: int) -> DataFrame:
    """Assign each text a ``home`` pivot, a ``cell`` and a unique initial ``label``."""
    nodes = checkpointed(
        keys.groupBy("node", "digest", "size").agg(F.min("pivot")["node"].alias("home"))
    )
    oversized_groups = Lookup(
        nodes.groupBy("home")
        .agg(ceil(F.sum("size") / cell_shingles).alias("cells"))
        .filter("cells > 1")
    )
    salt = pmod(xxhash64("node"), coalesce("cells", lit(1)))
    return checkpointed(
        oversized_groups.join(nodes, "home", "left", spread_by="node").select(
            "node",
            "digest",
            "home",
            xxhash64("home", salt).alias("cell"),
            col("node").alias("label"),
        )
    )


def _get_unresolved_bucket_members(keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the members of buckets that still contain multiple labels.

    ``is_settled`` marks texts with the same label as the bucket's lowest-``rarity`` text.
    ``is_coarse`` marks buckets whose size exceeds their members' average number of prefix shingle
    matches (``rivals``).
    """
    members = keys.select("bucket", "node", "rarity", "rivals").join(
        nodes.select("node", "cell", "label").hint("merge"), "node"
    )
    unresolved_buckets = Lookup(
        members.groupBy("bucket")
        .agg(
            min_by("label", "rarity").alias("main_label"),
            (avg("rivals") < count("*")).alias("is_coarse"),
            (F.min("label") < F.max("label")).alias("is_open"),
        )
        .filter("is_open")
        .drop("is_open")
    )
    has_main_label = expr("label = main_label").alias("is_settled")
    unresolved = unresolved_buckets.join(members, "bucket", spread_by="node")
    return checkpointed(
        unresolved.select(
            "bucket", "cell", "node", "label", "is_coarse", has_main_label
        )
    )


def _get_candidate_cell_pairs(bucket_members: DataFrame) -> DataFrame:
    """Build a comparison group (``meeting``) for each pair of cells.

    Each group contains the texts that share a bucket and do not both have its main label.
    """
    cells = bucket_members.groupBy("bucket", "cell").agg(
        every("is_settled").alias("all_settled")
    )
    other_cells = cells.toDF("bucket", "other", "other_settled")
    unresolved_pairs = cells.filter(~col("all_settled")).join(
        other_cells.hint("merge"), "bucket"
    )
    pair_id = xxhash64(least("cell", "other"), greatest("cell", "other"))
    sides = array(
        struct("cell", (~col("other_settled")).alias("needs_settled")),
        struct(col("other").alias("cell"), lit(True).alias("needs_settled")),
    )
    assignments = unresolved_pairs.filter("cell != other").select(
        "bucket", pair_id.alias("meeting"), inline(sides)
    )
    return (
        bucket_members.join(assignments.distinct().hint("merge"), ["bucket", "cell"])
        .filter(col("needs_settled") | ~col("is_settled"))
        .select("node", "meeting", "label")
        .distinct()
    )


def _verify(
    comparison_groups: DataFrame, sketches: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return edges between the labels of similar texts in each comparison group (``meeting``)."""

    def find_label_merges(group: pa.Table) -> pa.Table:
        return _merge_similar(group, rule.threshold - _TOLERANCE)

    group_sketches = Lookup(comparison_groups).join_few(sketches.drop("digest"), "node")
    return group_sketches.groupBy("meeting").applyInArrow(
        find_label_merges, "a long, b long"
    )


def _merge_similar(sketches: pa.Table, threshold: float) -> pa.Table:
    """Merge the labels of similar texts and return the (old, new) label pairs.

    Texts are sorted by ascending ``rarity`` and compared to later candidates with another label.
    """
    sketches = sketches.sort_by("rarity")
    labels = sketches["label"].to_numpy().copy()
    total_weight = sketches["weight"].to_numpy()
    shared_weight = sketches["shared_weight"].to_numpy()
    bands, ids, weights = (
        sketches[name].combine_chunks().flatten().to_numpy()
        for name in ("bands", "ids", "weights")
    )
    bands = bands.reshape(len(sketches), -1)
    sizes = sketches["ids"].combine_chunks().value_lengths().to_numpy()
    starts = lengths_to_offsets(sizes)
    shingle_idx = np.unique(ids, return_inverse=True)[1]
    dense_weights = np.zeros(len(ids), np.float32)
    get_overlap_mask, lookup_costs = _build_overlap_lookup(
        sketches["rarest"].combine_chunks()
    )

    def filter_by_similarity(
        text_idx: int, candidates: np.ndarray, intersection: np.ndarray
    ) -> np.ndarray:
        return candidates[
            intersection
            >= threshold
            * (total_weight[text_idx] + total_weight[candidates] - intersection)
        ]

    for text_idx in range(len(sketches) - 1):
        candidates = (
            text_idx + 1 + np.flatnonzero(labels[text_idx + 1 :] != labels[text_idx])
        )
        candidates = filter_by_similarity(
            text_idx,
            candidates,
            np.minimum(shared_weight[candidates], shared_weight[text_idx]),
        )
        if lookup_costs[text_idx] < sizes[candidates].sum():
            candidates = candidates[get_overlap_mask(text_idx)[candidates]]
        candidates = candidates[(bands[candidates] == bands[text_idx]).any(axis=1)]
        if not len(candidates):
            continue
        span = slice(*starts[text_idx : text_idx + 2])
        candidate_entries = concat_ranges(starts[candidates], sizes[candidates])
        dense_weights[shingle_idx[span]] = weights[span]
        overlaps = np.minimum(
            dense_weights[shingle_idx[candidate_entries]], weights[candidate_entries]
        )
        dense_weights[shingle_idx[span]] = 0
        intersection = np.add.reduceat(
            overlaps, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.float64
        )
        merged_labels = np.append(
            labels[filter_by_similarity(text_idx, candidates, intersection)],
            labels[text_idx],
        )
        labels[np.isin(labels, merged_labels)] = merged_labels.min()
    old_labels, first_idx = np.unique(sketches["label"].to_numpy(), return_index=True)
    return pa.table({"a": old_labels, "b": labels[first_idx]}).filter(
        old_labels != labels[first_idx]
    )


def _build_overlap_lookup(
    rarest: pa.ListArray,
) -> tuple[Callable[[int], np.ndarray], np.ndarray]:
    """Build an inverted index of prefix shingles; return a lookup function and its cost per text.

    The function maps a text index to a boolean mask of the texts sharing a prefix shingle with it.
    """
    sizes = rarest.value_lengths().to_numpy()
    offsets = lengths_to_offsets(sizes)
    _, shingle_idx, counts = np.unique(
        rarest.flatten(), return_inverse=True, return_counts=True
    )
    postings = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(shingle_idx)]
    posting_offsets = lengths_to_offsets(counts)

    def get_overlap_mask(text_idx: int) -> np.ndarray:
        prefix = shingle_idx[offsets[text_idx] : offsets[text_idx + 1]]
        mask = np.zeros(len(sizes), bool)
        mask[postings[concat_ranges(posting_offsets[prefix], counts[prefix])]] = True
        return mask

    return get_overlap_mask, np.diff(lengths_to_offsets(counts[shingle_idx])[offsets])
