"""Test binary-code estimates against exact cosines, and deduplication against all-pairs search."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulselake.llm import embedding_dedup, queries
from pulselake.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    find_near_duplicate_vectors,
)
from pulselake.llm.queries_sql import NEAR_DUPLICATE_EMBEDDINGS
from pulselake.llm.rotation_codes import Codes, Encoder
from pulselake.llm.vector_families import find_clusters
from pulselake.llm.vectors import unit_vectors
from tests.llm.embeddings import (
    INVALID_VECTORS,
    generate_vector_at_cosine,
    make_embeddings_df,
)
from tests.support import assert_matches_sql, collect_sorted_tuples


def brute_force_deduplicate(vectors):
    """Compute the expected result for valid vectors of equal dimension, with ids starting at 0."""
    normalised = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalised @ normalised.T >= 0.95
    component_ids = np.arange(len(normalised))
    while (
        (
            propagated_ids := np.where(
                adjacency, component_ids, len(component_ids)
            ).min(axis=1)
        )
        < component_ids
    ).any():
        component_ids = propagated_ids
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], i == component_ids[i])
        for i in range(len(normalised))
    ]


def make_embedding_rows(vectors, start=0):
    return [
        (vec_id, list(map(float, vector)), vec_id % 3)
        for vec_id, vector in enumerate(vectors, start)
    ]


def encode_vectors(normalised, seed=0):
    return Codes(
        pa.table(Encoder(normalised.shape[1], np.random.default_rng(seed))(normalised))
    )


@pytest.mark.parametrize("cosine", [-0.3, 0.5, 0.95])
def test_estimates_are_unbiased(cosine):
    basis_vector = np.eye(20)[0]
    pair = np.array(
        [
            basis_vector,
            generate_vector_at_cosine(np.random.default_rng(0), basis_vector, cosine),
        ]
    )
    estimates = [
        encode_vectors(pair, seed).estimates(slice(0, 1), slice(1, 2))
        for seed in range(2000)
    ]
    assert np.mean(estimates) == pytest.approx(cosine, abs=0.007)


@pytest.mark.parametrize(("risk", "most_missed"), [(0.1, 100), (1e-6, 0)])
def test_bounds_keep_pairs_at_threshold_and_prune_dissimilar_pairs(risk, most_missed):
    rng = np.random.default_rng(1)
    base_vectors = [
        generate_vector_at_cosine(rng, vector, 1)
        for vector in rng.standard_normal((1000, 64))
    ]
    codes = encode_vectors(
        np.array(
            [
                *base_vectors,
                *(
                    generate_vector_at_cosine(rng, vector, 0.95)
                    for vector in base_vectors
                ),
            ]
        )
    )
    left_indices, right_indices = codes.may_reach(
        slice(0, 1000), slice(1000, 2000), 0.95, risk
    )
    assert np.sum(right_indices == left_indices + 1000) >= 1000 - most_missed
    assert np.sum(right_indices != left_indices + 1000) < 10


@pytest.mark.parametrize("n_vectors", [2000, 10**6, 10**11])
def test_false_negative_probability_is_bounded_at_any_table_size(n_vectors):
    bands, bits = EmbeddingDedupConfig().banding(n_vectors)
    assert n_vectors / 2**bits <= 1024
    assert (1 - (1 - np.arccos(0.95) / np.pi) ** bits) ** bands <= 0.5e-6


def test_counts_each_link_once_across_bands_tiles_and_clusters(spark, either_join):
    rng = np.random.default_rng(2)
    tight_centre, loose_centre, *base_vectors = rng.standard_normal((402, 64))
    vectors = [
        generate_vector_at_cosine(rng, tight_centre, cosine)
        for cosine in rng.uniform(0.985, 1, 400)
    ]
    vectors += [
        generate_vector_at_cosine(rng, tight_centre, cosine)
        for cosine in rng.uniform(0.93, 0.98, 60)
    ]
    vectors += [
        3 * generate_vector_at_cosine(rng, loose_centre, 0.975) for _ in range(150)
    ]
    boundary_cosines = rng.choice([0.95 - 1e-9, 0.95 + 1e-9], len(base_vectors))
    vectors += [
        *base_vectors,
        *(
            generate_vector_at_cosine(rng, *pair)
            for pair in zip(base_vectors, boundary_cosines)
        ),
    ]
    for _ in range(12):
        vectors.append(generate_vector_at_cosine(rng, vectors[-1], 0.96))
    vectors = rng.permutation([*vectors, *vectors[::9], *[base_vectors[0]] * 500])
    config = EmbeddingDedupConfig(
        bucket_vectors=64, segment_vectors=100, sample_size=500
    )
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, make_embedding_rows(vectors)), config
        )
    ) == brute_force_deduplicate(vectors)


def test_work_on_hot_cluster_is_linear_in_cluster_size(spark, monkeypatch):
    rng = np.random.default_rng(3)
    tile_row_counts = []
    original_links = embedding_dedup._links

    def spy_on_links(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(embedding_dedup, "_links", spy_on_links)
    cluster = [generate_vector_at_cosine(rng, np.ones(64), 0.999) for _ in range(3000)]
    config = EmbeddingDedupConfig(segment_vectors=50)
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, make_embedding_rows(cluster)), config
    )
    assert collect_sorted_tuples(result_df) == [
        (i, 2999, 0, i == 0) for i in range(3000)
    ]
    assert tile_row_counts == [3000 * config.banding(3000)[0]]


def test_finds_clusters_too_small_for_uniform_sampling_alongside_hot_cluster(spark):
    rng = np.random.default_rng(5)
    cluster_sizes = [10_000, 300, 300]
    centres = rng.standard_normal((len(cluster_sizes), 64))
    members = [
        generate_vector_at_cosine(rng, centre, 0.995)
        for centre in np.repeat(centres, cluster_sizes, axis=0)
    ]
    normalised = unit_vectors(np.array([*members, *rng.standard_normal((20_000, 64))]))
    nodes_df = spark.createDataFrame(
        pa.table({"node": range(len(normalised)), "vector": list(normalised)})
    )
    clusters = find_clusters(
        nodes_df, len(normalised), 0.95, family_vectors=256, sample_size=64, passes=3
    )
    *cluster_labels, noise_labels = map(
        set, np.split(clusters.labels(normalised), np.cumsum(cluster_sizes))
    )
    assert [len(labels) for labels in cluster_labels] == [1, 1, 1]
    assert noise_labels == {0} and len(noise_labels.union(*cluster_labels)) == 4


def test_handles_edge_case_rows(spark):
    isolated_vectors = [*INVALID_VECTORS, [], [0.0, -0.0]] * 2 + [
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [(100 + i, vector, None) for i, vector in enumerate(isolated_vectors)]
    rows += [(3, [1.0, 1.0], 0), (3, [1.0, 1.0], 0), (None, [1e300, 1e300], 1)]
    rows += [
        (5, [1e-310, 1e-310], 2),
        (None, [7.0], 0),
        (8, [1.0] * 1000, 0),
        (9, [2.0] * 1000, 0),
    ]
    # This pair's cosine similarity is exactly 19 / 20, the threshold.
    rows += [(10, [1.0, 0.0, 0.0, 0.0, 0.0], 0), (11, [19.0, 6.0, 1.0, 1.0, 1.0], 0)]
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows))
    ) == [
        *[(3, 3, 3, True)] * 2,
        (5, 3, 3, False),
        *[(8, 1, 8, True), (9, 1, 8, False), (10, 1, 10, True), (11, 1, 10, False)],
        *[(100 + i, 0, 100 + i, True) for i in range(len(isolated_vectors))],
        (None, 0, None, True),
        (None, 3, 3, False),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_report_matches_sql(spark, sample, tmp_path):
    rng = np.random.default_rng(4)
    sample_vectors = np.array(
        pq.read_table(f"{sample}/embeddings.parquet")["embedding"].to_pylist()
    )
    similar_vectors = [
        generate_vector_at_cosine(rng, sample_vectors[i % 40], rng.uniform(0.93, 1))
        for i in range(200)
    ]
    rows = make_embedding_rows([*sample_vectors, *similar_vectors]) + [
        (-1 - i, vector, 0) for i, vector in enumerate(INVALID_VECTORS)
    ]
    make_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    report_df = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert_matches_sql(report_df, str(tmp_path), NEAR_DUPLICATE_EMBEDDINGS)
