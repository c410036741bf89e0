"""Tests for lookup-table inner products and hard negative mining against brute force."""

import math
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import expr

from pulselake.llm import queries
from pulselake.llm.bit_planes import PackedVectors, pack, subset_sums
from pulselake.llm.hard_negatives import MiningConfig, mine_hard_negatives
from pulselake.llm.queries_sql import HARD_NEGATIVES
from tests.llm.embeddings import INVALID_VECTORS, make_embeddings_df
from tests.support import assert_matches_sql, collect_sorted_tuples

ANCHOR_FILTER = "vec_id % 5 = 0"


def brute_force_hard_negatives(rows):
    valid_by_id = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        if all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor in sorted(vec_id for vec_id in valid_by_id if vec_id % 5 == 0):
        anchor_vector, anchor_label = valid_by_id[anchor]
        scores = {
            candidate: sum(map(mul, anchor_vector, valid_by_id[candidate][0]))
            for candidate in valid_by_id
        }
        ranked = sorted(
            scores.keys() - {anchor},
            key=lambda candidate: (-scores[candidate], candidate),
        )
        for positive in sorted(
            [
                candidate
                for candidate in ranked
                if valid_by_id[candidate][1] == anchor_label
            ][:5]
        ):
            negatives = [
                candidate
                for candidate in ranked
                if valid_by_id[candidate][1] != anchor_label
                if 50 * scores[positive]
                <= 100 * scores[candidate]
                <= 95 * scores[positive]
            ]
            for rank, negative in enumerate(negatives[:3], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def collect_hard_negatives(spark, rows, config=MiningConfig()):
    return collect_sorted_tuples(
        mine_hard_negatives(
            make_embeddings_df(spark, rows), expr(ANCHOR_FILTER), config
        )
    )


@settings(deadline=None)
@given(st.integers(0, 20), st.sampled_from([1, 16, 128, 2**15, 2**28]), st.data())
def test_lookup_scores_match_exact_inner_products(dim, bound, data):
    vectors = data.draw(arrays(np.int64, (6, dim), elements=st.integers(-bound, bound)))
    packed = PackedVectors(*pack(vectors))
    assert (packed.unpack()[:, :dim] == vectors).all()
    assert (
        packed.scores(subset_sums(packed.unpack()[:2])) == vectors[:2] @ vectors.T
    ).all()


@pytest.mark.parametrize(
    "rule",
    [MiningConfig(), MiningConfig(anchors_per_block=30, candidates_per_block=70)],
)
def test_handles_ties_edge_cases_and_label_skew_across_block_sizes(spark, rule):
    rng = np.random.default_rng(0)
    discrete_vectors = (rng.integers(-2, 3, (300, 5)) / 4).tolist()
    gaussian_vectors = rng.standard_normal((200, 19)).tolist()
    edge_cases = [
        *INVALID_VECTORS,
        [],
        [0.0] * 5,
        [-1e-9] * 5,
        [5e5, -5e5],
        [0.01] * 5000,
    ] * 5
    vectors = [
        *discrete_vectors,
        *gaussian_vectors,
        *[discrete_vectors[0]] * 250,
        *sorted(edge_cases, key=str),
    ]
    labels = rng.choice([0, 0, 0, 1, 2, 3, -4, None], len(vectors)).tolist()
    rows = list(zip(range(-20, len(vectors)), vectors, labels))
    rows += [
        *rows[:30],
        (None, gaussian_vectors[0], 0),
        (5000, gaussian_vectors[0], 77),
    ]
    expected = list(brute_force_hard_negatives(rows))
    assert len(expected) > 1000
    assert collect_hard_negatives(spark, rows, rule) == expected


def test_score_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 96, 3: 95, 4: 50, 6: 49}
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [score / 256], int(vec_id > 1)) for vec_id, score in scores.items()),
    ]
    assert collect_hard_negatives(spark, rows) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


def test_scores_are_exact_beyond_double_precision_and_excluded_on_long_overflow(spark):
    quantized_rows = [
        (0, 2**31 - 1, 0),
        (1, 2**31 - 3, 0),
        (2, 2**30 - 1, 1),
        (3, 2**30 - 2, 1),
    ]
    rows = [(vec_id, [value / 256], label) for vec_id, value, label in quantized_rows]
    assert [row[3] for row in brute_force_hard_negatives(rows)] == [2]
    assert collect_hard_negatives(spark, [*rows, (4, [1e300], 0)]) == list(
        brute_force_hard_negatives(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, None, 0)]])
def test_tables_without_anchors(spark, rows):
    assert collect_hard_negatives(spark, rows) == []


def test_report_matches_sql(spark, sample):
    assert_matches_sql(queries.hard_negatives(spark, sample), sample, HARD_NEGATIVES)
