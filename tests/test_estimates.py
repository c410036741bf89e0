"""Tests that sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from pulselake.operators import coverage, rollups
from pulselake.queries.quality import approx_active_users
from pulselake.queries.quality_sql import EXACT_ACTIVE_USERS
from pulselake.queries.statistics import approx_metric_norms
from pulselake.queries.statistics_sql import MONTHLY_VALUES
from pulselake.queries.time_series import approx_heart_rate_percentiles
from pulselake.queries.time_series_sql import HEART_RATES_BY_USER
from tests.support import (
    observations,
    make_reading,
    collect_dicts,
    run_duckdb,
    collect_sorted_tuples,
)


def query_exact_rows(snapshot, statement):
    return sorted(
        tuple(row.values()) for row in run_duckdb(snapshot, statement).to_pylist()
    )


@pytest.mark.parametrize(
    ("query", "statement", "fractions"),
    [
        (approx_heart_rate_percentiles, HEART_RATES_BY_USER, (0.05, 0.5, 0.95)),
        (approx_metric_norms, MONTHLY_VALUES, (0.05, 0.25, 0.5, 0.75, 0.95)),
    ],
    ids=["heart rates", "norms"],
)
def test_percentile_rank_error_is_within_one_percent(
    spark, awkward, query, statement, fractions
):
    row_pairs = zip(
        collect_sorted_tuples(query(spark, awkward)),
        query_exact_rows(awkward, statement),
        strict=True,
    )
    for row, (*key, values) in row_pairs:
        values = np.array(values)
        assert row[: -len(fractions)] == (*key, len(values))
        for fraction, estimate in zip(fractions, row[-len(fractions) :]):
            assert estimate in values
            assert (values < estimate).mean() <= fraction + 0.01
            assert (values <= estimate).mean() >= fraction - 0.01


def test_percentiles_exclude_users_with_only_unparseable_heart_rates(spark):
    values = {1: {"value": "n/a"}, 2: {"value": 60}}
    rows = [
        make_reading("heart_rate.heartRate", value, user=user)
        for user, value in values.items()
    ]
    percentiles_df = rollups.heart_rate_percentiles(observations(spark, *rows))
    assert collect_sorted_tuples(percentiles_df) == [(2, 1, 60, 60, 60)]


def test_active_user_estimates_are_close_to_exact_counts(spark, awkward):
    estimates = collect_sorted_tuples(approx_active_users(spark, awkward))
    for actual, expected in zip(
        estimates, query_exact_rows(awkward, EXACT_ACTIVE_USERS), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_weekly_users_are_deduplicated_across_days_at_high_cardinality(spark):
    day = floor(col("id") / 50_000)
    observations_df = spark.range(400_000).select(
        (col("id") - day * 40_000).alias("user_id"),
        timestamp_seconds(day * 86_400).alias("ts"),
        lit("steps").alias("data_type"),
    )
    weekly_users = [
        row["weekly_users"]
        for row in collect_dicts(
            coverage.estimate_active_users(observations_df).sort("obs_date")
        )
    ]
    assert weekly_users == pytest.approx(
        [50_000 + 10_000 * min(day, 6) for day in range(8)], rel=0.03
    )
