"""Tests for trends, correlations, documents and scores using a hand-computed five-day example."""

import json

import pytest

from pulselake.operators import documents, ranges, scores
from pulselake.queries.statistics import recovery_and_training_scores
from tests.support import (
    TODAY,
    make_daily_metrics_df,
    frame,
    observations,
    collect_single_record,
    make_reading,
    collect_dicts,
)


@pytest.fixture(scope="module")
def week_documents(spark):
    metrics_df = make_daily_metrics_df(
        spark,
        steps=[6000, 8000, 7000, 10000, 9000],
        resting_hr=[64, 62, None, 60, 61],
        avg_hrv=[40, 50, 45, 48, 46],
        sleep_duration=[7.1] * 5,
        deep_sleep=[1.42],
        hrv_5min_low=[30, 20, None],
    )
    periods_df = frame(
        spark, "user_id bigint, time_range string", [(1, "week"), (2, "week")]
    )
    documents_df = documents.build_period_documents(
        ranges.stored_by_range(metrics_df, TODAY), periods_df
    )
    week_rows = collect_dicts(documents_df.where("time_range = 'week'"))
    return {row["user_id"]: json.loads(row["metrics_json"]) for row in week_rows}


@pytest.mark.parametrize(
    ("metric", "mean", "slope", "r_squared", "p_value", "change"),
    [
        ("steps", 8000, 800, 0.64, 0.104088, 50),
        ("resting_hr", 61.75, -1.1, 0.691429, 0.168478, -4.6875),
        ("avg_hrv", 45.8, 1, 0.176056, 0.481879, 15),
        ("sleep_duration", 7.1, 0, 0, 1, 0),
    ],
)
def test_summary_and_trend(
    week_documents, metric, mean, slope, r_squared, p_value, change
):
    document = week_documents[1]
    expected_trend = {
        "slope": slope,
        "r_squared": r_squared,
        "p_value": p_value,
        "significant": False,
    }
    assert document[f"{metric}_trend"] == pytest.approx(expected_trend, abs=1e-6)
    assert document[f"avg_{metric}"] == pytest.approx(mean)
    assert document[f"{metric}_pct_change"] == pytest.approx(change)


def test_undefined_statistics_are_omitted(week_documents):
    assert week_documents[1]["deep_sleep_ratio"] == pytest.approx(0.2)
    omitted_keys = {"deep_sleep_trend", "deep_sleep_pct_change", "avg_hrv_5min_low"}
    assert omitted_keys.isdisjoint(week_documents[1])
    assert week_documents[2] == {}


def test_correlation_matrix_is_square_symmetric_and_preserves_nulls(week_documents):
    matrix = week_documents[1]["correlations"]
    assert len(matrix) == 6
    assert all(matrix[row][col] == matrix[col][row] for row in matrix for col in matrix)
    assert (
        set(matrix["sleep_duration"].values())
        == set(matrix["deep_sleep"].values())
        == {None}
    )


def test_important_correlations_are_sorted_by_metric_name(week_documents):
    assert [
        tuple(pair.values()) for pair in week_documents[1]["important_correlations"]
    ] == [
        ("avg_hrv", "resting_hr", pytest.approx(-0.722806, abs=1e-6), "strong"),
        ("avg_hrv", "steps", pytest.approx(0.713304, abs=1e-6), "strong"),
        ("resting_hr", "steps", pytest.approx(-1), "strong"),
    ]


def test_scores_prefer_reported_activity_to_step_based_estimate(spark):
    metrics_df = make_daily_metrics_df(
        spark, steps=[6000] * 3, sleep_duration=[4, 6, 9]
    )
    activity_df = observations(
        spark,
        make_reading("stats.activeSeconds", {"activeSeconds": 1800}, "2025-06-09"),
        make_reading(
            "intensity_minutes.moderateMinutes", {"moderateMinutes": 10}, "2025-06-10"
        ),
        make_reading(
            "intensity_minutes.vigorousMinutes", {"vigorousMinutes": 25}, "2025-06-10"
        ),
    )
    week_scores = collect_single_record(
        scores.period_scores(metrics_df, activity_df, TODAY).where(
            "time_range = 'week'"
        )
    )
    assert week_scores["total_active_time"] == 60 + 30 + 35
    assert week_scores["training_load"] == pytest.approx(7 * (60 + 30 + 60) / 3)
    assert week_scores["recovery_score"] == pytest.approx((50 + 75 + 100) / 3)
    assert week_scores["fitness_trend"] is None


def test_fitness_trend_is_positive_when_resting_hr_falls_and_hrv_rises(spark):
    metrics_df = make_daily_metrics_df(
        spark, resting_hr=[63, 60, 57], avg_hrv=[45, 50, 55]
    )
    week_scores_df = scores.period_scores(metrics_df, observations(spark), TODAY).where(
        "time_range = 'week'"
    )
    assert collect_single_record(week_scores_df)["fitness_trend"] == pytest.approx(
        (10 + 20) / 2
    )


def test_scores_stay_in_range_on_edge_case_input(spark, awkward):
    scores_pdf = recovery_and_training_scores(spark, awkward).toPandas()
    assert (
        len(scores_pdf) > 100
        and not scores_pdf.duplicated(["user_id", "time_range"]).any()
    )
    assert scores_pdf["recovery_score"].dropna().between(0, 100).all()
    assert (scores_pdf[["training_load", "total_active_time"]].dropna() >= 0).all(
        axis=None
    )
