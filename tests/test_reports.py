"""Tests for chart and insight tables against hand-computed results."""

import json
import random

from pulselake.jobs.dashboard import publish_insights
from pulselake.operators import charts, insights, series
from pulselake.queries.charts import dashboard_detail
from pulselake.sources.tables import USER_ANALYTICS
from tests.support import (
    NOW,
    TODAY,
    days_ago,
    frame,
    observations,
    make_reading,
    collect_sorted_tuples,
)


def make_user_analytics_df(spark, *documents):
    rows = [
        (user_id, "biometric", "week", days_ago(7), TODAY, json.dumps(document), NOW)
        for user_id, document in enumerate(documents)
    ]
    return frame(spark, USER_ANALYTICS, rows)


def test_day_with_1_to_79_intervals_is_partial(spark):
    sizes = (0, 1, 79, 80)
    count_rows = [
        make_reading("steps.count", {"count": 100}, user=size) for size in sizes
    ]
    item_rows = [
        make_reading(f"steps.item_{i}", {"steps": 2}, user=n)
        for n in sizes
        for i in range(n)
    ]
    daily_df = series.reconcile_daily_steps(
        observations(spark, *count_rows, *item_rows)
    )
    assert collect_sorted_tuples(
        daily_df, "interval_count", "steps", "data_status"
    ) == [
        (0, 100, "Complete Data"),
        (1, 100, "Partial Data"),
        (79, 158, "Partial Data"),
        (80, 160, "Complete Data"),
    ]


def test_chart_points_select_fields_by_key_presence_and_preserve_zeros(spark):
    observations_df = observations(
        spark,
        make_reading("stress.a", {"avgStressLevel": 30, "overallStressLevel": 0}),
        make_reading("stress.b", {"avgStressLevel": 30, "overallStressLevel": None}),
        make_reading("maxStress", '"88"', data_type="stress"),
        make_reading("sleep.a", {"sleepTimeSeconds": "n/a", "hrvStatus": "low"}),
        make_reading("spo2.a", "true"),
    )
    assert collect_sorted_tuples(
        series.chart_points(observations_df), "series_name", "point_value"
    ) == [
        ("hrvStatus", 3),
        ("maxStress", 88),
        ("spo2.a.value", 1),
        ("stress_level", 0),
    ]


def test_detail_page_shows_earliest_three_series(spark):
    first_days = {"z": "01", "b": "02", "a": "02", "c": "03"}
    rows = [
        make_reading(f"spo2.{name}", 1, f"2025-06-{day}")
        for name, day in first_days.items()
    ]
    detail_df = charts.build_detail(series.chart_points(observations(spark, *rows)))
    expected = [(1, "spo2.z.value"), (2, "spo2.a.value"), (3, "spo2.b.value")]
    assert collect_sorted_tuples(detail_df, "series_rank", "series_name") == expected


def test_detail_page_filters_by_range_type_and_series(spark, sample):
    detail_df = dashboard_detail(
        spark, sample, days=7, data_type="hrv", selected=["hrvReading"]
    )
    assert collect_sorted_tuples(
        detail_df.select("data_type", "series_name").distinct()
    ) == [("hrv", "hrvReading")]
    assert min(collect_sorted_tuples(detail_df, "obs_date")) >= (days_ago(7),)


def test_kpis_round_exact_double_half_to_even(spark):
    rng = random.Random(3)
    values = [
        6.25,
        6.75,
        0.05,
        0.35,
        -0.04,
        *(rng.randrange(10**6) / 20 for _ in range(200)),
    ]
    analytics_df = make_user_analytics_df(
        spark, *[{"avg_steps": v, "avg_sleep_duration": v} for v in values]
    )
    kpis_df = insights.key_figures(insights.with_members(analytics_df)).dropna()
    actual = [
        text
        for *_, text in collect_sorted_tuples(kpis_df, "user_id", "kpi", "display_text")
    ]
    assert actual == [
        text for value in values for text in (f"{value:.1f} hrs", f"{int(value):,}")
    ]


def test_republishing_overwrites_tables_and_preserves_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep")
    publish_insights(
        make_user_analytics_df(spark, {"steps_pct_change": 5}, {"avg_steps": 1}),
        str(tmp_path),
    )
    tables = publish_insights(
        make_user_analytics_df(spark, ["not an object"]), str(tmp_path)
    )
    assert (
        collect_sorted_tuples(tables["kpi_summary"], "display_text")
        == [("No data",)] * 8
    )
    assert tables["pct_change_table"].isEmpty()
    assert unrelated_file.read_text() == "keep"
