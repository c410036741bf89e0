"""Tests that results from stored daily metrics and batched ingest cycles match full runs."""

import json
import time
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from pulselake.jobs import analytics, daily_figures
from pulselake.operators import daily, periods, ranges, scans
from pulselake.sources import landing, tables
from pulselake.streaming.ingest import start_analytics_refresh, start_ingest_cycles
from tests.support import (
    NOW,
    assert_same_table,
    at,
    days_ago,
    delete_files,
    make_feed_row,
    frame,
    observations,
    collect_single_record,
    payload,
    make_payloads_df,
    make_reading,
    collect_sorted_tuples,
    make_users_df,
)

FEED = tables.OBSERVATION_FEED


@pytest.fixture
def parsed_days(monkeypatch):
    """Return a set that tracks the user-days parsed since it was last cleared."""
    user_days = set()
    original_observed_days = daily.observed_days

    def spy_observed_days(df, **kwargs):
        user_days.update(
            collect_sorted_tuples(scans.with_obs_date(df), "user_id", "obs_date")
        )
        return original_observed_days(df, **kwargs)

    monkeypatch.setattr(daily, "observed_days", spy_observed_days)
    return user_days


def test_batch_parses_only_changed_days_and_range_boundary_days(
    spark, warehouse, tmp_path, parsed_days
):
    history = [
        make_reading(
            "spo2.value",
            {"value": days_back + hour},
            f"{days_ago(days_back)}T{hour}:00",
            user,
        )
        for user in (1, 2)
        for days_back in (-1, 0, 1, 2, 7, 8, 30, 45, 89, 90, 91)
        for hour in (11, 13)
    ]
    history.append(make_reading("stress.stress", {"value": 9}, "2025-06-10T12:01"))
    warehouse.create(tables.USERS, make_users_df(spark, 1, 2))
    warehouse.create(tables.OBSERVATIONS, observations(spark, *history))
    daily_figures.catch_up(warehouse)
    parsed_days.clear()

    landing_dir = str(tmp_path / "feed")
    correction = {"value": 1}
    batch = [make_feed_row(1, "spo2.value", correction, f"{days_ago(45)}T11:00")]
    landing.write_landing(frame(spark, FEED, batch), FEED, landing_dir)
    feed_df = landing.read_landing_stream(spark, FEED, landing_dir)
    start_analytics_refresh(feed_df, warehouse, clock=lambda: NOW).awaitTermination()
    assert parsed_days == {(1, days_ago(days_back)) for days_back in (45, 0, 7, 30, 90)}
    merged_df = warehouse.read(tables.OBSERVATIONS).filter("user_id = 1")
    recomputed_df = periods.statistics(
        ranges.explode_by_range(ranges.daily_values(merged_df, NOW), NOW)
    )
    assert_same_table(
        analytics.read_current_statistics(warehouse).toArrow(), recomputed_df.toArrow()
    )


def test_daily_metrics_track_upserts_and_appends_across_compaction(
    spark, warehouse, parsed_days
):
    initial_rows = [
        make_reading("spo2.value", {"value": 90}, day)
        for day in ("2025-06-01", "2025-06-09")
    ]
    warehouse.create(tables.OBSERVATIONS, observations(spark, *initial_rows))
    daily_figures.catch_up(warehouse)
    parsed_days.clear()
    warehouse.upsert(
        tables.OBSERVATIONS, observations(spark, make_reading("spo2.value", None))
    )
    warehouse.compact(tables.OBSERVATIONS)
    new_row = make_reading("spo2.value", {"value": 95}, "2025-06-10")
    warehouse.append(tables.OBSERVATIONS, observations(spark, new_row))
    for _ in range(2):
        daily_figures.catch_up(warehouse)
    metrics = collect_sorted_tuples(
        warehouse.read(tables.DAILY_FIGURES), "metric_date", "avg_spo2"
    )
    assert metrics == [(days_ago(9), 90), (days_ago(1), None), (days_ago(0), 95)]
    assert parsed_days == {(1, days_ago(1)), (1, days_ago(0))}
    assert warehouse.last_write(tables.DAILY_FIGURES) == 2


def test_unchanged_days_are_not_reparsed_after_compaction(
    spark, warehouse, parsed_days
):
    def make_spo2_df(value, *user_ids):
        return observations(
            spark,
            *[
                make_reading("spo2.value", {"value": value}, user=user_id)
                for user_id in user_ids
            ],
        )

    warehouse.create(tables.OBSERVATIONS, make_spo2_df(90, 1, 2, 3, 4))
    warehouse.upsert(tables.OBSERVATIONS, make_spo2_df(92, 2))
    daily_figures.catch_up(warehouse)
    parsed_days.clear()
    for user in (3, 4):
        warehouse.upsert(tables.OBSERVATIONS, make_spo2_df(90 + user, user))
        warehouse.compact(tables.OBSERVATIONS)
        delete_files(warehouse.unused_files(tables.OBSERVATIONS))
    daily_figures.catch_up(warehouse)
    metrics = collect_sorted_tuples(
        warehouse.read(tables.DAILY_FIGURES), "user_id", "avg_spo2"
    )
    assert metrics == [(1, 90), (2, 92), (3, 93), (4, 94)]
    assert parsed_days == {(3, days_ago(1)), (4, days_ago(1))}


def test_ingest_stream_uses_current_time(spark, warehouse, tmp_path):
    today = time.strftime("%F", time.gmtime())
    landing_dir = str(tmp_path / "payloads")
    warehouse.create(tables.USERS, make_users_df(spark, 1))
    payloads_df = make_payloads_df(spark, payload(1, "spo2", 96, today, fetched=today))
    landing.write_landing(payloads_df, tables.PAYLOADS, landing_dir)
    query = start_ingest_cycles(landing_dir, warehouse)
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(0.2)
    finally:
        query.stop()
    week_df = warehouse.read(tables.USER_ANALYTICS).filter(col("time_range") == "week")
    assert collect_single_record(week_df)["created_at"] == at(today)


def test_streaming_refresh_computes_statistics_once_for_json_and_typed_outputs(
    spark, warehouse
):
    readings = [
        make_reading("spo2.value", {"value": 90 + days_back}, str(days_ago(days_back)))
        for days_back in (1, 2, 3)
    ]
    observations_df = observations(spark, *readings)
    with patch.object(
        periods, "statistics", wraps=periods.statistics
    ) as statistics_spy:
        analytics.refresh_users(
            warehouse, make_users_df(spark, 1), NOW, observations_df, is_streamed=True
        )
    assert statistics_spy.call_count == 1
    assert (
        collect_sorted_tuples(analytics.read_current_statistics(warehouse), "slope")
        == [(-1,)] * 3
    )
    stored_rows = collect_sorted_tuples(
        warehouse.read(tables.USER_ANALYTICS), "metrics_json"
    )
    assert [json.loads(text)["avg_spo2_trend"]["slope"] for (text,) in stored_rows] == [
        -1
    ] * 3
