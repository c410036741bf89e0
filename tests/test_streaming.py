"""Streaming tests for duplicates, corrections, late data and mid-batch crash recovery."""

import re
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pulselake.jobs import rollup
from pulselake.jobs.analytics import read_current_statistics
from pulselake.sources import files, landing, tables
from pulselake.sources.warehouse import Warehouse
from pulselake.streaming import append_only
from pulselake.streaming.ingest import (
    start_analytics_refresh,
    start_daily_restatement,
    start_payload_ingest,
)
from pulselake.streaming.rollups import (
    start_daily_steps,
    start_hourly_heart_rate,
    start_sliding_heart_rate,
)
from pulselake.streaming.runner import replay_as_stream, replay_by_day, start
from pulselake.streaming.validation import start_feed_validation
from tests.support import (
    NOW,
    at,
    list_data_files,
    days_ago,
    make_feed_row,
    frame,
    observations,
    payload,
    get_query_plan,
    make_reading,
    crash_on_write,
    collect_sorted_tuples,
    make_users_df,
)

FEED = tables.OBSERVATION_FEED


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.start(spark, str(tmp_path / "warehouse"), user_buckets=3)


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Stream two batches, crash on a write in the second, and restart from the checkpoint."""
    landing_dir = str(tmp_path / "landing")

    def run_stream(
        start_stream, table, first_batch, second_batch, crash_context, **options
    ):
        def process_available():
            stream_df = landing.read_landing_stream(spark, table, landing_dir)
            start_stream(stream_df, warehouse, **options).awaitTermination()

        landing.write_landing(frame(spark, table, first_batch), table, landing_dir)
        process_available()
        landing.write_landing(frame(spark, table, second_batch), table, landing_dir)
        with crash_context, pytest.raises(StreamingQueryException):
            process_available()
        process_available()

    return run_stream


def test_late_stale_payload_does_not_overwrite_correction(spark, warehouse, run):
    warehouse.create(tables.USERS, make_users_df(spark, 1))
    correction = payload(5, "spo2", {"avgSpo2": 97})
    late_payloads = [
        payload(4, "spo2", {"avgSpo2": 80}),
        payload(9, "spo2", {"avgSpo2": 70, "draft": True}, fetched="2025-06-09"),
        payload(7, "spo2", "{"),
    ]
    crash_context = crash_on_write("append", tables.ANALYTICS_JOBS)
    run(
        start_payload_ingest,
        tables.PAYLOADS,
        [correction],
        [*late_payloads, correction],
        crash_context,
    )
    stored_rows = collect_sorted_tuples(
        warehouse.read(tables.OBSERVATIONS), "value_json", "delivery_id"
    )
    assert stored_rows == [('{"avgSpo2":97}', 5), ('{"draft":true}', 9)]
    assert collect_sorted_tuples(
        warehouse.read(tables.REJECTED_PAYLOADS), "outcome"
    ) == [("bad_json",)]
    assert collect_sorted_tuples(warehouse.read(tables.ANALYTICS_JOBS), "user_id") == [
        (1,)
    ]


def test_correction_replaces_earlier_heart_rate_in_hourly_rollup(warehouse, run):
    def make_heart_rate_row(feed_id, minute, rate, day="2025-06-09"):
        return make_feed_row(
            feed_id, "heart_rate.heartRate", {"value": rate}, f"{day}T08:{minute}"
        )

    first_batch = [make_heart_rate_row(1, "00", 250), make_heart_rate_row(2, "30", 70)]
    second_batch = [
        make_heart_rate_row(3, "00", 60),
        *first_batch,
        make_heart_rate_row(4, "59", None, day="2025-01-01"),
    ]
    run(
        start_hourly_heart_rate,
        FEED,
        first_batch,
        second_batch,
        crash_on_write("upsert", tables.HEART_RATE_HOURLY),
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.HEART_RATE_HOURLY), *tables.HEART_RATE_HOURLY.columns
    ) == [
        (1, at("2025-01-01T08:00"), None, None, None, 1),
        (1, at("2025-06-09T08:00"), 65, 60, 70, 2),
    ]


def test_daily_steps_partial_flag_clears_as_intervals_arrive(warehouse, run):
    intervals = [
        make_feed_row(index, f"steps.item_{index}", {"steps": 10})
        for index in range(80)
    ]
    second_batch = [*intervals[30:], make_feed_row(99, "steps.item_0", {"steps": 0})]
    run(
        start_daily_steps,
        FEED,
        intervals[:40],
        second_batch,
        crash_on_write("upsert", tables.DAILY_STEPS),
    )
    stored_rows = collect_sorted_tuples(
        warehouse.read(tables.DAILY_STEPS), *tables.DAILY_STEPS.columns
    )
    assert stored_rows == [(1, days_ago(1), 790, 80, False)]


def test_batch_replayed_after_crash_is_not_double_counted(warehouse, run):
    first_batch = [
        make_feed_row(1, "steps.count", -1),
        make_feed_row(2, "steps.count", 5),
    ]
    second_batch = [
        first_batch[0],
        make_feed_row(3, "steps.count", None),
        make_feed_row(4, "steps.count", "{"),
    ]
    crash_context = crash_on_write("upsert", tables.FEED_ERROR_COUNTS, after=True)
    run(start_feed_validation, FEED, first_batch, second_batch, crash_context)
    counts_df = warehouse.read(tables.FEED_ERROR_COUNTS).drop("batch_id", "month_start")
    assert collect_sorted_tuples(counts_df) == [(days_ago(1), "steps", 4, 1, 1, 1, 75)]
    assert collect_sorted_tuples(warehouse.read(tables.FEED_ERRORS), "feed_id") == [
        (1,),
        (3,),
        (4,),
    ]
    assert not files.find(warehouse.spark, f"{warehouse.root}/_checkpoints/*/state")


def test_analytics_refresh_retracts_stale_metrics(spark, warehouse, run):
    warehouse.create(tables.USERS, make_users_df(spark, 1, 2))
    first_batch = [
        make_feed_row(user_id, "spo2.value", {"value": 96}, "2025-04-01", user=user_id)
        for user_id in (1, 2)
    ]
    second_batch = [make_feed_row(3, "spo2.value", None, "2025-04-01", user=1)]
    crash_context = crash_on_write("upsert", tables.CURRENT_STATISTICS)
    run(
        start_analytics_refresh,
        FEED,
        first_batch,
        second_batch,
        crash_context,
        clock=lambda: NOW,
    )
    statistics = collect_sorted_tuples(
        read_current_statistics(warehouse), "user_id", "time_range", "avg_value"
    )
    documents = collect_sorted_tuples(
        warehouse.read(tables.USER_ANALYTICS), "user_id", "metrics_json"
    )
    assert statistics == [(2, "quarter", 96)]
    assert documents[0] == (1, "{}")
    assert collect_sorted_tuples(
        warehouse.read(tables.DETAILED_METRICS), "user_id", "metric_value"
    ) == [(2, 96)]


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_stored_daily_values_do_not_depend_on_batch_boundaries(
    spark, warehouse, tmp_path, files_per_batch
):
    imported_rows = [(2, days_ago(1), "avg_spo2", 50.0, at("2025-06-09"))]
    warehouse.create(tables.USERS, make_users_df(spark, 1, 2))
    warehouse.create(
        tables.DETAILED_METRICS, frame(spark, tables.DETAILED_METRICS, imported_rows)
    )
    for base_id, value in [(10, {"value": 96}), (20, None)]:
        rows = [
            make_feed_row(base_id + user_id, "spo2.value", value, user=user_id)
            for user_id in (1, 2)
        ]
        landing.write_landing(frame(spark, FEED, rows), FEED, str(tmp_path / "feed"))
    feed_df = landing.read_landing_stream(
        spark, FEED, str(tmp_path / "feed"), "json", files_per_batch
    )
    query = start_analytics_refresh(feed_df, warehouse, clock=lambda: NOW)
    query.awaitTermination()
    assert query.lastProgress.batchId == 2 - files_per_batch
    stored_df = warehouse.read(tables.DETAILED_METRICS)
    assert (
        collect_sorted_tuples(stored_df, *tables.DETAILED_METRICS.columns)
        == imported_rows
    )


def test_refresh_window_advances_with_clock_while_stream_runs(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "feed")
    now = [at("2025-06-10T12:30")]

    def write_readings(*readings):
        rows = [
            make_feed_row(rate, "heart_rate.heartRate", {"value": rate}, *rest)
            for rate, *rest in readings
        ]
        landing.write_landing(frame(spark, FEED, rows), FEED, landing_dir)

    def read_means_after_two_batches():
        target_batch_count = len(query.recentProgress) + 2
        while len(query.recentProgress) < target_batch_count:
            assert query.isActive
            time.sleep(0.1)
        return [
            mean
            for _, mean in collect_sorted_tuples(
                warehouse.read(tables.HEART_RATE_HOURLY), "hour_start", "avg_heart_rate"
            )
        ]

    warehouse.create(tables.USERS, make_users_df(spark, 1))
    write_readings(
        (60, "2025-05-10T13:10"), (70, "2025-06-10T12:10"), (99, "2025-06-01", 7)
    )
    feed_df = landing.read_landing_stream(spark, FEED, landing_dir)
    query = start_sliding_heart_rate(
        feed_df, warehouse, clock=lambda: now[0], interval="1 second"
    )
    try:
        assert read_means_after_two_batches() == [60]
        now[0] = at("2025-06-10T14:00")
        assert read_means_after_two_batches() == [60, 70]
        write_readings(
            (61, "2025-05-10T13:10", 1, None, "2025-06-10T13:30"),
            (71, "2025-06-10T12:10"),
        )
        assert read_means_after_two_batches() == [60, 71]
    finally:
        query.stop()


def test_refresh_without_new_data_scans_only_due_partitions(spark, warehouse):
    readings = [
        (60, "2025-05-20T08:10"),
        (70, "2025-06-10T12:10"),
        (80, "2025-06-11T09:10"),
    ]
    rows = [
        make_reading("heart_rate.heartRate", {"value": rate}, ts)
        for rate, ts in readings
    ]
    rollup.refresh_rollup_incrementally(
        warehouse, at("2025-06-10T12:30"), arrived=observations(spark, *rows)
    )
    due_hour = int(at("2025-06-10T14:00").timestamp()) // 3600
    required_partitions = {f"due_hour={due_hour}", "obs_date=2025-06-10"}
    for table in (tables.HEART_RATE_VERSIONS, tables.WAITING_DAYS):
        for file in Path(warehouse.path(table)).rglob("*.parquet"):
            if required_partitions.isdisjoint(file.parts):
                # Corrupt the file so that the refresh fails if it reads this partition.
                file.write_text("not Parquet")

    for now, expected_means in [
        ("2025-06-10T13:59", [(60,)]),
        ("2025-06-10T14:00", [(60,), (70,)]),
    ]:
        rollup.refresh_rollup_incrementally(warehouse, at(now))
        assert (
            collect_sorted_tuples(
                warehouse.read(tables.HEART_RATE_HOURLY), "avg_heart_rate"
            )
            == expected_means
        )
    plan = get_query_plan(rollup.get_due_user_days(warehouse, due_hour - 1, due_hour))
    assert re.search(rf"PartitionFilters: .*> {due_hour - 1}\).*<= {due_hour}\)", plan)


def test_daily_restatement_clears_stale_metrics(spark, warehouse, run):
    warehouse.create(tables.USERS, make_users_df(spark, 1))
    first_batch = [
        make_feed_row(1, "spo2.value", {"value": 96}),
        make_feed_row(2, "steps.item_0", {"steps": 5}),
    ]
    second_batch = [
        make_feed_row(3, "spo2.value", None),
        make_feed_row(4, "steps.item_1", {"steps": 6}),
        *first_batch,
    ]
    run(
        start_daily_restatement,
        FEED,
        first_batch,
        second_batch,
        crash_on_write("upsert", tables.DAILY_FIGURES),
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.DAILY_FIGURES), "steps", "avg_spo2"
    ) == [(11, None)]


@pytest.mark.parametrize("is_stored_before_the_stop", [False, True])
def test_append_only_rollup_counts_late_rows_and_evicts_closed_window_state(
    spark, warehouse, tmp_path, is_stored_before_the_stop
):
    landing_dir = str(tmp_path / "feed")

    def process_readings(*readings):
        rows = [
            make_feed_row(rate, "heart_rate.heartRate", {"value": rate}, *rest)
            for rate, *rest in readings
        ]
        landing.write_landing(frame(spark, FEED, rows), FEED, landing_dir)
        feed_df = landing.read_landing_stream(spark, FEED, landing_dir)
        query = append_only.start_append_only_heart_rate(
            feed_df, warehouse, timedelta(hours=2)
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    ts_0810, ts_0910, ts_1010 = (f"2025-06-09T{hour:02}:10" for hour in (8, 9, 10))
    first_batch = [
        (40, "1970-01-01"),
        (51, ts_0810),
        (50, ts_0810),
        (60, ts_0910),
        (70, ts_1010, 2),
    ]
    assert process_readings(*first_batch) == 2
    second_batch = [
        (52, ts_0810),
        (52, ts_0810),
        (53, ts_0810, 2),
        (1, ts_0910),
        (64, "2025-06-09T09:20"),
    ]
    crash_context = crash_on_write(
        "upsert", tables.HEART_RATE_TOTALS, after=is_stored_before_the_stop
    )
    with crash_context, pytest.raises(StreamingQueryException):
        process_readings(*second_batch, (70, ts_1010, 2), (80, "2025-06-09T11:00"))
    assert (
        process_readings(
            (81, "2025-06-09T11:00"), (65, ts_0910), (90, "2025-06-09T12:00")
        )
        == 2
    )
    assert collect_sorted_tuples(append_only.read_hourly_aggregates(warehouse)) == [
        (1, at("1970-01-01T00:00"), 40, 40, 40, 1, 0, True),
        (1, at("2025-06-09T08:00"), 50, 50, 50, 1, 1, True),
        (1, at("2025-06-09T09:00"), 62, 60, 64, 2, 1, True),
        (1, at("2025-06-09T11:00"), 80, 80, 80, 1, 0, False),
        (1, at("2025-06-09T12:00"), 90, 90, 90, 1, 0, False),
        (2, at("2025-06-09T08:00"), None, None, None, 0, 1, True),
        (2, at("2025-06-09T10:00"), 70, 70, 70, 1, 0, True),
    ]


def test_append_only_rollup_writes_one_file_per_partition_for_small_batch(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "feed")
    rows = [
        make_feed_row(
            index,
            "heart_rate.heartRate",
            {"value": 60},
            str(days_ago(index % 2)),
            index,
        )
        for index in range(40)
    ]
    landing.write_landing(frame(spark, FEED, rows), FEED, landing_dir)
    feed_df = landing.read_landing_stream(spark, FEED, landing_dir)
    append_only.start_append_only_heart_rate(feed_df, warehouse).awaitTermination()
    assert append_only.read_hourly_aggregates(warehouse).count() == 40
    assert (
        len(list_data_files(warehouse.path(tables.HEART_RATE_TOTALS)))
        == 2 * warehouse.user_buckets
    )


def test_replay_delivers_each_row_exactly_once_across_batches(spark, warehouse):
    feed_df = frame(
        spark, FEED, [make_feed_row(index, "a.b", 1) for index in range(50)]
    )
    batches = []

    def collect_batch(batch_df, _):
        batches.append(collect_sorted_tuples(batch_df, "feed_id"))

    start(
        replay_as_stream(feed_df, FEED),
        warehouse,
        "notes",
        collect_batch,
        interval=None,
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == collect_sorted_tuples(feed_df, "feed_id")


def test_replay_by_day_emits_one_batch_per_date_regardless_of_file_count(
    spark, warehouse
):
    small_files_session = spark.newSession()
    small_files_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 100)
    timestamps = [
        "2025-06-09T23:59",
        "2025-06-10",
        None,
        "2025-06-09",
        "2025-06-09T12:00",
    ]
    rows = [
        make_feed_row(index, "a.b", 1, created=created_at)
        for index, created_at in enumerate(timestamps)
    ]
    feed_df = replay_by_day(frame(small_files_session, FEED, rows), FEED, "created_at")
    batches = []

    def collect_batch(batch_df, _):
        batches.append(collect_sorted_tuples(batch_df, "feed_id"))

    start(feed_df, warehouse, "notes", collect_batch, interval=None).awaitTermination()
    assert batches == [[(2,)], [(0,), (3,), (4,)], [(1,)]]
