"""Tests for batch job output, including idempotency and crash recovery."""

import json
from datetime import timedelta
from itertools import permutations

import pytest
from pyspark.sql.functions import col, when

from pulselake.jobs import analytics, ingest, registry, repairs, rollup
from pulselake.jobs.quality import write_validated_daily_metrics
from pulselake.operators import daily, lineage
from pulselake.queries.analytics import upsert_user_analytics
from pulselake.queries.analytics_sql import DOCUMENT_OUTCOMES
from pulselake.queries.loading import register_users, seed_metric_catalog
from pulselake.sources import tables
from tests.support import (
    NOW,
    SimulatedCrash,
    assert_matches_sql,
    at,
    days_ago,
    make_feed_row,
    frame,
    observations,
    collect_single_record,
    payload,
    make_payloads_df,
    make_reading,
    collect_dicts,
    run_duckdb,
    crash_on_write,
    collect_sorted_tuples,
    make_users_df,
)

RESTING_HR_METRIC = "heart_rate.restingHeartRate"


def test_ingest_cycle_is_idempotent_after_crash(spark, warehouse):
    warehouse.create(tables.USERS, make_users_df(spark, 1, 2))
    payloads_df = make_payloads_df(
        spark,
        payload(1, "spo2", 96, fetched="2025-06-10T02:00"),
        payload(2, "spo2", 90, fetched="2025-06-10T01:00"),
        payload(3, "spo2", {}, user=2),
        payload(4, "spo2", 97, day="2025-06-03"),
        payload(5, "spo2", 97, day="soon"),
        payload(6, "spo2", 97, user=3),
    )
    with crash_on_write("append", tables.ANALYTICS_JOBS), pytest.raises(SimulatedCrash):
        ingest.run_ingest_cycle(warehouse, payloads_df, NOW)
    for _ in range(2):
        ingest.run_ingest_cycle(warehouse, payloads_df, NOW)

    stored = collect_sorted_tuples(
        warehouse.read(tables.OBSERVATIONS), "value_json", "delivery_id"
    )
    rejected = collect_sorted_tuples(
        warehouse.read(tables.REJECTED_PAYLOADS), "payload_id", "outcome"
    )
    queued = collect_sorted_tuples(
        warehouse.read(tables.ANALYTICS_JOBS), "user_id", "status"
    )
    assert stored == [('{"value":96}', 1)]
    assert rejected == [(5, "bad_date"), (6, "unknown_user")]
    assert queued == [(1, "pending"), (2, "pending")]


def test_data_loaded_during_analytics_run_is_processed_by_next_run(spark, warehouse):
    warehouse.create(tables.USERS, make_users_df(spark, 1))
    original = payload(1, "spo2", 90)
    correction = payload(2, "spo2", 99, fetched="2025-06-10T01:00")
    ingest.run_ingest_cycle(warehouse, make_payloads_df(spark, original), NOW)
    claimed_df = analytics.claim_jobs(warehouse, NOW)
    saved_df = analytics.refresh_users(warehouse, claimed_df, NOW)
    ingest.run_ingest_cycle(
        warehouse, make_payloads_df(spark, original, correction), NOW
    )
    analytics.close_jobs(warehouse, claimed_df, saved_df, NOW)
    assert collect_sorted_tuples(warehouse.read(tables.ANALYTICS_JOBS), "status") == [
        ("completed",),
        ("pending",),
    ]

    analytics.process_pending_jobs(warehouse, NOW)
    ingest.run_ingest_cycle(
        warehouse, make_payloads_df(spark, original, correction), NOW
    )
    assert (
        collect_single_record(warehouse.read(tables.DETAILED_METRICS))["metric_value"]
        == 99
    )
    assert (
        collect_sorted_tuples(warehouse.read(tables.ANALYTICS_JOBS), "status")
        == [("completed",)] * 2
    )


@pytest.mark.parametrize(
    "order", list(permutations(["payload", "feed"])), ids="_then_".join
)
def test_tie_break_prefers_feed_row_to_payload_regardless_of_id(
    spark, warehouse, order
):
    warehouse.create(tables.USERS, make_users_df(spark, 1))
    feed_row = make_feed_row(5, "spo2.value", {"value": 97}, created="2025-06-10")
    for source in order:
        if source == "feed":
            ingest.merge_feed(
                warehouse, frame(spark, tables.OBSERVATION_FEED, [feed_row])
            )
        else:
            ingest.load_payloads(
                warehouse, make_payloads_df(spark, payload(900, "spo2", 90)), NOW
            )
    stored_dfs = map(warehouse.read, (tables.OBSERVATIONS, tables.LOADED_PAYLOADS))
    lineage_rows = collect_sorted_tuples(
        lineage.with_lineage(*stored_dfs), "value_json", "source", "source_id"
    )
    assert lineage_rows == [('{"value": 97}', "feed", 5)]


@pytest.mark.parametrize(
    ("max_items", "steps", "left_out"), [(None, 14_400, 0), (250, 288, 288)]
)
def test_list_truncation_is_opt_in_and_reversible(
    spark, warehouse, max_items, steps, left_out
):
    warehouse.create(tables.USERS, make_users_df(spark, 1))
    payloads_df = make_payloads_df(spark, payload(1, "steps", [{"steps": 50}] * 288))
    options = {"max_items": max_items} if max_items else {}
    ingest.run_ingest_cycle(warehouse, payloads_df, NOW, **options)
    assert (
        collect_single_record(daily.daily_metrics(warehouse.read(tables.OBSERVATIONS)))[
            "steps"
        ]
        == steps
    )
    assert (
        collect_single_record(warehouse.read(tables.LOADED_PAYLOADS))["items_left_out"]
        == left_out
    )

    report_df = repairs.restore_truncated_lists(warehouse, payloads_df, NOW)
    assert collect_sorted_tuples(
        report_df, "is_restored", "steps_before", "steps_after"
    ) == [(True, steps, 14_400)]
    assert warehouse.read(tables.OBSERVATIONS).count() == 289
    assert (
        collect_single_record(warehouse.read(tables.LOADED_PAYLOADS))["items_left_out"]
        == 0
    )


def test_rejected_feed_rows_are_deduplicated_and_list_all_violations(spark, warehouse):
    warehouse.create(tables.USERS, make_users_df(spark, 1))
    invalid_row = make_feed_row(2, "a." + "n" * 99, 1, user=5)
    ingest.merge_feed(
        warehouse, frame(spark, tables.OBSERVATION_FEED, [invalid_row, invalid_row])
    )
    violations = collect_single_record(warehouse.read(tables.REJECTED_FEED))[
        "violations"
    ]
    assert violations == ["long_metric_name", "unknown_user"]
    assert warehouse.read(tables.OBSERVATIONS).isEmpty()


def test_jobs_stay_open_until_their_results_are_saved(spark, warehouse):
    jobs = [
        (1, 1, "pending"),
        (2, 2, "processing"),
        (3, 3, "pending"),
        (4, 4, "pending"),
    ]
    stale_metrics = [(user_id, days_ago(1), "resting_hr", 1.0) for user_id in (1, 2)]
    warehouse.create(tables.ANALYTICS_JOBS, frame(spark, tables.ANALYTICS_JOBS, jobs))
    warehouse.create(
        tables.DETAILED_METRICS, frame(spark, tables.DETAILED_METRICS, stale_metrics)
    )
    observations_df = observations(
        spark,
        *[
            make_reading(RESTING_HR_METRIC, {"restingHeartRate": 58}, user=user_id)
            for user_id in (1, 2)
        ],
        make_reading("floors.floor", None, "2025-04-01", user=3),
    )

    def get_job_statuses():
        return [
            row[1]
            for row in collect_sorted_tuples(
                warehouse.read(tables.ANALYTICS_JOBS), "job_id", "status"
            )
        ]

    with crash_on_write("upsert", tables.USER_ANALYTICS), pytest.raises(SimulatedCrash):
        analytics.process_pending_jobs(warehouse, NOW, observations_df)
    assert get_job_statuses() == ["processing"] * 4

    analytics.process_pending_jobs(warehouse, NOW, observations_df)
    assert analytics.process_pending_jobs(warehouse, NOW, observations_df).isEmpty()
    assert get_job_statuses() == ["completed", "processing", "completed", "failed"]
    metric_rows = collect_sorted_tuples(
        warehouse.read(tables.DETAILED_METRICS), "user_id", "metric_value"
    )
    document_rows = collect_sorted_tuples(
        warehouse.read(tables.USER_ANALYTICS), "user_id", "metrics_json"
    )
    summary = dict.fromkeys(["avg_resting_hr", "min_resting_hr", "max_resting_hr"], 58)
    assert metric_rows == [(1, 58), (2, 1)]
    assert [(user_id, json.loads(text)) for user_id, text in document_rows] == [
        (1, summary)
    ] * 3 + [(3, {})]


def test_migration_never_overwrites_or_duplicates_keys(spark, warehouse):
    unqualified_rows = [
        make_reading(name, 7, data_type="steps") for name in ("steps", "count", "goal")
    ]
    warehouse.create(
        tables.OBSERVATIONS,
        observations(spark, *unqualified_rows, make_reading("steps.goal", "kept")),
    )
    for _ in range(2):
        ingest.migrate_bare_rows(warehouse)
    qualified_df = warehouse.read(tables.OBSERVATIONS).where(
        col("metric_name").contains(".")
    )
    expected = [("steps.count", '{"count":7}'), ("steps.goal", "kept")]
    assert collect_sorted_tuples(qualified_df, "metric_name", "value_json") == expected


def test_daily_metric_falls_back_to_earliest_valid_row_after_quarantine(
    spark, tmp_path
):
    heart_rates = {"2025-06-09T01:00": 500, "2025-06-09T02:00": 60}
    rows = [
        make_reading(RESTING_HR_METRIC, {"restingHeartRate": rate}, ts)
        for ts, rate in heart_rates.items()
    ]
    published = write_validated_daily_metrics(observations(spark, *rows), str(tmp_path))
    assert (
        collect_single_record(published.read(tables.QUARANTINE))["error_code"]
        == "above_max"
    )
    daily_row = collect_single_record(published.read(tables.VALIDATED_DAILY_METRICS))
    assert (daily_row["resting_hr"], daily_row["rejected_rows"]) == (60, 1)


def test_document_upsert_preserves_history_and_replaces_current_day(spark, awkward):
    kept_json = when(col("outcome") == "kept", col("metrics_json"))
    result_df = upsert_user_analytics(spark, awkward).withColumn("kept_json", kept_json)
    assert_matches_sql(result_df.drop("metrics_json"), awkward, DOCUMENT_OUTCOMES)


def test_registration_is_idempotent_and_deduplicates_by_exact_email(spark, warehouse):
    # These email addresses are synthetic test data.
    new_emails = ["User9@example.com", " user9@example.com", "é" * 255]
    emails = ["user9@example.com", *new_emails, *new_emails, "é" * 256, None]
    signups_df = frame(spark, tables.SIGNUPS, [(email,) for email in emails])
    warehouse.create(tables.USERS, make_users_df(spark, 9))
    registry.register_users(warehouse, signups_df, NOW)
    first_run_users = collect_sorted_tuples(
        warehouse.read(tables.USERS), "user_id", "email"
    )
    registry.register_users(warehouse, signups_df, NOW)

    assert (
        collect_sorted_tuples(warehouse.read(tables.USERS), "user_id", "email")
        == first_run_users
    )
    assert first_run_users[0] == (9, "user9@example.com")
    assert sorted(dict(first_run_users[1:]).values()) == sorted(new_emails)


def test_new_signups_get_unique_ids_above_existing_max(spark, sample):
    users_pdf = register_users(spark, sample).toPandas().set_index("email")
    signups_pdf = run_duckdb(
        sample, "SELECT email FROM signups WHERE length(email) < 256"
    ).to_pandas()
    is_new = users_pdf["previous_id"].isna()
    assert users_pdf.index.is_unique and users_pdf["user_id"].is_unique
    assert users_pdf["user_id"][is_new].min() > users_pdf["previous_id"].max()
    assert (users_pdf["user_id"] == users_pdf["previous_id"])[~is_new].all()
    counts = users_pdf["request_count"]
    assert counts[counts > 0].to_dict() == signups_pdf["email"].value_counts().to_dict()


def test_catalog_seeding_preserves_edits_and_inserts_missing_entries(
    spark, sample, warehouse
):
    catalog_df = seed_metric_catalog(spark, sample)
    assert_matches_sql(
        catalog_df.where("NOT is_new").drop("is_new"), sample, "FROM metric_catalog"
    )
    metric_names = [row["metric_name"] for row in collect_dicts(catalog_df)]
    assert all(metric_names.count(entry[0]) == 1 for entry in registry.STANDARD_METRICS)
    for _ in range(2):
        registry.seed_metric_catalog(warehouse)
    assert collect_sorted_tuples(warehouse.read(tables.METRIC_CATALOG)) == sorted(
        registry.STANDARD_METRICS
    )


@pytest.mark.parametrize(
    ("now", "start", "end"),
    [
        ("2025-06-10T12:00", "2025-05-10T12:00", "2025-06-10T11:00"),
        ("2025-03-31T00:30", "2025-02-28T01:00", "2025-03-30T23:00"),
    ],
)
def test_refresh_range_covers_only_whole_hours(now, start, end):
    assert rollup.get_refresh_range(at(now)) == (at(start), at(end))


def test_refresh_policy_computes_first_and_last_refresh_per_hour(spark):
    hours = [at("2024-01-25") + timedelta(hours=offset) for offset in range(24 * 135)]
    refreshes_by_hour = {}
    for refresh_time in hours:
        start, end = rollup.get_refresh_range(refresh_time)
        for offset in range((end - start) // timedelta(hours=1)):
            refreshes_by_hour.setdefault(start + timedelta(hours=offset), []).append(
                refresh_time
            )
    policy = rollup.RefreshPolicy()
    ts = col("hour") + timedelta(minutes=59)
    result_df = frame(
        spark, "hour timestamp, created timestamp", zip(hours[: 24 * 100])
    ).select(
        "hour",
        policy.first_refresh(ts, col("created")).alias("first"),
        policy.last_refresh(ts).alias("last"),
    )
    assert all(
        (first, last) == (refreshes_by_hour[hour][0], refreshes_by_hour[hour][-1])
        for hour, first, last in collect_sorted_tuples(result_df)
    )
