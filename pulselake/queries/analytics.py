"""Queries that compute period analytics from raw observations and run the jobs that store them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pulselake.functions.times import date_of
from pulselake.jobs import analytics, backfill, cycles, ingest
from pulselake.operators import (
    documents,
    insights,
    lineage,
    nested_json,
    periods,
    ranges,
)
from pulselake.operators.cycles import Schedule
from pulselake.operators.shredding import LEGACY_MAX_ITEMS
from pulselake.plans.reuse import new_scratch_path
from pulselake.queries import resolve_as_of
from pulselake.sources import landing
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import (
    ANALYTICS_JOBS,
    DETAILED_METRICS,
    FETCH_TRIGGERS,
    OBSERVATION_FEED,
    OBSERVATIONS,
    PAYLOADS,
    USER_ANALYTICS,
    USERS,
)
from pulselake.streaming.ingest import start_analytics_refresh
from pulselake.streaming.runner import replay_as_stream
from pulselake.vocabulary import PERIOD_KEY


def period_analytics(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute weekly, monthly and quarterly summaries and trends of each user's daily metrics."""
    return periods.statistics(_load_ranged_values(spark, data_dir, as_of))


def analytics_document(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build each user's JSON documents and flatten them to one row per leaf for reporting."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    daily_values, observed_periods = ranges.values_and_periods(
        Snapshot(spark, data_dir).observations(), as_of
    )
    period_documents = documents.build_period_documents(
        ranges.explode_by_range(daily_values, as_of), observed_periods
    )
    leaves = nested_json.shallow_leaves(
        period_documents, "metrics_json", PERIOD_KEY, documents.MAX_DEPTH
    )
    return leaves.drop("leaf_kind")


def upsert_detailed_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Recompute and upsert the daily values for all three ranges, and return the updated table."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(DETAILED_METRICS)
    daily_values = ranges.daily_values(snapshot.observations(), as_of)
    analytics.save_daily_values(warehouse, daily_values, as_of)
    return warehouse.read(DETAILED_METRICS).select(*DETAILED_METRICS.columns)


def upsert_user_analytics(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Upsert today's documents and return all documents, marked inserted, replaced or kept."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(USER_ANALYTICS)
    daily_values, observed_periods = ranges.values_and_periods(
        snapshot.observations(), as_of
    )
    analytics.save_documents(warehouse, daily_values, observed_periods, as_of)

    join_keys = list(USER_ANALYTICS.key)
    existing_today = snapshot.read(USER_ANALYTICS).filter(
        col("end_date") == date_of(as_of)
    )
    outcomes = (
        documents.to_records(observed_periods, as_of)
        .select(*join_keys)
        .join(
            existing_today.select(*join_keys, lit("replaced").alias("outcome")),
            join_keys,
            "left",
        )
        .fillna("inserted", ["outcome"])
    )
    stored = warehouse.read(USER_ANALYTICS).select(*USER_ANALYTICS.columns)
    return stored.join(outcomes, join_keys, "left").fillna("kept", ["outcome"])


def process_analytics_jobs(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Process all pending jobs and return the job table with each job's saved document count."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(ANALYTICS_JOBS, DETAILED_METRICS, USER_ANALYTICS)
    closed_jobs = analytics.process_pending_jobs(
        warehouse, as_of, snapshot.observations()
    )
    jobs = warehouse.read(ANALYTICS_JOBS).select(
        "job_id", "user_id", "status", "updated_at"
    )
    return jobs.join(closed_jobs.select("job_id", "documents_saved"), "job_id", "left")


def ingest_during_analytics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    rerun_delay: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Ingest during an analytics run, rerun analytics and return the stored daily values.

    Ingestion enqueues new jobs even for users whose jobs are in progress, so the run after
    ``rerun_delay`` processes the data that the first run missed.
    """
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(
        OBSERVATIONS, USERS, ANALYTICS_JOBS, DETAILED_METRICS, USER_ANALYTICS
    )
    claimed_jobs = analytics.claim_jobs(warehouse, as_of)
    saved = analytics.refresh_users(warehouse, claimed_jobs, as_of)
    ingest.run_ingest_cycle(
        warehouse, snapshot.read(PAYLOADS), as_of, max_items=LEGACY_MAX_ITEMS
    )
    analytics.close_jobs(warehouse, claimed_jobs, saved, as_of)
    analytics.process_pending_jobs(warehouse, as_of + rerun_delay)
    return warehouse.read(DETAILED_METRICS).select(*DETAILED_METRICS.columns)


def explain_missing_figures(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report whether each dashboard average is shown or, if not, which stage lost its data."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    analytics_tables = map(
        snapshot.read, (DETAILED_METRICS, USER_ANALYTICS, ANALYTICS_JOBS)
    )
    return lineage.diagnose_metrics(
        snapshot.read(USERS), snapshot.observations(), *analytics_tables, as_of
    )


def stream_refresh_analytics(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Stream the feed and return the incrementally refreshed period analytics of affected users."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(OBSERVATIONS, USERS)
    feed = replay_as_stream(snapshot.read(OBSERVATION_FEED), OBSERVATION_FEED)
    start_analytics_refresh(feed, warehouse, clock=lambda: as_of).awaitTermination()
    return analytics.read_current_statistics(warehouse)


def run_scheduled_cycles(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Run the scheduled cycles on an empty warehouse and return each document's main averages.

    Payloads are written to a landing directory, then the cycles run in two passes: up to two days
    before ``as_of``, and up to ``as_of``.
    """
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    landing_dir = new_scratch_path(spark)
    warehouse = snapshot.working_copy(USERS)
    landing.write_landing(snapshot.read(PAYLOADS), PAYLOADS, landing_dir)
    landed_payloads = landing.read_landing(spark, PAYLOADS, landing_dir)
    for now in (as_of - timedelta(days=2), as_of):
        cycles.run_due_cycles(
            warehouse, landed_payloads, now, schedule, LEGACY_MAX_ITEMS
        )
    average_columns = [
        f"avg_{metric}" for metric in dict.fromkeys(lineage.METRIC_OF_TYPE.values())
    ]
    return insights.with_members(warehouse.read(USER_ANALYTICS)).select(
        *PERIOD_KEY,
        "start_date",
        "end_date",
        "created_at",
        *[insights.get_metric(name).alias(name) for name in average_columns],
    )


def manual_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Backfill data for users who requested a refresh and return their weekly overview cards."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(OBSERVATIONS, USERS, FETCH_TRIGGERS)
    return backfill.refresh_requesters(
        warehouse, snapshot.read(PAYLOADS), as_of, LEGACY_MAX_ITEMS
    )


def _load_ranged_values(
    spark: SparkSession, data_dir: str, as_of: datetime | None
) -> DataFrame:
    as_of = as_of or resolve_as_of(spark, data_dir)
    observations = Snapshot(spark, data_dir).observations()
    return ranges.explode_by_range(ranges.daily_values(observations, as_of), as_of)
