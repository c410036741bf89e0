"""Hourly and daily aggregates of individual time series, and the materialized rollups."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulselake.jobs import rollup
from pulselake.operators import constraints, rollups, scans, versions
from pulselake.queries import resolve_as_of
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import (
    DAILY_STEPS,
    HEART_RATE_HOURLY,
    OBSERVATION_FEED,
    OBSERVATIONS,
    USERS,
)
from pulselake.streaming import append_only
from pulselake.streaming.rollups import (
    start_daily_steps,
    start_hourly_heart_rate,
    start_sliding_heart_rate,
)
from pulselake.streaming.runner import replay_as_stream, replay_by_day

SAMPLE_DAY = date(2025, 5, 18)


def hourly_heart_rate(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Return hourly mean heart rate for one UTC date, defaulting to today in a live warehouse."""
    if day is None:
        is_live = Snapshot(spark, data_dir).is_live()
        day = resolve_as_of(spark, data_dir).date() if is_live else SAMPLE_DAY
    df = scans.filter_date_range(_load_observations(spark, data_dir, user_id), day, day)
    return rollups.hourly_heart_rate(df).select(
        "user_id", "hour_start", "avg_heart_rate"
    )


def recent_step_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Return the step count of each ``steps.count`` row in the seven days before ``as_of``."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    df = scans.filter_time_range(
        _load_observations(spark, data_dir, user_id), as_of - timedelta(days=7), as_of
    )
    return rollups.step_counts(df)


def daily_max_stress(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Return the maximum intraday stress reading per day over the last 30 days."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    df = scans.filter_recent(
        _load_observations(spark, data_dir, user_id), as_of, days=30
    )
    return rollups.daily_max_stress(df)


def daily_avg_resting_hr(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Return the mean resting heart rate per day over the last 90 days."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    df = scans.filter_recent(
        _load_observations(spark, data_dir, user_id), as_of, days=90
    )
    return rollups.daily_resting_heart_rate(df)


def sleep_rhr_correlation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Correlate sleep duration with same-day resting heart rate over the last 30 days."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    df = scans.filter_recent(
        _load_observations(spark, data_dir, user_id), as_of, days=30
    )
    return rollups.sleep_heart_rate_correlation(df)


def approx_heart_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate 5th, 50th and 95th percentiles of intraday heart rate."""
    return rollups.heart_rate_percentiles(_load_observations(spark, data_dir))


def heart_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the hourly heart-rate rollup table for all users."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    rollup.build_heart_rate_rollup(warehouse, snapshot.observations())
    return warehouse.read(HEART_RATE_HOURLY).select(*HEART_RATE_HOURLY.columns)


def refresh_heart_rate_hourly(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the rollup table after upserting the feed and refreshing once at ``as_of``."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    rollup.build_heart_rate_rollup(warehouse, snapshot.observations())

    feed = constraints.with_violations(
        snapshot.read(OBSERVATION_FEED), snapshot.read(USERS)
    )
    merged = versions.preview_upsert(
        snapshot.read(OBSERVATIONS), feed.filter("is_storable")
    )
    rollup.refresh_heart_rate_rollup(warehouse, merged, as_of)
    return warehouse.read(HEART_RATE_HOURLY).select(*HEART_RATE_HOURLY.columns)


def stream_heart_rate_hourly(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Stream the entire feed and return the hourly rollup for the refresh range."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    feed = replay_as_stream(snapshot.read(OBSERVATION_FEED), OBSERVATION_FEED)
    start_hourly_heart_rate(
        feed, warehouse, rollup.get_refresh_range(as_of)
    ).awaitTermination()
    return warehouse.open(HEART_RATE_HOURLY).select(*HEART_RATE_HOURLY.columns)


def stream_sliding_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    policy: rollup.RefreshPolicy = rollup.RefreshPolicy(),
) -> DataFrame:
    """Return the rollup that hourly refreshes up to ``as_of`` would produce.

    Both the observations and the feed are streamed while the clock advances one month per batch.
    """
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(USERS)
    feed, history = (
        replay_as_stream(snapshot.read(table), table)
        for table in (OBSERVATION_FEED, OBSERVATIONS)
    )
    batch_times = iter([as_of - timedelta(days=60), as_of - timedelta(days=30)])
    query = start_sliding_heart_rate(
        feed, warehouse, history, lambda: next(batch_times, as_of), policy
    )
    query.awaitTermination()
    rollup.refresh_rollup_incrementally(warehouse, as_of, policy)
    return warehouse.read(HEART_RATE_HOURLY).select(*HEART_RATE_HOURLY.columns)


def stream_append_only_rollup(
    spark: SparkSession,
    data_dir: str,
    lateness: timedelta = append_only.ALLOWED_LATENESS,
) -> DataFrame:
    """Stream the feed with one batch per arrival date and return the bounded-state rollup."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    feed = replay_by_day(
        snapshot.read(OBSERVATION_FEED), OBSERVATION_FEED, arrived="created_at"
    )
    append_only.start_append_only_heart_rate(
        feed, warehouse, lateness
    ).awaitTermination()
    return append_only.read_hourly_aggregates(warehouse)


def stream_daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return daily step totals with partial-day flags."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    feed = replay_as_stream(snapshot.read(OBSERVATION_FEED), OBSERVATION_FEED)
    start_daily_steps(feed, warehouse).awaitTermination()
    return warehouse.open(DAILY_STEPS).select(*DAILY_STEPS.columns)


def _load_observations(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    return scans.filter_matching(
        Snapshot(spark, data_dir).observations(), user_id=user_id
    )
