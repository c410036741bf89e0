"""Daily metrics for every user over the full time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulselake.functions.times import utc_date
from pulselake.jobs import daily_figures
from pulselake.jobs.quality import write_validated_daily_metrics
from pulselake.operators import constraints, daily, dialects
from pulselake.plans.reuse import new_scratch_path
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import (
    DAILY_FIGURES,
    OBSERVATION_FEED,
    OBSERVATIONS,
    USERS,
    VALIDATED_DAILY_METRICS,
)
from pulselake.streaming.ingest import start_daily_restatement
from pulselake.streaming.runner import replay_as_stream
from pulselake.vocabulary import HRV_DETAIL_METRICS, STEP_COUNT_NAME

_USER_DAY_KEY = ("user_id", "metric_date")


def collapse_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest value per user, day, data type and metric name."""
    return daily.collapse_daily(Snapshot(spark, data_dir).observations())


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fourteen daily metrics in wide format."""
    return _compute_daily_metrics(spark, data_dir, *daily.DAILY_TYPES)


def daily_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics in long format, with one row per user, day and non-null metric."""
    return daily.to_long(daily_metrics(spark, data_dir))


def daily_metrics_with_bare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics, including legacy rows with unqualified names as if already migrated."""
    observations = Snapshot(spark, data_dir).observations()
    return daily.daily_metrics(dialects.with_bare_rows_qualified(observations))


def daily_steps(
    spark: SparkSession, data_dir: str, use_count: bool = True
) -> DataFrame:
    """Return daily steps as the greatest of the count row, interval sum and legacy total.

    A count row may hold just the length of the interval list; ``use_count=False`` excludes it.
    """
    observations = Snapshot(spark, data_dir).observations()
    if not use_count:
        observations = observations.filter(col("metric_name") != STEP_COUNT_NAME)
    steps = col("steps").try_cast("bigint").alias("steps")
    return daily.daily_metrics(observations, ["steps"]).select(*_USER_DAY_KEY, steps)


def daily_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily resting and average heart rate.

    For the resting rate, the ``resting_hr`` data type takes precedence over ``heart_rate``.
    """
    metrics = _compute_daily_metrics(spark, data_dir, "heart_rate", "resting_hr")
    return metrics.select(*_USER_DAY_KEY, "resting_hr", "avg_hr")


def daily_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total sleep and deep sleep in hours."""
    return _compute_daily_metrics(spark, data_dir, "sleep").select(
        *_USER_DAY_KEY, "sleep_duration", "deep_sleep"
    )


def daily_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean stress level across summary and series rows."""
    return _compute_daily_metrics(spark, data_dir, "stress").select(
        *_USER_DAY_KEY, "avg_stress"
    )


def daily_hrv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily HRV metrics; ``avg_hrv`` is the highest-priority value available that day."""
    return _compute_daily_metrics(spark, data_dir, "hrv").select(
        *_USER_DAY_KEY, "avg_hrv", *HRV_DETAIL_METRICS
    )


def daily_battery_spo2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean body battery and blood oxygen."""
    metrics = _compute_daily_metrics(spark, data_dir, "body_battery", "spo2")
    return metrics.select(*_USER_DAY_KEY, "avg_body_battery", "avg_spo2")


def daily_intraday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean heart rate and stress over all of a day's readings, not just the first."""
    return daily.intraday_means(Snapshot(spark, data_dir).observations())


def validated_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily metrics for valid rows, with the count of quarantined rows."""
    observations = Snapshot(spark, data_dir).observations()
    published = write_validated_daily_metrics(observations, new_scratch_path(spark))
    return published.read(VALIDATED_DAILY_METRICS).select(
        *VALIDATED_DAILY_METRICS.columns
    )


def restate_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream and diff the stored metrics for each affected user and day."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(OBSERVATIONS, USERS)
    daily_figures.catch_up(warehouse)
    before = warehouse.read(DAILY_FIGURES)
    feed = snapshot.read(OBSERVATION_FEED)
    start_daily_restatement(
        replay_as_stream(feed, OBSERVATION_FEED), warehouse
    ).awaitTermination()

    accepted = constraints.with_violations(feed, snapshot.read(USERS)).filter(
        "is_storable"
    )
    affected_days = (
        accepted.select("user_id", utc_date(col("ts"))).toDF(*_USER_DAY_KEY).distinct()
    )
    versions = before, warehouse.read(DAILY_FIGURES)
    return daily.diff_daily_metrics(
        *[df.join(affected_days, list(_USER_DAY_KEY), "left_semi") for df in versions]
    )


def _compute_daily_metrics(
    spark: SparkSession, data_dir: str, *data_types: str
) -> DataFrame:
    return daily.daily_metrics(Snapshot(spark, data_dir).observations(), data_types)
