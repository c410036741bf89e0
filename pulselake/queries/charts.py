"""Chart series and the dashboard's overview and detail pages, for every user."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from pulselake.functions.columns import lookup
from pulselake.jobs import dashboard, ingest
from pulselake.operators import charts, scans, series
from pulselake.operators.shredding import LEGACY_MAX_ITEMS
from pulselake.plans.reuse import new_scratch_path
from pulselake.queries import resolve_as_of
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import OBSERVATIONS, PAYLOADS, USERS

# Maps each heart rate variability (HRV) series to its pivoted column name.
HRV_COLUMNS = {
    "weeklyAvg": "weekly_avg",
    "lastNightAvg": "last_night_avg",
    "lastNight5MinHigh": "night_high",
    "lastNight5MinLow": "night_low",
    "hrvReading": "hrv_reading",
    "avgHRV": "legacy_avg",
}


def dashboard_overview(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return daily steps with completeness status, resting heart rate and sleep hours."""
    return charts.build_overview(
        _load_recent_observations(spark, data_dir, as_of, days)
    )


def dashboard_detail(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    days: int = 30,
    data_type: str | None = None,
    selected: Sequence[str] | None = None,
) -> DataFrame:
    """Return daily means of the ``selected`` series (default: first three per user and type)."""
    points = series.chart_points(
        _load_recent_observations(spark, data_dir, as_of, days, data_type)
    )
    return charts.build_detail(points, selected)


def publish_live_pages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Run an ingest cycle, publish the overview and detail pages, and return their daily means."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(OBSERVATIONS, USERS)
    ingest.run_ingest_cycle(
        warehouse, snapshot.read(PAYLOADS), as_of, max_items=LEGACY_MAX_ITEMS
    )
    pages = dashboard.publish_pages(
        warehouse.read(OBSERVATIONS), as_of, new_scratch_path(spark)
    )

    key_cols = ["user_id", "time_range", "page", "data_type", "series_name", "obs_date"]
    data_type = lookup(charts.OVERVIEW_TYPES, col("series_name"))
    overview = (
        pages["overview"]
        .withColumns({"page": lit("overview"), "data_type": data_type})
        .groupBy(*key_cols, "data_status")
        .agg(avg("point_value").alias("mean_value"), count("*").alias("point_count"))
    )
    detail = pages["detail"].withColumn("page", lit("detail"))
    combined = detail.unionByName(overview, allowMissingColumns=True)
    return combined.select(
        *key_cols, "mean_value", "point_count", "series_rank", "data_status"
    )


def detail_series(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return the points for all eight charted data types in long format."""
    return series.chart_points(_load_recent_observations(spark, data_dir, as_of, days))


def list_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """List the available series per user and data type, flagging the defaults."""
    return charts.available_series(detail_series(spark, data_dir, as_of, days))


def pivot_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    days: int = 30,
    data_type: str = "hrv",
    columns: Mapping[str, str] = HRV_COLUMNS,
) -> DataFrame:
    """Pivot the selected series of one data type into columns of daily means."""
    points = series.chart_points(
        _load_recent_observations(spark, data_dir, as_of, days), [data_type]
    )
    return charts.pivot(points, columns)


def steps_with_status(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return reconciled daily steps, with each day labelled as complete or partial."""
    steps = series.reconcile_daily_steps(
        _load_recent_observations(spark, data_dir, as_of, days)
    )
    return series.with_partial_day_count(steps)


def partial_days(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return days with too few step intervals, including days where none can be parsed."""
    partial_step_days = series.step_days(
        _load_recent_observations(spark, data_dir, as_of, days)
    ).filter("is_partial")
    return partial_step_days.select("user_id", "obs_date", "interval_count")


def series_steps(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return step count and step interval points before reconciliation."""
    return _load_member_points(spark, data_dir, as_of, days, "steps")


def series_resting_hr(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return resting heart rate points."""
    return _load_member_points(spark, data_dir, as_of, days, "heart_rate")


def series_sleep(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return sleep points, with the HRV status encoded from 1 to 5."""
    return _load_member_points(spark, data_dir, as_of, days, "sleep")


def series_stress(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return daily stress points, using a row's overall level if present, else its average."""
    return _load_member_points(spark, data_dir, as_of, days, "stress")


def series_hrv(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return HRV points from summaries, individual readings and legacy JSON fields."""
    return _load_member_points(spark, data_dir, as_of, days, "hrv")


def series_generic(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 30
) -> DataFrame:
    """Return a point for every numeric JSON field of data types without a dedicated chart."""
    return series.extract_generic_points(
        _load_recent_observations(spark, data_dir, as_of, days)
    )


def _load_recent_observations(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None,
    days: int,
    data_type: str | None = None,
) -> DataFrame:
    as_of = as_of or resolve_as_of(spark, data_dir)
    observations = scans.filter_recent(
        Snapshot(spark, data_dir).observations(), as_of, days
    )
    return scans.filter_matching(observations, data_type=data_type)


def _load_member_points(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None,
    days: int,
    data_type: str,
) -> DataFrame:
    return series.extract_member_points(
        _load_recent_observations(spark, data_dir, as_of, days, data_type)
    ).drop("data_type")
