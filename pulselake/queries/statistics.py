"""Statistical queries over the stored daily metric values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulselake.functions.times import date_of
from pulselake.operators import (
    correlations,
    history,
    periods,
    population,
    ranges,
    scores,
)
from pulselake.queries import resolve_as_of
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import DETAILED_METRICS, OBSERVATIONS
from pulselake.vocabulary import RANGE_DAYS


def period_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the mean, minimum and maximum of nine metrics per user and time range."""
    return periods.summarise_metrics(_load_ranged_values(spark, data_dir, as_of))


def deep_sleep_ratio(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the ratio of deep sleep to total sleep per user and time range."""
    return periods.deep_sleep_ratios(_load_ranged_values(spark, data_dir, as_of))


def metric_trends(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the linear trend, significance and percent change per user, time range and metric."""
    return periods.compute_trends(_load_ranged_values(spark, data_dir, as_of))


def correlation_matrix(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Correlate each metric pair per user and time range, using days where both have values."""
    return correlations.matrix_cells(_load_ranged_values(spark, data_dir, as_of))


def important_correlations(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each user's moderately and strongly correlated metric pairs."""
    return correlations.correlated_pairs(_load_ranged_values(spark, data_dir, as_of))


def lagged_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sleep, steps and stress with resting heart rate and HRV at lags of 0-3 days."""
    return correlations.lagged(_load_daily_values(spark, data_dir))


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing means of the summary metrics as of each recorded day."""
    return history.rolling_means(_load_daily_values(spark, data_dir))


def baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily values that are outliers against the user's preceding 30-day baseline."""
    return history.detect_anomalies(_load_daily_values(spark, data_dir))


def population_benchmarks(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Rank each user's metric means over the trailing month against all users."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    last_month = ranges.filter_trailing_days(
        _load_daily_values(spark, data_dir), date_of(as_of), RANGE_DAYS["month"]
    )
    return population.benchmark_users(last_month)


def approx_metric_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate population percentiles per metric and calendar month."""
    return population.monthly_norms(_load_daily_values(spark, data_dir))


def recovery_and_training_scores(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return recovery score, training load, fitness trend and active time per user and range."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    metrics = snapshot.read(DETAILED_METRICS)
    observations = snapshot.read(OBSERVATIONS)
    return scores.period_scores(metrics, observations, date_of(as_of))


def _load_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.finite_values(Snapshot(spark, data_dir).read(DETAILED_METRICS))


def _load_ranged_values(
    spark: SparkSession, data_dir: str, as_of: datetime | None
) -> DataFrame:
    as_of = as_of or resolve_as_of(spark, data_dir)
    return ranges.stored_by_range(
        Snapshot(spark, data_dir).read(DETAILED_METRICS), date_of(as_of)
    )
