"""Queries that fit models and, where applicable, evaluate them on a holdout of recent days."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulselake.functions.times import date_of
from pulselake.models import resting_heart_rate
from pulselake.models.hrv_status import classify_nights
from pulselake.models.robust_trends import huber_trends
from pulselake.models.segments import segment_users
from pulselake.models.steps_forecast import forecast_steps
from pulselake.operators.ranges import finite_values
from pulselake.plans.reuse import checkpointed, new_scratch_path
from pulselake.queries import resolve_as_of
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import DETAILED_METRICS


def robust_metric_trends(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Fit a quarterly trend per user and metric with outlier-robust Huber regression."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    return huber_trends(_load_daily_values(spark, data_dir), date_of(as_of)).drop(
        "has_converged"
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into four segments by typical steps, resting heart rate and sleep."""
    return segment_users(_load_daily_values(spark, data_dir))


def resting_hr_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    holdout_days: int = 14,
    model_path: str | None = None,
) -> DataFrame:
    """Fit and save a resting heart rate model on sleep, stress and steps; return predictions."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    cutoff = date_of(as_of) - timedelta(days=holdout_days)
    features = checkpointed(
        resting_heart_rate.build_daily_features(
            _load_daily_values(spark, data_dir), cutoff
        )
    )
    coefficients = resting_heart_rate.fit(features)
    resting_heart_rate.save_coefficients(
        spark, coefficients, model_path or new_scratch_path(spark)
    )
    return resting_heart_rate.predict(features, coefficients)


def steps_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    horizon_days: int = 7,
) -> DataFrame:
    """Backtest the steps forecast on the last ``horizon_days``; return forecasts and actuals."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    cutoff = date_of(as_of) - timedelta(days=horizon_days)
    return forecast_steps(_load_daily_values(spark, data_dir), cutoff, horizon_days)


def hrv_status_classifier(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    holdout_days: int = 21,
) -> DataFrame:
    """Train on earlier nights and predict each recent night's heart rate variability status."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    cutoff = date_of(as_of) - timedelta(days=holdout_days)
    return classify_nights(Snapshot(spark, data_dir).observations(), cutoff)


def _load_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return finite_values(Snapshot(spark, data_dir).read(DETAILED_METRICS))
