"""Summary statistics and linear trends per time range; see :mod:`pulselake.operators.ranges`."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    max_by,
    min_by,
    regr_slope,
    row_number,
    try_divide,
    unix_date,
    when,
)

from pulselake.functions.statistics import (
    SIGNIFICANCE_LEVEL,
    correlation_p_value,
    pearson,
    snap_to_zero,
    has_multiple_values,
)
from pulselake.operators.ranges import metric_mean
from pulselake.vocabulary import PERIOD_KEY, SUMMARISED_METRICS

MIN_TREND_DAYS = 3

SERIES_KEY = (*PERIOD_KEY, "metric_name")
SUMMARY_COLUMNS = ("avg_value", "min_value", "max_value")
TREND_COLUMNS = ("slope", "r_squared", "p_value", "significant")


def summarise_metrics(ranged: DataFrame) -> DataFrame:
    """Compute the day count, mean, minimum and maximum of each summarised metric."""
    selected_metrics = ranged.filter(col("metric_name").isin(*SUMMARISED_METRICS))
    return selected_metrics.groupBy(*SERIES_KEY).agg(*_summary_aggregates())


def deep_sleep_ratios(ranged: DataFrame) -> DataFrame:
    """Compute the ratio of mean deep sleep to mean sleep duration for periods where it is defined."""
    return (
        ranged.filter(col("metric_name").isin("deep_sleep", "sleep_duration"))
        .groupBy(*PERIOD_KEY)
        .agg(
            metric_mean("deep_sleep", "metric_value").alias("avg_deep_sleep"),
            metric_mean("sleep_duration", "metric_value").alias("avg_sleep_duration"),
            deep_sleep_ratio("metric_value").alias("deep_sleep_ratio"),
        )
        .filter(col("deep_sleep_ratio").isNotNull())
    )


def deep_sleep_ratio(value_column: str) -> Column:
    """Aggregate long-format rows into a ratio of means. The two means may cover different nights."""
    avg_sleep = metric_mean("sleep_duration", value_column)
    return when(
        avg_sleep > 0, try_divide(metric_mean("deep_sleep", value_column), avg_sleep)
    )


def compute_trends(ranged: DataFrame) -> DataFrame:
    """Compute the least-squares trend and percentage change of each series with enough days.

    ``slope`` is per recorded day, ignoring date gaps; ``slope_per_day`` is per calendar day.
    """
    trends = _fit_trends(ranged).filter(col("day_count") >= MIN_TREND_DAYS)
    return trends.select(
        *SERIES_KEY, "day_count", *TREND_COLUMNS, "slope_per_day", "pct_change"
    )


def statistics(ranged: DataFrame) -> DataFrame:
    """Compute summary and trend columns for each series, with nulls where they do not apply."""
    is_summarised = col("metric_name").isin(*SUMMARISED_METRICS)
    summary = [
        when(is_summarised, snap_to_zero(col(c))).alias(c) for c in SUMMARY_COLUMNS
    ]
    return _fit_trends(ranged).select(
        *SERIES_KEY, "day_count", *summary, *TREND_COLUMNS, "pct_change"
    )


def _summary_aggregates() -> list[Column]:
    return [
        count("*").cast("int").alias("day_count"),
        avg("metric_value").alias("avg_value"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
    ]


def _fit_trends(ranged: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("metric_date")
    return (
        ranged.withColumn("position", row_number().over(series_window))
        .groupBy(*SERIES_KEY)
        .agg(*_fit_aggregates())
        .withColumns(_fit_quality())
        .withColumn("significant", col("p_value") < SIGNIFICANCE_LEVEL)
    )


@cache
def _fit_aggregates() -> list[Column]:
    value = col("metric_value")
    has_enough_days = count("*") >= MIN_TREND_DAYS

    def zero_if_constant(statistic: Column) -> Column:
        return when(
            has_enough_days, when(has_multiple_values(value), statistic).otherwise(0.0)
        )

    def fit_slope(x: Column) -> Column:
        return snap_to_zero(zero_if_constant(regr_slope(value, x)))

    first = min_by(value, "metric_date")
    last = max_by(value, "metric_date")
    pct_change = when(has_enough_days, try_divide(last - first, first) * 100)
    return [
        *_summary_aggregates(),
        fit_slope(col("position")).alias("slope"),
        fit_slope(unix_date("metric_date")).alias("slope_per_day"),
        zero_if_constant(pearson(col("position"), value)).alias("r"),
        snap_to_zero(pct_change).alias("pct_change"),
    ]


@cache
def _fit_quality() -> dict[str, Column]:
    r = col("r")
    return {
        "r_squared": snap_to_zero(r * r),
        "p_value": snap_to_zero(correlation_p_value(r, col("day_count"))),
    }
