"""Population statistics for daily metrics. Metrics are hot keys, so none is sorted in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    get,
    log1p,
    percentile_approx,
    signum,
    trunc,
)

from pulselake.functions.statistics import percent
from pulselake.plans.ordering import with_preceding_count
from pulselake.plans.reuse import checkpointed

# The relative rank error of an approximate percentile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000

_TIE_DECIMALS = 6
_BUCKETS_PER_LOG_UNIT = 4096


def approx_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    count_alias: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute each group's exact value count and approximate percentiles using mergeable sketches."""
    estimates = percentile_approx(
        value_column, [pct / 100 for pct in percentiles], _SKETCH_ACCURACY
    )
    columns = [
        get(estimates, index).alias(f"p{pct:02}")
        for index, pct in enumerate(percentiles)
    ]
    return df.groupBy(*group_keys).agg(count(value_column).alias(count_alias), *columns)


def monthly_norms(daily_metrics: DataFrame) -> DataFrame:
    """Compute percentiles of each metric per calendar month, weighting all user-days equally."""
    with_month = daily_metrics.withColumn("month_start", trunc("metric_date", "month"))
    group_keys = ["metric_name", "month_start"]
    return approx_percentiles(
        with_month, group_keys, "metric_value", "value_count", (5, 25, 50, 75, 95)
    )


def benchmark_users(daily_metrics: DataFrame) -> DataFrame:
    """Compute each user's mean per metric and the exact percentage of users with a lower mean."""
    # Checkpoint because the rounded means are a join key, so every use must see identical doubles.
    user_means = checkpointed(
        daily_metrics.groupBy("user_id", "metric_name")
        .agg(avg("metric_value").alias("user_avg"))
        .withColumn("level", F.round("user_avg", _TIE_DECIMALS))
    )
    cumulative_counts = with_preceding_count(
        user_means.groupBy("metric_name", "level").agg(count("*").alias("users")),
        group="metric_name",
        order=["level"],
        slice_number=_log_bucket(col("level")),
        weight=col("users"),
    )
    population = user_means.groupBy("metric_name").agg(
        count("*").alias("user_count"), avg("user_avg").alias("population_avg")
    )
    return user_means.join(
        cumulative_counts.join(population, "metric_name"), ["metric_name", "level"]
    ).select(
        "user_id",
        "metric_name",
        "user_avg",
        "user_count",
        "population_avg",
        percent(col("count_before"), col("user_count")).alias("percent_below"),
    )


def _log_bucket(value: Column) -> Column:
    """Assign ordered log-scale buckets, which suit both large (steps) and small (hours) values."""
    return floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
