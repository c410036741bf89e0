"""Per-user correlations between daily metrics.

Metrics are paired within each user and day, giving at most 105 pairs for the 14 metrics regardless
of table size. Pairs are aggregated in the same task that generates them, so they are never
shuffled.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from pulselake.functions.statistics import exceeds, pearson, snap_to_zero
from pulselake.operators.ranges import pivot_metrics, repartition_by_period
from pulselake.vocabulary import PERIOD_KEY

MIN_SHARED_DAYS = 3

# Thresholds on |r| above which a correlation is reported as moderate or strong.
MODERATE_ABOVE = 0.5
STRONG_ABOVE = 0.7

HABITS = ("sleep_duration", "steps", "avg_stress")
OUTCOMES = ("resting_hr", "avg_hrv")


def correlation_matrices(
    period_metrics: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the full symmetric ``matrix`` for each user and range with at least two metrics.

    The matrix is a nested map keyed by sorted metric names, holding ``shared_days`` and
    ``correlation``. ``num_partitions`` is passed to ``ranges.repartition_by_period``.
    """
    cell = struct("shared_days", "correlation")
    triangles = (
        _upper_triangle(period_metrics, num_partitions)
        .groupBy(*PERIOD_KEY, "metric1")
        .agg(map_from_entries(collect_list(struct("metric2", cell))).alias("cells"))
        .groupBy(*PERIOD_KEY)
        .agg(
            map_from_entries(collect_list(struct("metric1", "cells"))).alias(
                "triangle"
            ),
            sort_array(collect_list("metric1")).alias("names"),
        )
    )
    empty_cell = struct(
        lit(0).alias("shared_days"), lit(None).cast("double").alias("correlation")
    )

    def get_cell(row: Column, col: Column) -> Column:
        upper_cell = F.col("triangle")[least(row, col)][greatest(row, col)]
        return coalesce(upper_cell, empty_cell)

    def build_row(row: Column) -> Column:
        return map_from_arrays(
            "names", transform("names", lambda col: get_cell(row, col))
        )

    matrix = map_from_arrays("names", transform("names", build_row))
    return triangles.filter(size("names") >= 2).select(
        *PERIOD_KEY, matrix.alias("matrix")
    )


def matrix_cells(period_metrics: DataFrame) -> DataFrame:
    """Explode :func:`correlation_matrices` into one row per ordered pair of metrics."""
    return (
        correlation_matrices(period_metrics)
        .select(*PERIOD_KEY, explode_outer("matrix").alias("metric1", "cells"))
        .select(*PERIOD_KEY, "metric1", explode("cells").alias("metric2", "cell"))
        .select(*PERIOD_KEY, "metric1", "metric2", "cell.*")
    )


def classify_strength(correlation: Column) -> Column:
    """Return ``strong``, ``moderate``, or null if the correlation is too weak to report."""
    return when(exceeds(correlation, STRONG_ABOVE), "strong").when(
        exceeds(correlation, MODERATE_ABOVE), "moderate"
    )


def correlated_pairs(period_metrics: DataFrame) -> DataFrame:
    """Return each moderately or strongly correlated pair once, with ``metric1 < metric2``."""
    return (
        _upper_triangle(period_metrics)
        .withColumn("strength", classify_strength(F.col("correlation")))
        .filter((F.col("metric1") < F.col("metric2")) & F.col("strength").isNotNull())
    )


def lagged(
    metrics_df: DataFrame,
    habits: Sequence[str] = HABITS,
    outcomes: Sequence[str] = OUTCOMES,
    max_lag_days: int = 3,
) -> DataFrame:
    """Correlate each habit with each outcome up to ``max_lag_days`` calendar days later."""
    metrics = list(dict.fromkeys([*habits, *outcomes]))
    daily_df = pivot_metrics(metrics_df, ["user_id", "metric_date"], metrics)
    date_window = Window.partitionBy("user_id").orderBy(unix_date("metric_date"))
    pairs = [
        struct(
            lit(habit).alias("driver_metric"),
            lit(outcome).alias("outcome_metric"),
            lit(lag).alias("lag_days"),
            F.col(habit).alias("x"),
            F.max(outcome).over(date_window.rangeBetween(lag, lag)).alias("y"),
        )
        for habit, outcome, lag in product(habits, outcomes, range(max_lag_days + 1))
    ]
    return (
        daily_df.select("user_id", array(*pairs).alias("pairs"))
        .select("user_id", inline("pairs"))
        .dropna(subset=["x", "y"])
        .groupBy("user_id", "driver_metric", "outcome_metric", "lag_days")
        .agg(count("*").cast("int").alias("pair_count"), _correlation())
        .filter(F.col("pair_count") >= MIN_SHARED_DAYS)
    )


def _correlation() -> Column:
    r = when(count("*") >= MIN_SHARED_DAYS, pearson(F.col("x"), F.col("y")))
    return snap_to_zero(r).alias("correlation")


def _upper_triangle(
    period_metrics: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute the matrix cells with ``metric1 <= metric2`` that have at least one shared day."""
    daily_df = (
        repartition_by_period(period_metrics, num_partitions)
        .groupBy(*PERIOD_KEY, "metric_date")
        .agg(
            sort_array(collect_list(struct("metric_name", "metric_value"))).alias("day")
        )
    )
    remaining_metrics = F.slice("day", F.col("position") + 1, size("day"))
    return (
        daily_df.select("*", posexplode_outer("day").alias("position", "one"))
        .select(
            *PERIOD_KEY,
            F.col("one.metric_name").alias("metric1"),
            F.col("one.metric_value").alias("x"),
            inline(remaining_metrics).alias("metric2", "y"),
        )
        .groupBy(*PERIOD_KEY, "metric1", "metric2")
        .agg(count("*").cast("int").alias("shared_days"), _correlation())
    )
