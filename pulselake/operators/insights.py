"""Derive report tables from stored period documents.

Documents may be written by hand, so no schema is assumed: a non-object document has no members,
and a metric that is not a JSON number is read as null. Each table is derived from individual
document rows, without joins or aggregations.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    flatten,
    format_number,
    inline,
    lit,
    map_keys,
    map_values,
    posexplode,
    replace,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)

from pulselake.functions import json_values
from pulselake.functions.columns import lookup, array_or_empty
from pulselake.functions.statistics import SIGNIFICANCE_LEVEL
from pulselake.plans.ordering import keep_first_per_key
from pulselake.plans.reuse import with_column_evaluated_once
from pulselake.vocabulary import DAILY_METRICS, PERIOD_KEY, RANGE_DAYS


class KeyMetric(NamedTuple):
    """Display settings for a KPI card."""

    label: str
    unit: str | None = None
    is_whole: bool = False


KEY_METRICS = {
    "avg_steps": KeyMetric("Steps per day", is_whole=True),
    "min_steps": KeyMetric("Fewest steps in a day", is_whole=True),
    "max_steps": KeyMetric("Most steps in a day", is_whole=True),
    "total_active_time": KeyMetric("Time active", "min"),
    "avg_resting_hr": KeyMetric("Resting heart rate", "bpm"),
    "avg_avg_hrv": KeyMetric("Heart-rate variability", "ms"),
    "avg_sleep_duration": KeyMetric("Sleep per night", "hrs"),
    "avg_avg_stress": KeyMetric("Stress level"),
}
NO_DATA = "No data"


def latest_documents(user_analytics: DataFrame) -> DataFrame:
    """Return the most recently saved document per user and range, even if its period ended earlier."""
    sort_order = [
        desc(c) for c in ("created_at", "end_date", "start_date", "analytics_type")
    ]
    return keep_first_per_key(user_analytics, PERIOD_KEY, sort_order).select(
        *PERIOD_KEY,
        lookup(RANGE_DAYS, col("time_range")).alias("range_days"),
        "analytics_type",
        "start_date",
        "end_date",
        "metrics_json",
        "created_at",
    )


def with_members(documents: DataFrame) -> DataFrame:
    """Parse each document once into the ``members`` map used by the report tables."""
    return with_column_evaluated_once(
        documents, "members", json_values.members(col("metrics_json"))
    )


def get_metric(name: str | Column) -> Column:
    """Extract a top-level numeric value from a parsed document."""
    return json_values.number(col("members")[name])


def key_figures(parsed: DataFrame) -> DataFrame:
    """Return the formatted KPI cards for each document, with a placeholder for missing values."""
    cards = [
        struct(
            lit(name).alias("kpi"),
            lit(metric.label).alias("kpi_label"),
            lit(metric.unit).cast("string").alias("unit"),
            lit(metric.is_whole).alias("is_whole"),
        )
        for name, metric in KEY_METRICS.items()
    ]
    value = col("kpi_value")
    decimal_text = replace(format_number(value, 1), lit(","))
    display_text = (
        when(value.isNull(), NO_DATA)
        .when(col("is_whole"), format_number(value - value % 1, 0))
        .otherwise(concat_ws(" ", decimal_text, "unit"))
    )
    return (
        parsed.select(*PERIOD_KEY, "members", inline(array(*cards)))
        .withColumn("kpi_value", get_metric(col("kpi")))
        .select(
            *PERIOD_KEY,
            "kpi",
            "kpi_label",
            "kpi_value",
            display_text.alias("display_text"),
        )
    )


def correlation_grid(parsed: DataFrame) -> DataFrame:
    """Reshape the stored matrix for a heatmap: one row per inner key, one column per daily metric."""
    inner_keys = transform(
        map_values("matrix"), lambda cells: array_or_empty(map_keys(cells))
    )
    row_metric = explode(array_distinct(flatten(inner_keys)))
    cells = transform(
        lit(list(DAILY_METRICS)), lambda name: _matrix_cell(name, col("row_metric"))
    )
    columns = [
        col("cells")[index].alias(name) for index, name in enumerate(DAILY_METRICS)
    ]
    matrix_rows = (
        _with_matrix(parsed)
        .withColumn("row_metric", row_metric)
        .withColumn("cells", cells)
    )
    return matrix_rows.select(*PERIOD_KEY, "row_metric", *columns)


def top_correlations(parsed: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` unique metric pairs in each stored matrix by absolute correlation."""

    def build_pair(metric1: Column, metric2: Column) -> Column:
        r = _matrix_cell(metric2, metric1)
        sort_key = coalesce(-F.abs(r), lit(1.0))
        return struct(
            sort_key.alias("weakness"),
            metric1.alias("metric1"),
            metric2.alias("metric2"),
            r.alias("correlation"),
        )

    def build_metric_pairs(metric1: Column) -> Column:
        later_metrics = F.filter(map_keys("matrix"), lambda metric2: metric1 < metric2)
        return transform(later_metrics, lambda metric2: build_pair(metric1, metric2))

    ranked_pairs = sort_array(
        flatten(transform(map_keys("matrix"), build_metric_pairs))
    )
    return (
        _with_matrix(parsed)
        .select(
            *PERIOD_KEY,
            posexplode(F.slice(ranked_pairs, 1, count)).alias("position", "pair"),
        )
        .select(*PERIOD_KEY, (col("position") + 1).alias("pair_rank"), "pair.*")
        .drop("weakness")
    )


def percentage_changes(parsed: DataFrame) -> DataFrame:
    """Extract the stored percentage change of each metric."""
    pct_change = json_values.number(col("value"))
    return (
        _members_with_suffix(parsed, "_pct_change")
        .withColumn("pct_change", pct_change)
        .drop("value")
    )


def trend_labels(parsed: DataFrame) -> DataFrame:
    """Label the direction and significance of each stored trend that has a slope and a p-value."""
    trend_members = _members_with_suffix(parsed, "_trend")
    trends = with_column_evaluated_once(
        trend_members, "trend", json_values.members(col("value"))
    )
    slope = json_values.number(col("trend")["slope"])
    p_value = json_values.number(col("trend")["p_value"])
    r_squared = json_values.number(coalesce(col("trend")["r_squared"], lit("0")))
    significance = when(p_value < SIGNIFICANCE_LEVEL, "Significant").otherwise(
        "Not Significant"
    )
    return trends.filter(slope.isNotNull() & p_value.isNotNull()).select(
        *PERIOD_KEY,
        "member_name",
        "metric_name",
        when(slope > 0, "Increasing").otherwise("Decreasing").alias("direction"),
        significance.alias("significance"),
        p_value.alias("p_value"),
        r_squared.alias("r_squared"),
    )


def _with_matrix(parsed: DataFrame) -> DataFrame:
    outer_map = json_values.members(col("members")["correlations"])
    matrix = transform_values(outer_map, lambda _, cells: json_values.members(cells))
    return with_column_evaluated_once(parsed, "matrix", matrix)


def _matrix_cell(outer_key: Column, inner_key: Column) -> Column:
    return json_values.number(col("matrix")[outer_key][inner_key])


def _members_with_suffix(parsed: DataFrame, suffix: str) -> DataFrame:
    return (
        parsed.select(*PERIOD_KEY, explode("members").alias("member_name", "value"))
        .filter(col("member_name").endswith(suffix))
        .withColumn("metric_name", replace(col("member_name"), lit(suffix)))
    )
