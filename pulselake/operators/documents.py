"""Build the JSON document of summaries, trends and correlations for each user and time range."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    create_map,
    date_sub,
    flatten,
    format_string,
    lit,
    map_entries,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

from pulselake.functions.columns import lookup
from pulselake.functions.times import as_timestamp_column, utc_date
from pulselake.operators import correlations, periods, ranges
from pulselake.vocabulary import PERIOD_KEY, RANGE_DAYS

ANALYTICS_TYPE = "biometric"

# The deepest leaves are the correlation matrix cells and the fields of important_correlations.
MAX_DEPTH = 3

# Each task holds aggregation buffers for every metric pair, about 30 kB per period. Spark sizes
# partitions by shuffle bytes, which are small here and do not reflect that memory use.
PERIODS_PER_TASK = 3000


def build_period_documents(
    ranged: DataFrame,
    observed_periods: DataFrame | None = None,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Build one ``metrics_json`` per user and time range, with its members sorted.

    Null statistics are omitted, but the correlation matrix keeps its null cells. A period in
    ``observed_periods`` with no values gets ``{}``. These periods are counted up front to limit
    each task to roughly :data:`PERIODS_PER_TASK`.
    Pass a precomputed ``periods.statistics(ranged)`` as ``statistics`` to reuse it.
    """
    num_partitions = (
        None if observed_periods is None else _partition_count(observed_periods)
    )
    partitioned = ranges.repartition_by_period(ranged, num_partitions)
    if statistics is None:
        statistics = periods.statistics(partitioned)
    members = _statistic_members(statistics).unionByName(
        _correlation_members(partitioned, num_partitions)
    )
    if observed_periods is not None:
        members = members.unionByName(observed_periods, allowMissingColumns=True)
    body = array_join(sort_array(flatten(collect_list("members"))), ",")
    document = concat(lit("{"), body, lit("}"))
    return members.groupBy(*PERIOD_KEY).agg(document.alias("metrics_json"))


def build_documents_by_end_date(
    ranged: DataFrame, observed_periods: DataFrame
) -> DataFrame:
    """Build one ``metrics_json`` per observed period and ``as_of``, a column in both inputs."""
    period = struct("time_range", "as_of")
    period_keys = observed_periods.select("user_id", period.alias("time_range"))
    values = ranged.withColumn("time_range", period).join(
        period_keys, list(PERIOD_KEY), "left_semi"
    )
    return build_period_documents(values, period_keys).select(
        "user_id", "time_range.*", "metrics_json"
    )


def to_records(user_periods: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add the metadata columns needed to store each period's document for the ``as_of`` date."""
    end_date = utc_date(as_timestamp_column(as_of))
    return user_periods.withColumns(
        {
            "analytics_type": lit(ANALYTICS_TYPE),
            "start_date": date_sub(end_date, lookup(RANGE_DAYS, col("time_range"))),
            "end_date": end_date,
            "created_at": as_timestamp_column(as_of),
        }
    )


def _partition_count(observed_periods: DataFrame) -> int:
    """Return the partitions needed, rounded up to a multiple of the cores, at most one per period."""
    num_periods = observed_periods.count()
    cores = observed_periods.sparkSession.sparkContext.defaultParallelism
    return min(num_periods, cores * math.ceil(num_periods / (cores * PERIODS_PER_TASK)))


def _json_member(name: Column, value: Column) -> Column:
    """Return the JSON fragment ``"name":value``, or null if the value is null."""
    json_object = to_json(create_map(name, value))
    return when(value.isNotNull(), regexp_extract(json_object, r"(?s)\{(.*)\}", 1))


def _statistic_members(statistics: DataFrame) -> DataFrame:
    trend = when(col("slope").isNotNull(), struct(*periods.TREND_COLUMNS))
    columns_by_template = {
        "avg_%s": col("avg_value"),
        "min_%s": col("min_value"),
        "max_%s": col("max_value"),
        "%s_trend": trend,
        "%s_pct_change": col("pct_change"),
    }
    metric_members = [
        _json_member(format_string(template, "metric_name"), value)
        for template, value in columns_by_template.items()
    ]
    ratio = _json_member(lit("deep_sleep_ratio"), periods.deep_sleep_ratio("avg_value"))
    members = array_append(flatten(collect_list(array(*metric_members))), ratio)
    return statistics.groupBy(*PERIOD_KEY).agg(members.alias("members"))


def _correlation_members(ranged: DataFrame, num_partitions: int | None) -> DataFrame:
    def build_pair(row: Column, column: Column) -> Column:
        r = column["value"]["correlation"]
        return struct(
            row["key"].alias("metric1"),
            column["key"].alias("metric2"),
            r.alias("correlation"),
            when(row["key"] < column["key"], correlations.classify_strength(r)).alias(
                "strength"
            ),
        )

    pairs = transform(
        map_entries("matrix"),
        lambda row: transform(
            map_entries(row["value"]), lambda column: build_pair(row, column)
        ),
    )
    important_pairs = F.filter(
        flatten(pairs), lambda pair: pair["strength"].isNotNull()
    )
    coefficients = transform_values(
        "matrix",
        lambda _, row: transform_values(row, lambda _, cell: cell["correlation"]),
    )
    members = array(
        _json_member(lit("correlations"), coefficients),
        _json_member(lit("important_correlations"), important_pairs),
    )
    return correlations.correlation_matrices(ranged, num_partitions).select(
        *PERIOD_KEY, members.alias("members")
    )
