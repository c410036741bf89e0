"""Aggregate observations into the 14 daily health metrics.

Each observation is first mapped to a metric *source*, which determines its role and ``amount``.
One aggregation per user and day then computes the metrics from those roles, with no joins. Both
aggregations either use partial aggregation before shuffling or share a single shuffle.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    create_map,
    from_json,
    get,
    greatest,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from pulselake.functions import json_values
from pulselake.functions.times import SECONDS_PER_HOUR
from pulselake.operators.scans import with_obs_date
from pulselake.plans.ordering import repartition_by_key
from pulselake.vocabulary import DAILY_METRICS, STEP_COUNT_NAME, STEP_INTERVAL_PREFIX


class MetricSource(NamedTuple):
    """Mapping from a data type's JSON member to its role in the daily aggregation."""

    data_type: str
    member: str
    role: str
    name_prefix: str = ""


# Step sources are matched by metric name. The oldest loader wrote daily totals as JSON strings.
_STEP_INTERVAL = MetricSource("steps", "steps", "step_interval")
_STEP_COUNT = MetricSource("steps", "count", "step_total")
_LEGACY_STEPS = MetricSource("steps", "total", "step_total")

# For other data types, the first non-blank member in this order determines the source.
SOURCES = (
    _STEP_INTERVAL,
    _STEP_COUNT,
    _LEGACY_STEPS,
    MetricSource("heart_rate", "restingHeartRate", "general_resting_hr"),
    MetricSource("heart_rate", "value", "avg_hr", name_prefix="heart_rate"),
    MetricSource("heart_rate", "avgHeartRate", "avg_hr"),
    MetricSource("heart_rate", "heartRateValues", "avg_hr"),
    MetricSource("resting_hr", "value", "resting_hr"),
    MetricSource("resting_hr", "restingHeartRate", "resting_hr"),
    MetricSource("sleep", "sleepTimeSeconds", "sleep_duration"),
    MetricSource("sleep", "totalSleepTimeSeconds", "sleep_duration"),
    MetricSource("sleep", "deepSleepSeconds", "deep_sleep"),
    MetricSource("stress", "avgStressLevel", "avg_stress"),
    MetricSource("stress", "overallStressLevel", "avg_stress"),
    MetricSource("stress", "value", "avg_stress", name_prefix="stress"),
    MetricSource("hrv", "weeklyAvg", "hrv_weekly_avg"),
    MetricSource("hrv", "lastNightAvg", "hrv_last_night_avg"),
    MetricSource("hrv", "lastNight5MinHigh", "hrv_5min_high"),
    MetricSource("hrv", "lastNight5MinLow", "hrv_5min_low"),
    MetricSource("hrv", "hrvValue", "hrv_readings_avg"),
    MetricSource("hrv", "avgHRV", "legacy_hrv"),
    MetricSource("hrv", "value", "legacy_hrv", name_prefix="hrv"),
    MetricSource("body_battery", "bodyBatteryValue", "avg_body_battery"),
    MetricSource(
        "body_battery", "value", "avg_body_battery", name_prefix="body_battery"
    ),
    MetricSource("spo2", "avgSpo2", "avg_spo2"),
    MetricSource("spo2", "value", "avg_spo2", name_prefix="spo2"),
)
DAILY_TYPES = tuple(dict.fromkeys(source.data_type for source in SOURCES))

# The only member whose value may be an array of samples.
_SAMPLE_LIST_MEMBER = "heartRateValues"

# When several metric names share a role, prefer the earliest last_ts and break ties by name.
_PRECEDENCE = ("last_ts", "metric_name")

# Relative tolerance for floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-9


def collapse_daily(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the earliest value per user, UTC day, data type, metric name and ``by`` columns."""
    return (
        _with_metric_date(observations)
        .groupBy("user_id", "metric_date", *by, "data_type", "metric_name")
        .agg(
            min_by("value_json", "ts").alias("value_json"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("row_count"),
        )
    )


def daily_metrics(
    observations: DataFrame,
    data_types: Sequence[str] = DAILY_TYPES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute all daily metrics for each user and day with an observation in ``data_types``.

    Only the earliest row per day and metric name is used, so an intraday series contributes its
    first reading; :func:`intraday_means` uses all readings. Malformed values are ignored, but
    implausible values are not filtered out.
    """
    filtered_df = observations.filter(col("data_type").isin(*data_types))
    return _days(filtered_df, data_types, by, struct(*_PRECEDENCE)).drop("last_ts")


def observed_days(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`daily_metrics` and ``last_ts`` for every day with a row of any data type.

    Rows outside ``DAILY_TYPES`` have their type, name and value nulled, leaving one row per day.

    Both aggregations share one shuffle and sort by user and date. Most metric names occur once a
    day, so partitioning by name would split each day and reshuffle nearly every row along with the
    aggregation buffers of all metrics. A high-volume user's days still go to different tasks.
    """
    is_daily_type = col("data_type").isin(*DAILY_TYPES)
    masked_columns = ("data_type", "metric_name", "value_json")
    masked_df = observations.withColumns(
        {name: when(is_daily_type, col(name)) for name in masked_columns}
    )
    partitioned_df = repartition_by_key(with_obs_date(masked_df), "user_id", "obs_date")
    # An integer rank keeps the aggregation buffers fixed-width, which enables whole-stage codegen.
    precedence_window = Window.partitionBy("user_id", "metric_date", *by).orderBy(
        *_PRECEDENCE
    )
    return _days(partitioned_df, DAILY_TYPES, by, row_number().over(precedence_window))


def intraday_means(observations: DataFrame) -> DataFrame:
    """Compute daily heart rate and stress means over all readings, with sample counts."""
    data_types = ("heart_rate", "stress")
    filtered_df = _with_metric_date(
        observations.filter(col("data_type").isin(*data_types))
    )
    return (
        _with_amounts(filtered_df, data_types)
        .groupBy("user_id", "metric_date")
        .agg(
            _mean("avg_hr").alias("avg_hr"),
            _sample_count("avg_hr").alias("hr_samples"),
            _mean("avg_stress").alias("avg_stress"),
            _sample_count("avg_stress").alias("stress_samples"),
        )
    )


def to_long(df: DataFrame) -> DataFrame:
    """Unpivot daily metrics into ``metric_name`` and ``metric_value`` rows, dropping nulls."""
    keys = [column for column in df.columns if column not in DAILY_METRICS]
    metric_structs = [
        struct(lit(name).alias("metric_name"), col(name).alias("metric_value"))
        for name in DAILY_METRICS
    ]
    return df.select(*keys, inline(array(*metric_structs))).filter(
        col("metric_value").isNotNull()
    )


def diff_daily_metrics(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of daily metrics, returning each ``old_value`` and ``new_value``.

    ``outcome`` is ``added``, ``withdrawn``, ``changed`` or ``unchanged`` (within rounding error).
    """
    join_keys = ["user_id", "metric_date"]
    old = col("old_value")
    new = col("new_value")
    old_df, new_df = (
        df.select(*join_keys, struct(*DAILY_METRICS).alias(name))
        for df, name in [(before, "earlier"), (after, "later")]
    )
    metric_structs = [
        struct(
            lit(name).alias("metric_name"),
            col("earlier")[name].alias("old_value"),
            col("later")[name].alias("new_value"),
        )
        for name in DAILY_METRICS
    ]
    is_close = F.abs(new - old) <= _ROUNDING_TOLERANCE * greatest(F.abs(old), lit(1))
    outcome = (
        when(old.isNull(), "added")
        .when(new.isNull(), "withdrawn")
        .when((new == old) | is_close, "unchanged")
        .otherwise("changed")
    )
    joined_df = old_df.join(new_df, join_keys, "full").select(
        *join_keys, inline(array(*metric_structs))
    )
    return joined_df.filter(old.isNotNull() | new.isNotNull()).withColumn(
        "outcome", outcome
    )


def _days(
    observations: DataFrame, data_types: Sequence[str], by: Sequence[str], rank: Column
) -> DataFrame:
    ranked_df = _with_amounts(collapse_daily(observations, by), data_types).withColumn(
        "rank", rank
    )
    agg_exprs = _metric_aggregates()
    return ranked_df.groupBy("user_id", "metric_date", *by).agg(
        *[agg_exprs[name].alias(name) for name in DAILY_METRICS],
        F.max("last_ts").alias("last_ts")
    )


def _with_metric_date(observations: DataFrame) -> DataFrame:
    return with_obs_date(observations).withColumnRenamed("obs_date", "metric_date")


def _with_amounts(rows: DataFrame, data_types: Sequence[str]) -> DataFrame:
    """Add ``source``, ``amount`` and ``samples`` (the number of readings summed in ``amount``).

    ``source`` is an integer index into :data:`SOURCES` because every aggregate filters on it.
    """
    input_columns = rows.columns
    for name, column in _amount_expressions(tuple(data_types)).items():
        rows = rows.withColumn(name, column)
    return rows.select(*input_columns, "source", "tally.*")


# Cached because building these expressions takes thousands of JVM calls and streams reuse them.
@cache
def _amount_expressions(data_types: tuple[str, ...]) -> dict[str, Column]:
    raw_json = col("value_json")
    name = col("metric_name")
    value = col("value")
    is_steps = col("data_type") == "steps"
    is_legacy_steps = is_steps & (name == "steps") & json_values.is_quoted(raw_json)
    members = when(
        is_legacy_steps,
        create_map(lit(_LEGACY_STEPS.member), json_values.decoded(raw_json)),
    ).otherwise(json_values.reading_members(unwrap=True))

    source_idx = when(
        is_steps,
        when(name.startswith(STEP_INTERVAL_PREFIX), SOURCES.index(_STEP_INTERVAL))
        .when(name == STEP_COUNT_NAME, SOURCES.index(_STEP_COUNT))
        .when(is_legacy_steps, SOURCES.index(_LEGACY_STEPS)),
    )
    for data_type in data_types:
        if data_type != "steps":
            source_idx = source_idx.when(
                col("data_type") == data_type, _resolve_source(data_type)
            )

    step_count = json_values.any_count(value).try_cast("bigint").cast("double")
    sum_count = (
        when(is_steps, _sum_count_struct(step_count, lit(1)))
        .when(
            value.startswith("[") & (col("member") == _SAMPLE_LIST_MEMBER),
            _list_sum_count(value),
        )
        .otherwise(_sum_count_struct(json_values.any_number(value), lit(1)))
    )
    return {
        "members": members,
        "source": source_idx,
        "member": get(lit([source.member for source in SOURCES]), "source"),
        "value": col("members")[col("member")],
        "tally": sum_count,
    }


def _resolve_source(data_type: str) -> Column:
    """Return the index of the first source with a matching non-blank member, numeric or not."""
    candidates = []
    for index, source in enumerate(SOURCES):
        if source.data_type == data_type:
            is_match = json_values.has_content(col("members")[source.member])
            if source.name_prefix:
                is_match &= col("metric_name").startswith(source.name_prefix)
            candidates.append(when(is_match, index))
    return coalesce(*candidates)


def _sum_count_struct(amount: Column, samples: Column) -> Column:
    return struct(amount.alias("amount"), samples.alias("samples"))


def _list_sum_count(array_json: Column) -> Column:
    """Sum and count a JSON array's non-blank items. The sum is null if any is non-numeric."""
    items = transform(
        from_json(array_json, "array<variant>"), lambda item: to_json(item)
    )
    return aggregate(
        F.filter(items, json_values.has_content),
        _sum_count_struct(lit(0.0), lit(0)),
        lambda acc, item: _sum_count_struct(
            acc["amount"] + json_values.any_number(item), acc["samples"] + 1
        ),
    )


@cache
def _metric_aggregates() -> dict[str, Column]:
    last_night = _highest_priority_amount("hrv_last_night_avg")
    weekly = _highest_priority_amount("hrv_weekly_avg")
    hrv_readings = _mean("hrv_readings_avg")
    return {
        "steps": greatest(
            F.max(when(col("data_type") == "steps", 0.0)),
            F.max(_amount("step_total")),
            F.sum(_amount("step_interval")),
        ),
        "resting_hr": coalesce(
            _highest_priority_amount("resting_hr"),
            _highest_priority_amount("general_resting_hr"),
        ),
        "avg_hr": _mean("avg_hr"),
        "sleep_duration": _highest_priority_amount("sleep_duration") / SECONDS_PER_HOUR,
        "deep_sleep": _highest_priority_amount("deep_sleep") / SECONDS_PER_HOUR,
        "avg_stress": _mean("avg_stress"),
        "avg_hrv": coalesce(last_night, weekly, hrv_readings, _mean("legacy_hrv")),
        "avg_body_battery": _mean("avg_body_battery"),
        "avg_spo2": _mean("avg_spo2"),
        "hrv_weekly_avg": weekly,
        "hrv_last_night_avg": last_night,
        "hrv_5min_high": _highest_priority_amount("hrv_5min_high"),
        "hrv_5min_low": _highest_priority_amount("hrv_5min_low"),
        "hrv_readings_avg": hrv_readings,
    }


def _amount(role: str) -> Column:
    source_indices = [
        index for index, source in enumerate(SOURCES) if source.role == role
    ]
    return when(col("source").isin(source_indices), col("amount"))


def _sample_count(role: str) -> Column:
    return F.sum(when(_amount(role).isNotNull(), col("samples")).otherwise(0))


def _mean(role: str) -> Column:
    return try_divide(F.sum(_amount(role)), _sample_count(role))


def _highest_priority_amount(role: str) -> Column:
    return min_by("amount", when(_amount(role).isNotNull(), col("rank")))
