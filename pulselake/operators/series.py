"""Numeric chart points from raw observations.

Charts show what the device sent: zeros and duplicate points are kept, and each JSON member is
parsed independently. Pass observations already filtered to the displayed time range, or pass the
output of :func:`extract_chart_readings` to build several charts from a single parse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline_outer,
    lit,
    map_contains_key,
    map_entries,
    struct,
    when,
)

from pulselake.functions import json_values
from pulselake.functions.columns import lookup
from pulselake.functions.times import utc_midnight
from pulselake.operators.scans import with_obs_date
from pulselake.plans.reuse import with_column_evaluated_once
from pulselake.vocabulary import (
    HRV_STATUS_CODES,
    OBSERVATION_KEY,
    STEP_COUNT_NAME,
    STEP_INTERVAL_PREFIX,
)

CHARTED_TYPES = (
    "steps",
    "heart_rate",
    "sleep",
    "stress",
    "hrv",
    "body_battery",
    "spo2",
    "respiration",
)

# Maps each data type's charted JSON members to their series names. Any other type
# gets a series for every numeric member.
SERIES_BY_MEMBER = {
    "steps": {"count": "steps", "steps": "step_intervals"},
    "heart_rate": {"restingHeartRate": "restingHeartRate"},
    "resting_hr": {"restingHeartRate": "restingHeartRate"},
    "sleep": {
        "sleepTimeSeconds": "sleepTimeSeconds",
        "totalSleepTimeSeconds": "sleepTimeSeconds",
        "avgOvernightHrv": "avgOvernightHrv",
        "bodyBatteryChange": "bodyBatteryChange",
        "hrvStatus": "hrvStatus",
    },
    "stress": {"overallStressLevel": "stress_level", "avgStressLevel": "stress_level"},
    "hrv": {
        "weeklyAvg": "weeklyAvg",
        "lastNightAvg": "lastNightAvg",
        "lastNight5MinHigh": "lastNight5MinHigh",
        "lastNight5MinLow": "lastNight5MinLow",
        "hrvValue": "hrvReading",
        "avgHRV": "avgHRV",
        "avg_hrv": "avgHRV",
    },
}

# A full day has 96 step intervals; days below this threshold are treated as partial.
COMPLETE_DAY_INTERVALS = 80
PARTIAL_DATA = "Partial Data"
COMPLETE_DATA = "Complete Data"

_POINT_COLUMNS = (
    "user_id",
    "data_type",
    "ts",
    "obs_date",
    "series_name",
    "point_value",
)


def extract_member_points(observations: DataFrame) -> DataFrame:
    """Return one point per observation and charted JSON member with a numeric value."""
    return _extract_points(observations).filter(col("member_name").isNotNull())


def extract_generic_points(observations: DataFrame) -> DataFrame:
    """Return the points for data types that have no dedicated chart."""
    return extract_member_points(
        observations.filter(~col("data_type").isin(*SERIES_BY_MEMBER))
    )


def step_days(observations: DataFrame) -> DataFrame:
    """Compute the maximum step count, interval sum and interval count per user and date."""
    is_count = col("metric_name") == STEP_COUNT_NAME
    steps_df = with_obs_date(observations).filter(
        (col("data_type") == "steps") & (is_count | is_step_interval())
    )
    steps = col("point_value")
    if not _is_parsed(steps_df):
        members = json_values.reading_members(unwrap=True)
        steps_df = steps_df.withColumn("value", members[_step_member()])
        steps = json_values.any_number(col("value"))
    weight = col("reading_count") if "reading_count" in steps_df.columns else lit(1)
    return (
        steps_df.groupBy("user_id", "obs_date")
        .agg(
            F.max(when(is_count, steps)).alias("counted_steps"),
            F.sum(when(~is_count, steps)).alias("interval_steps"),
            F.sum(when(is_count, 0).otherwise(weight)).alias("interval_count"),
        )
        .withColumn(
            "is_partial", col("interval_count").between(1, COMPLETE_DAY_INTERVALS - 1)
        )
    )


def is_step_interval() -> Column:
    """Return whether a row is an intraday step interval."""
    return (col("data_type") == "steps") & col("metric_name").startswith(
        STEP_INTERVAL_PREFIX
    )


def reconcile_daily_steps(observations: DataFrame) -> DataFrame:
    """Return the greater of each day's step count and interval sum, with a completeness status."""
    return (
        step_days(observations)
        .select(
            "user_id",
            "obs_date",
            greatest("counted_steps", "interval_steps").alias("steps"),
            "interval_count",
            when(col("is_partial"), PARTIAL_DATA)
            .otherwise(COMPLETE_DATA)
            .alias("data_status"),
        )
        .filter(col("steps").isNotNull())
    )


def with_partial_day_count(steps: DataFrame) -> DataFrame:
    """Add each user's count of partially recorded days to the reconciled steps."""
    partial_count = count_if(col("data_status") == PARTIAL_DATA)
    return steps.withColumn(
        "partial_days", partial_count.over(Window.partitionBy("user_id"))
    )


def chart_points(
    observations: DataFrame, data_types: Sequence[str] = CHARTED_TYPES
) -> DataFrame:
    """Return all points for ``data_types`` in long format, with steps as one point per day."""
    filtered = observations.filter(col("data_type").isin(*data_types))
    step_points = reconcile_daily_steps(filtered).withColumns(
        {
            "data_type": lit("steps"),
            "ts": utc_midnight(col("obs_date")),
            "series_name": lit("steps"),
            "point_value": col("steps"),
        }
    )
    other_points = _extract_points(filtered.filter(col("data_type") != "steps"))
    return other_points.select(*_POINT_COLUMNS).unionByName(
        step_points.select(*_POINT_COLUMNS)
    )


def extract_chart_readings(observations: DataFrame) -> DataFrame:
    """Extract the readings for all charts in a single pass over the observations.

    The result contains member points, stress levels stored as plain strings (null ``member_name``)
    and unparseable step rows (null ``point_value``), since those still count as recorded.
    """
    data_type = col("data_type")
    metric_name = col("metric_name")
    member = col("member_name")
    is_generic = ~data_type.isin(*SERIES_BY_MEMBER)
    value_json = col("value_json")

    # Only resting heart rate is charted, so drop the large intraday series before parsing.
    filtered = with_obs_date(observations).filter(
        ~data_type.isin("heart_rate", "resting_hr")
        | (metric_name == "heart_rate.restingHeartRate")
    )
    scalar_entry = struct(
        when(is_generic, "value").alias("key"),
        json_values.compact(value_json).alias("value"),
    )
    allows_scalar = is_generic | (
        (data_type == "stress") & json_values.is_quoted(value_json)
    )
    step_entry = struct(
        _step_member().alias("key"), col("members")[_step_member()].alias("value")
    )
    entries = coalesce(
        when(data_type == "steps", array(step_entry)),
        map_entries("members"),
        when(allows_scalar, array(scalar_entry)),
    )
    exploded = (
        filtered.withColumn("members", json_values.reading_members(unwrap=True))
        .withColumn("entries", entries)
        .select("*", inline_outer("entries").alias("member_name", "value"))
    )
    series_lookup = {
        f"{type_name}/{member_name}": series
        for type_name, member_to_series in SERIES_BY_MEMBER.items()
        for member_name, series in member_to_series.items()
    }
    series_name = (
        when(member.isNull(), metric_name)
        .when(is_generic, concat_ws(".", metric_name, member))
        .when(
            ~_is_lower_priority_member(),
            lookup(series_lookup, concat_ws("/", data_type, member)),
        )
    )
    point = struct(
        series_name.alias("series_name"), _point_value().alias("point_value")
    )
    return (
        with_column_evaluated_once(exploded, "point", point)
        .select(*OBSERVATION_KEY, "member_name", "obs_date", "point.*")
        .dropna(subset=["series_name"])
        .filter(col("point_value").isNotNull() | (data_type == "steps"))
    )


def aggregate_step_intervals(readings: DataFrame, part_of_day: Column) -> DataFrame:
    """Sum each day's step intervals in the output of :func:`extract_chart_readings`.

    Intervals make up most readings, and no chart shows them individually. Intervals with the same
    ``part_of_day`` become one row, with the earliest ``ts`` and the row count as ``reading_count``.
    All other rows are preserved, including duplicates.
    """
    is_interval = is_step_interval()
    value = col("point_value")
    count = col("count")
    group_keys = {
        "metric_name": when(is_interval, STEP_INTERVAL_PREFIX).otherwise(
            col("metric_name")
        ),
        "own_ts": when(is_interval, None).otherwise(col("ts")),
        "own_value": when(is_interval, None).otherwise(value),
        "part_of_day": part_of_day,
    }
    aggregated = (
        readings.withColumns(group_keys)
        .groupBy(
            "user_id",
            "obs_date",
            "data_type",
            "member_name",
            "series_name",
            *group_keys,
        )
        .agg(
            F.min("ts").alias("ts"),
            when(is_interval, F.sum(value))
            .otherwise(F.min(value))
            .alias("point_value"),
            F.count("*").alias("count"),
        )
    )
    unit_counts = array_repeat(lit(1), count.cast("int"))
    counts = when(is_interval, array(count)).otherwise(unit_counts)
    return aggregated.select(*readings.columns, explode(counts).alias("reading_count"))


def _is_parsed(df: DataFrame) -> bool:
    return "point_value" in df.columns


def _extract_points(df: DataFrame) -> DataFrame:
    return (df if _is_parsed(df) else extract_chart_readings(df)).dropna(
        subset=["point_value"]
    )


def _step_member() -> Column:
    return when(col("metric_name") == STEP_COUNT_NAME, "count").otherwise("steps")


def _is_lower_priority_member() -> Column:
    """Return whether a mapped member is superseded or does not apply to the row's metric."""
    metric_name = col("metric_name")
    member = col("member_name")
    return (
        when(
            member == "avgStressLevel",
            map_contains_key("members", "overallStressLevel"),
        )
        .when(member == "count", metric_name != STEP_COUNT_NAME)
        .when(member == "steps", ~metric_name.startswith(STEP_INTERVAL_PREFIX))
        .otherwise(False)
    )


def _point_value() -> Column:
    value = col("value")
    codes = {f'"{status}"': float(code) for status, code in HRV_STATUS_CODES.items()}
    status = coalesce(lookup(codes, value), lit(HRV_STATUS_CODES["UNBALANCED"]))
    is_status = (col("data_type") == "sleep") & (col("member_name") == "hrvStatus")
    return when(is_status, when(~json_values.is_container(value), status)).otherwise(
        json_values.any_number(value)
    )
