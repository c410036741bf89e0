"""The catalog's four derived metrics per user and range.

They are simple, transparent indicators for a dashboard, and are not clinically validated.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile,
    regr_slope,
    rint,
    try_divide,
    unix_date,
    when,
)

from pulselake.functions import json_values
from pulselake.functions.columns import clamp, lookup
from pulselake.operators import daily, ranges, scans
from pulselake.operators.periods import MIN_TREND_DAYS
from pulselake.vocabulary import PERIOD_KEY, MAX_RANGE_DAYS

# Maps each device-reported activity metric to the JSON member that holds its value.
ACTIVITY_MEMBERS = {
    "stats.activeSeconds": "activeSeconds",
    "intensity_minutes.moderateMinutes": "moderateMinutes",
    "intensity_minutes.vigorousMinutes": "vigorousMinutes",
}
_STORED_METRICS = (
    "steps",
    "resting_hr",
    "avg_hrv",
    "sleep_duration",
    "avg_stress",
    "avg_body_battery",
)

FULL_NIGHT_HOURS = 8
BRISK_STEPS_PER_MINUTE = 100

# Activity guidelines count a vigorous minute as two moderate ones.
VIGOROUS_WEIGHT = 2


def period_scores(
    detailed_metrics: DataFrame, observations: DataFrame, end_date: date
) -> DataFrame:
    """Compute week, month and quarter scores up to ``end_date``; null where inputs are missing.

    * ``recovery_score``, 0 to 100: average closeness to a full night's sleep, zero stress, a full
      body battery, and the user's own p90 heart-rate variability and p10 resting heart rate.
    * ``training_load``: moderate-equivalent minutes of activity per week.
    * ``fitness_trend``: the mean of the fitted percentage changes over the range in heart-rate
      variability and resting heart rate, with the latter negated. Positive means fitter.
    * ``total_active_time``: minutes, as reported by the device or else estimated from steps.
    """
    values = ranges.finite_values(detailed_metrics).unionByName(
        _activity_values(observations, end_date)
    )
    daily_df = ranges.pivot_metrics(
        ranges.filter_trailing_days(values, end_date, MAX_RANGE_DAYS),
        by=["user_id", "metric_date"],
        metrics=[*_STORED_METRICS, *ACTIVITY_MEMBERS.values()],
    )
    active_minutes = coalesce(
        col("activeSeconds") / 60,
        _intense_minutes(vigorous_weight=1),
        when(col("steps") >= 0, col("steps") / BRISK_STEPS_PER_MINUTE),
    )
    daily_scores = daily_df.withColumns(
        {
            "recovery": _daily_recovery(),
            "active_minutes": active_minutes,
            "load": coalesce(_intense_minutes(VIGOROUS_WEIGHT), active_minutes),
        }
    )
    fitness_trend = _mean_ignoring_nulls(
        _fitted_change("avg_hrv"), -_fitted_change("resting_hr")
    )
    return (
        ranges.explode_date_ranges(daily_scores, end_date)
        .groupBy(*PERIOD_KEY)
        .agg(
            count("*").cast("int").alias("day_count"),
            (100 * avg("recovery")).alias("recovery_score"),
            (7 * avg("load")).alias("training_load"),
            fitness_trend.alias("fitness_trend"),
            rint(F.round(F.sum("active_minutes"), 6))
            .try_cast("bigint")
            .alias("total_active_time"),
        )
    )


def _activity_values(observations: DataFrame, end_date: date) -> DataFrame:
    """Extract device-reported activity metrics with the schema of stored daily values."""
    in_range_df = scans.filter_date_range(
        observations, end_date - timedelta(days=MAX_RANGE_DAYS), end_date
    )
    data_types = sorted({name.partition(".")[0] for name in ACTIVITY_MEMBERS})
    is_activity = col("data_type").isin(data_types) & col("metric_name").isin(
        *ACTIVITY_MEMBERS
    )
    member = lookup(ACTIVITY_MEMBERS, col("metric_name"))
    members = json_values.reading_members(unwrap=True)
    metric_value = json_values.number_or_text(col("value"))
    return (
        daily.collapse_daily(in_range_df.filter(is_activity))
        .withColumn("value", members[member])
        .select(
            "user_id",
            "metric_date",
            member.alias("metric_name"),
            when(metric_value >= 0, metric_value).alias("metric_value"),
        )
    )


def _intense_minutes(vigorous_weight: int) -> Column:
    moderate = col("moderateMinutes")
    vigorous = col("vigorousMinutes") * vigorous_weight
    return coalesce(moderate + vigorous, moderate, vigorous)


def _daily_recovery() -> Column:
    user_window = Window.partitionBy("user_id")
    hrv = _null_if_unmeasured("avg_hrv")
    resting_hr = _null_if_unmeasured("resting_hr")
    ratios = (
        col("sleep_duration") / FULL_NIGHT_HOURS,
        1 - _null_if_unmeasured("avg_stress") / 100,
        col("avg_body_battery") / 100,
        hrv / percentile(hrv, 0.9).over(user_window),
        percentile(resting_hr, 0.1).over(user_window) / resting_hr,
    )
    return _mean_ignoring_nulls(*[clamp(ratio, 0.0, 1.0) for ratio in ratios])


def _null_if_unmeasured(metric: str) -> Column:
    """Replace non-positive values with null, since devices use them for missing measurements."""
    return when(col(metric) > 0, col(metric))


def _fitted_change(metric: str) -> Column:
    value = _null_if_unmeasured(metric)
    day = when(value.isNotNull(), unix_date("metric_date"))
    percent_change = (
        100 * regr_slope(value, day) * (F.max(day) - F.min(day)) / avg(value)
    )
    return when(count(value) >= MIN_TREND_DAYS, percent_change)


def _mean_ignoring_nulls(*columns: Column) -> Column:
    total = sum(coalesce(column, lit(0.0)) for column in columns)
    return try_divide(total, sum(column.isNotNull().cast("int") for column in columns))
