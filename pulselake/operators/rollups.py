"""Time-bucketed aggregations and joins over individual named series.

A reading is a member of a plain JSON object that holds a number or a decimal string. Any other
value yields a null reading, but its row is still counted. Filter observations to the required time
range before passing them in.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get_json_object,
    struct,
    try_divide,
    var_pop,
    when,
)

from pulselake.functions import json_values
from pulselake.functions.statistics import correlation_of_moments, snap_to_zero
from pulselake.functions.times import SECONDS_PER_HOUR, bucket_start
from pulselake.operators.population import approx_percentiles
from pulselake.operators.scans import with_obs_date
from pulselake.vocabulary import STEP_COUNT_NAME


class Series(NamedTuple):
    """A stored series and the JSON members that loaders write its reading to, in priority order."""

    data_type: str
    metric_name: str
    members: tuple[str, ...]

    def matches(self) -> Column:
        """Return whether a row belongs to this series."""
        return (col("data_type") == self.data_type) & (
            col("metric_name") == self.metric_name
        )


HEART_RATE = Series("heart_rate", "heart_rate.heartRate", ("heartRate", "value"))
RESTING_HEART_RATE = Series(
    "heart_rate", "heart_rate.restingHeartRate", ("restingHeartRate",)
)
STRESS = Series("stress", "stress.stress", ("stressLevel", "value"))
SLEEP_TIME = Series("sleep", "sleep.sleepTimeSeconds", ("sleepTimeSeconds",))
STEP_COUNT = Series("steps", STEP_COUNT_NAME, ("steps",))


def extract_readings(
    observations: DataFrame, series: Series, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``user_id``, ``ts``, ``obs_date``, ``reading`` and ``keep`` for each row of a series."""
    candidates = [
        json_values.nullify_json_null(col("members")[member])
        for member in series.members
    ]
    return (
        with_obs_date(observations)
        .filter(series.matches())
        .withColumn("members", json_values.reading_members())
        .withColumn("value", coalesce(*candidates))
        .withColumn("reading", json_values.number_or_text(col("value")))
        .select("user_id", "ts", "obs_date", "reading", *keep)
    )


def hourly_heart_rate(observations: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum heart rate and the row count per user and UTC hour."""
    hour_start = bucket_start(col("ts"), SECONDS_PER_HOUR).alias("hour_start")
    return (
        extract_readings(observations, HEART_RATE)
        .groupBy("user_id", hour_start)
        .agg(
            avg("reading").alias("avg_heart_rate"),
            F.min("reading").alias("min_heart_rate"),
            F.max("reading").alias("max_heart_rate"),
            count("*").alias("reading_count"),
        )
    )


def heart_rate_percentiles(observations: DataFrame) -> DataFrame:
    """Compute each user's approximate 5th, 50th and 95th heart rate percentiles."""
    readings = extract_readings(observations, HEART_RATE)
    percentiles = approx_percentiles(
        readings, ["user_id"], "reading", "reading_count", (5, 50, 95)
    )
    return percentiles.filter(col("reading_count") > 0)


def daily_max_stress(observations: DataFrame) -> DataFrame:
    """Return the maximum intraday stress reading per user and UTC date."""
    grouped = extract_readings(observations, STRESS).groupBy("user_id", "obs_date")
    return grouped.agg(F.max("reading").alias("max_stress"))


def daily_resting_heart_rate(observations: DataFrame) -> DataFrame:
    """Return the mean resting heart rate per user and UTC date."""
    grouped = extract_readings(observations, RESTING_HEART_RATE).groupBy(
        "user_id", "obs_date"
    )
    return grouped.agg(avg("reading").alias("avg_rhr"))


def step_counts(observations: DataFrame) -> DataFrame:
    """Return each step count row with its ``steps`` member, or null if not written as an integer.

    The ``count`` member is not used, since it may be the length of a list.
    """
    value_json = col("value_json")
    raw_steps = get_json_object(value_json, "$.steps")
    is_integer = json_values.members(value_json).isNotNull() & raw_steps.rlike(
        r"\A *[+-]?\d+ *\z"
    )
    steps = when(is_integer, raw_steps.try_cast("bigint"))
    count_rows = with_obs_date(observations).filter(STEP_COUNT.matches())
    return count_rows.select("user_id", "ts", "obs_date", steps.alias("steps"))


def sleep_heart_rate_correlation(observations: DataFrame) -> DataFrame:
    """Compute Pearson's r per user over all same-date pairs of sleep time and resting heart rate.

    The pairs are never materialized. Each side is pre-aggregated to daily moments, which are
    then weighted by the number of pairs on that date. The unit of sleep does not affect r.
    """
    sleep_moments = _daily_moments(extract_readings(observations, SLEEP_TIME), "x")
    heart_rate_moments = _daily_moments(
        extract_readings(observations, RESTING_HEART_RATE), "y"
    )
    joined = sleep_moments.join(heart_rate_moments, ["user_id", "obs_date"])
    pair_count = col("x.n") * col("y.n")
    user_window = Window.partitionBy("user_id")

    def deviation_from_mean(side: str) -> Column:
        mean = col(f"{side}.mean")
        return mean - try_divide(
            F.sum(pair_count * mean).over(user_window),
            F.sum(pair_count).over(user_window),
        )

    def sum_of_squares(side: str) -> Column:
        return F.sum(pair_count * (col(f"{side}.variance") + col(f"d{side}") ** 2))

    def has_variance(side: str) -> Column:
        paired = when(pair_count > 0, col(side))
        return F.min(paired["low"]) < F.max(paired["high"])

    sum_of_products = F.sum(pair_count * col("dx") * col("dy"))
    r = correlation_of_moments(
        sum_of_products, sum_of_squares("x"), sum_of_squares("y")
    )
    return (
        joined.withColumns(
            {"dx": deviation_from_mean("x"), "dy": deviation_from_mean("y")}
        )
        .groupBy("user_id")
        .agg(
            F.sum(pair_count).alias("pair_count"),
            when(has_variance("x") & has_variance("y"), snap_to_zero(r)).alias(
                "correlation"
            ),
        )
    )


def _daily_moments(readings: DataFrame, output_column: str) -> DataFrame:
    moments = struct(
        count("reading").alias("n"),
        avg("reading").alias("mean"),
        var_pop("reading").alias("variance"),
        F.min("reading").alias("low"),
        F.max("reading").alias("high"),
    )
    return readings.groupBy("user_id", "obs_date").agg(moments.alias(output_column))
