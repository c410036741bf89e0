"""Data coverage: active user counts and gap detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    sequence,
    when,
)

from pulselake.operators.scans import with_obs_date

# 2 ** 14 registers give a standard error of 0.8 percent.
_SKETCH_LOG_SIZE = 14
_WEEK_DAYS = 7


def estimate_active_users(observations: DataFrame) -> DataFrame:
    """Return exact row counts and approximate daily and rolling 7-day users per date and type.

    One HyperLogLog sketch is built per date and type. The weekly estimate merges seven sketches,
    so observations are scanned once and user IDs are never shuffled.
    """
    daily_df = (
        with_obs_date(observations)
        .groupBy("obs_date", "data_type")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("user_id", _SKETCH_LOG_SIZE).alias("users"),
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_df.withColumn(
            "days_later", explode(sequence(lit(0), lit(_WEEK_DAYS - 1)))
        )
        .groupBy(date_add("obs_date", "days_later").alias("obs_date"), "data_type")
        .agg(
            F.max(when(is_same_day, col("row_count"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("users"))).alias("daily_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("weekly_users"),
        )
        .filter(col("row_count").isNotNull())
    )


def find_gaps(observations: DataFrame, data_types: Sequence[str]) -> DataFrame:
    """Return the missing date ranges between observed dates for each user and data type."""
    observed_dates = (
        with_obs_date(observations)
        .filter(col("data_type").isin(*data_types))
        .select("user_id", "data_type", "obs_date")
        .distinct()
    )
    date_window = Window.partitionBy("user_id", "data_type").orderBy("obs_date")
    return (
        observed_dates.withColumn("previous", lag("obs_date").over(date_window))
        .select(
            "user_id",
            "data_type",
            date_add("previous", 1).alias("gap_start"),
            date_sub("obs_date", 1).alias("gap_end"),
            (datediff("obs_date", "previous") - 1).alias("gap_days"),
        )
        .filter(col("gap_days") >= 1)
    )
