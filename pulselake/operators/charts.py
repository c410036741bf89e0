"""Chart datasets for the overview and detail pages; see :mod:`pulselake.operators.series`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dense_rank, lit, when

from pulselake.functions.times import SECONDS_PER_HOUR
from pulselake.operators import series

DEFAULT_SERIES_COUNT = 3

# Maps each overview series to its source data type.
OVERVIEW_TYPES = {
    "steps": "steps",
    "restingHeartRate": "heart_rate",
    "sleep_hours": "sleep",
}


def build_overview(observations: DataFrame) -> DataFrame:
    """Return daily steps (with completeness status), resting heart rate and hours of sleep."""
    steps_df = series.reconcile_daily_steps(observations).select(
        "user_id",
        "obs_date",
        lit("steps").alias("series_name"),
        col("steps").alias("point_value"),
        "data_status",
    )
    name = col("series_name")
    value = col("point_value")
    is_sleep = name == "sleepTimeSeconds"
    hr_and_sleep_df = (
        series.extract_member_points(
            observations.filter(col("data_type").isin("heart_rate", "sleep"))
        )
        .filter(is_sleep | (name == "restingHeartRate"))
        .select(
            "user_id",
            "obs_date",
            when(is_sleep, "sleep_hours").otherwise(name).alias("series_name"),
            when(is_sleep, value / SECONDS_PER_HOUR)
            .otherwise(value)
            .alias("point_value"),
        )
    )
    return steps_df.unionByName(hr_and_sleep_df, allowMissingColumns=True)


def available_series(points: DataFrame) -> DataFrame:
    """Rank series by first timestamp per user and data type, flagging the earliest as defaults."""
    return (
        points.groupBy("user_id", "data_type", "series_name")
        .agg(F.min("ts").alias("first_ts"), count("*").alias("point_count"))
        .withColumn("series_rank", _series_rank())
        .withColumn("is_default", col("series_rank") <= DEFAULT_SERIES_COUNT)
    )


def build_detail(
    points: DataFrame, series_names: Sequence[str] | None = None
) -> DataFrame:
    """Return daily means for ``series_names``, or for each user's default series if omitted."""
    series_window = Window.partitionBy("user_id", "data_type", "series_name")
    daily_df = (
        points.groupBy("user_id", "data_type", "series_name", "obs_date")
        .agg(
            F.min("ts").alias("first_ts"),
            avg("point_value").alias("mean_value"),
            count("*").alias("point_count"),
        )
        # Both windows share this shuffle.
        .repartition("user_id", "data_type")
        .withColumn("first_ts", F.min("first_ts").over(series_window))
        .withColumn("series_rank", _series_rank())
    )
    is_default = col("series_rank") <= DEFAULT_SERIES_COUNT
    is_selected = (
        is_default if series_names is None else col("series_name").isin(*series_names)
    )
    return daily_df.filter(is_selected).select(
        "user_id",
        "data_type",
        "series_name",
        "obs_date",
        "series_rank",
        "mean_value",
        "point_count",
    )


def pivot(points: DataFrame, column_by_series: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per user and date, with each series' daily mean in its mapped column."""
    agg_exprs = [
        avg(when(col("series_name") == name, col("point_value"))).alias(column)
        for name, column in column_by_series.items()
    ]
    filtered_df = points.filter(col("series_name").isin(*column_by_series))
    return filtered_df.groupBy("user_id", "obs_date").agg(*agg_exprs)


def _series_rank() -> Column:
    rank_window = Window.partitionBy("user_id", "data_type").orderBy(
        "first_ts", "series_name"
    )
    return dense_rank().over(rank_window)
