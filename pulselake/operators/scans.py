"""Observation filters by time, type and user that Spark can push down to the file scan."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulselake.functions.times import (
    bucket_number,
    date_of,
    end_of_day,
    start_of_day,
    utc_date,
)
from pulselake.plans.ordering import with_preceding_count
from pulselake.vocabulary import OBSERVATION_KEY

_NUMBERING_BUCKET_SECONDS = 900


def with_obs_date(observations: DataFrame) -> DataFrame:
    """Add ``obs_date``, the UTC date of ``ts``, unless that partition column already exists."""
    if "obs_date" in observations.columns:
        return observations
    return observations.withColumn("obs_date", utc_date(col("ts")))


def filter_since(observations: DataFrame, start: datetime) -> DataFrame:
    """Keep rows at or after ``start``. The extra date predicate enables partition pruning."""
    in_range = (col("ts") >= start) & (col("obs_date") >= date_of(start))
    return with_obs_date(observations).filter(in_range)


def between(observations: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Keep rows from ``start`` through ``end``, inclusive."""
    in_range = (col("ts") <= end) & (col("obs_date") <= date_of(end))
    return filter_since(observations, start).filter(in_range)


def filter_time_range(
    observations: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Keep rows from ``start`` (inclusive) to ``end`` (exclusive)."""
    return between(observations, start, end - timedelta(microseconds=1))


def filter_date_range(
    observations: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Keep rows on the UTC dates ``start_date`` through ``end_date``, inclusive."""
    return between(observations, start_of_day(start_date), end_of_day(end_date))


def filter_trailing(observations: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Keep rows in the analytics range from ``days`` before ``as_of`` through ``as_of``."""
    return between(observations, as_of - timedelta(days=days), as_of)


def filter_recent(observations: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Keep rows from ``days`` before ``as_of`` onward.

    There is no upper bound, so charts include devices whose clock runs ahead.
    """
    return filter_since(observations, as_of - timedelta(days=days))


def filter_matching(df: DataFrame, **filters: object) -> DataFrame:
    """Keep rows whose columns equal the given values. A value of ``None`` matches every row."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def with_row_numbers(observations: DataFrame) -> DataFrame:
    """Add a 1-based row number per user, ordered by timestamp, data type and metric name."""
    with_counts = with_preceding_count(
        with_obs_date(observations).select(*OBSERVATION_KEY, "obs_date", "value_json"),
        group="user_id",
        order=["ts", "data_type", "metric_name"],
        slice_number=bucket_number(col("ts"), _NUMBERING_BUCKET_SECONDS),
    )
    return with_counts.withColumn("row_no", col("count_before") + 1).drop(
        "count_before"
    )
