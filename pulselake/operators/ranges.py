"""Daily values by reporting range, the common input of summaries, trends and correlations.

*Range values* have the columns ``user_id``, ``time_range``, ``metric_date``, ``metric_name`` and
``metric_value``. Each user has at most 91 rows per metric and range regardless of reading volume,
so grouping by user does not risk data skew.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    date_sub,
    datediff,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from pulselake.functions.statistics import is_finite
from pulselake.functions.times import as_timestamp_column, days_before, utc_date
from pulselake.operators import daily, scans
from pulselake.plans.reuse import checkpointed
from pulselake.vocabulary import PERIOD_KEY, RANGE_DAYS, MAX_RANGE_DAYS

_VALUE_COLUMNS = ("metric_date", "metric_name", "metric_value")


def finite_values(detailed_metrics: DataFrame) -> DataFrame:
    """Return the stored daily values that are finite, for use in statistics."""
    finite_df = detailed_metrics.filter(is_finite(col("metric_value")))
    return finite_df.select("user_id", *_VALUE_COLUMNS)


def metric_mean(metric: str, value_column: str = "metric_value") -> Column:
    """Average one metric over long-format rows. For a single day, this is that day's value."""
    return avg(when(col("metric_name") == metric, col(value_column)))


def pivot_metrics(
    values: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Pivot to one row per ``by`` group, with a column for the mean of each of ``metrics``."""
    filtered = values.filter(col("metric_name").isin(*metrics))
    return filtered.groupBy(*by).agg(
        *[metric_mean(metric).alias(metric) for metric in metrics]
    )


def filter_trailing_days(values: DataFrame, end_date: date, days: int) -> DataFrame:
    """Keep daily values from ``days`` before ``end_date`` through that date, inclusive."""
    return values.filter(
        col("metric_date").between(end_date - timedelta(days=days), end_date)
    )


def stored_by_range(detailed_metrics: DataFrame, end_date: date) -> DataFrame:
    """Build range values from stored daily values, using ranges of whole days."""
    values = filter_trailing_days(
        finite_values(detailed_metrics), end_date, MAX_RANGE_DAYS
    )
    return explode_date_ranges(values, end_date).select(*PERIOD_KEY, *_VALUE_COLUMNS)


def explode_date_ranges(daily_df: DataFrame, end_date: date) -> DataFrame:
    """Repeat each row for every ``time_range`` that its ``metric_date`` falls in."""
    age = datediff(lit(end_date), "metric_date")
    return _explode_ranges(daily_df).filter(age.between(0, col("range_days")))


def daily_values(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Compute long-format daily values for all ranges ending at ``as_of`` in a single scan.

    A range starts at a timestamp, so it covers only part of its first date. ``cut_days`` identifies
    the range a value was computed for. The widest range supplies every date, and each narrower
    range adds only its own partial first date, so only those few rows are processed twice.
    """
    views = _explode_views(observations, as_timestamp_column(as_of))
    return daily.to_long(daily.daily_metrics(views, by=["cut_days"]))


def daily_range_views(
    observations: DataFrame, as_of: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return wide-format :func:`daily_values`, with ``last_ts``, for days with any reading type."""
    return daily.observed_days(
        _explode_views(observations, as_of), by=[*by, "cut_days"]
    )


def boundary_dates(as_of: Column) -> Column:
    """Return the first and last date of each range, which are only partially covered."""
    return array(
        *[date_sub(utc_date(as_of), days) for days in (0, *RANGE_DAYS.values())]
    )


def full_day_views(daily_df: DataFrame, as_of: Column) -> DataFrame:
    """Format full-day metrics like :func:`daily_range_views`. Input must exclude boundary dates."""
    age = datediff(utc_date(as_of), "metric_date")
    in_range_df = daily_df.filter((age > 0) & (age < MAX_RANGE_DAYS))
    return in_range_df.withColumn("cut_days", lit(MAX_RANGE_DAYS))


def to_daily_values(daily_views: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`daily_range_views` to the :func:`daily_values` schema."""
    return daily.to_long(daily_views.drop("last_ts"))


def ranges_covering(ts: Column, as_of: Column) -> Column:
    """Return the names of the ranges that end at ``as_of`` and start at or before ``ts``."""
    names = [
        when(ts >= days_before(as_of, days), name) for name, days in RANGE_DAYS.items()
    ]
    return array_compact(array(*names))


def count_ranges_covering(ts: Column, as_of: Column) -> Column:
    """Count the ranges in :func:`ranges_covering`. They are nested, so the count identifies them."""
    return sum(
        (ts >= days_before(as_of, days)).cast("int") for days in RANGE_DAYS.values()
    )


def values_and_periods(
    observations: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`daily_values` and each (user, range) with observations of any type or value.

    Both results share one checkpoint, so the observations are scanned only once.
    """
    return values_and_periods_from_views(
        daily_range_views(observations, as_timestamp_column(as_of)), as_of
    )


def values_and_periods_from_views(
    daily_views: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`values_and_periods` from the output of :func:`daily_range_views`."""
    daily_views = checkpointed(daily_views)
    range_names = explode(
        ranges_covering(F.max("last_ts"), as_timestamp_column(as_of))
    ).alias("time_range")
    return to_daily_values(daily_views), daily_views.groupBy("user_id").agg(range_names)


def explode_by_range(
    values: DataFrame, as_of: datetime | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Explode the output of :func:`daily_values` into range values, keeping the ``by`` columns."""
    age = datediff(utc_date(as_timestamp_column(as_of)), "metric_date")
    matches_range = col("cut_days") == col("range_days")
    is_shared_date = (col("cut_days") == MAX_RANGE_DAYS) & (age < col("range_days"))
    range_values = _explode_ranges(values).filter(matches_range | is_shared_date)
    return range_values.select(*PERIOD_KEY, *by, *_VALUE_COLUMNS)


def repartition_by_period(
    range_values: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by period key into ``num_partitions``, or let Spark choose the count if unset."""
    if not num_partitions:
        return range_values.repartition(*PERIOD_KEY)
    # Reverse the keys, or Spark may reuse an upstream join's shuffle and coalesce its partitions.
    return range_values.repartition(num_partitions, *reversed(PERIOD_KEY))


def widest_range_values(values: DataFrame) -> DataFrame:
    """Deduplicate :func:`daily_values`, keeping each day's value from the widest available range."""
    return values.groupBy("user_id", "metric_date", "metric_name").agg(
        max_by("metric_value", "cut_days").alias("metric_value")
    )


def _explode_views(observations: DataFrame, as_of: Column) -> DataFrame:
    ts = col("ts")
    obs_date = col("obs_date")
    views = [lit(MAX_RANGE_DAYS)]
    for days in set(RANGE_DAYS.values()) - {MAX_RANGE_DAYS}:
        start = days_before(as_of, days)
        views.append(when((obs_date == utc_date(start)) & (ts >= start), days))
    earliest = days_before(as_of, MAX_RANGE_DAYS)
    return (
        scans.with_obs_date(observations)
        .filter(
            ts.between(earliest, as_of)
            & obs_date.between(utc_date(earliest), utc_date(as_of))
        )
        .withColumn("cut_days", explode(array(*views)))
        .filter(col("cut_days").isNotNull())
    )


def _explode_ranges(df: DataFrame) -> DataFrame:
    def to_struct(name: str, days: int) -> Column:
        return struct(lit(name).alias("time_range"), lit(days).alias("range_days"))

    return df.select(
        "*", inline(array(*[to_struct(*item) for item in RANGE_DAYS.items()]))
    )
