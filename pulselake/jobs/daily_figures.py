"""Maintain per-user daily aggregates so that downstream jobs need not rescan the observations."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, array_min, col, explode, lit, trunc

from pulselake.operators import daily, ranges
from pulselake.plans.concurrency import run_concurrently
from pulselake.plans.joins import filter_by_users
from pulselake.plans.reuse import checkpointed
from pulselake.sources.tables import DAILY_FIGURES, OBSERVATIONS
from pulselake.sources.warehouse import Warehouse


def catch_up(warehouse: Warehouse) -> None:
    """Recompute the user-days for which any job has written observations since the last call.

    The first call backfills all days. Each row holds a whole day, so replacing it also removes
    stale aggregates.
    """
    warehouse.prepare(OBSERVATIONS)
    bookmark = warehouse.bookmark(DAILY_FIGURES)
    latest_write = (warehouse.last_write(OBSERVATIONS),)
    if not bookmark:
        warehouse.append(
            DAILY_FIGURES,
            daily.observed_days(warehouse.read(OBSERVATIONS)),
            latest_write,
        )
    elif bookmark < latest_write:
        observations = warehouse.read_days_of(
            OBSERVATIONS, warehouse.written_after(OBSERVATIONS, *bookmark)
        )
        warehouse.upsert(DAILY_FIGURES, daily.observed_days(observations), latest_write)


def read_daily_aggregates(
    warehouse: Warehouse, users: DataFrame, start_date: date | Column
) -> DataFrame:
    """Read aggregates for the given distinct users, from the month of ``start_date`` onward."""
    is_recent = col("month_start") >= trunc(lit(start_date), "month")
    recent = warehouse.read_buckets_of(DAILY_FIGURES, users).filter(is_recent)
    return filter_by_users(recent, users, spread_by=["metric_date"])


def get_daily_aggregates_in_ranges(
    warehouse: Warehouse, users: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the equivalent of ``ranges.daily_range_views``, using the stored daily aggregates.

    ``users`` must be distinct. Observations are read only for changed user-days and for range
    boundary dates, which a range covers only partially.
    """
    end_ts = lit(as_of)
    boundary_dates = ranges.boundary_dates(lit(as_of))

    def compute_boundary_views() -> DataFrame:
        observations = warehouse.read_days_of(
            OBSERVATIONS, users.withColumn("obs_date", explode(boundary_dates))
        )
        return checkpointed(ranges.daily_range_views(observations, end_ts))

    _, boundary_views = run_concurrently(
        warehouse.spark, [partial(catch_up, warehouse), compute_boundary_views]
    )
    aggregates = read_daily_aggregates(warehouse, users, array_min(boundary_dates))
    full_days = aggregates.filter(~array_contains(boundary_dates, col("metric_date")))
    return boundary_views.unionByName(
        ranges.full_day_views(full_days, end_ts).select(boundary_views.columns)
    )
