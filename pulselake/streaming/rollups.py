"""Streaming rollups over a feed with duplicate, corrected and late-arriving readings.

A running aggregate cannot retract a corrected reading: a minimum, for example, does not retain the
next-lowest value. Each stream therefore stores the latest version of every reading and recomputes
the user-days affected by a batch.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.times import as_timestamp_column
from pulselake.jobs import rollup
from pulselake.operators import rollups, series, versions
from pulselake.plans.joins import with_is_registered
from pulselake.sources.tables import (
    DAILY_STEPS,
    HEART_RATE_HOURLY,
    HEART_RATE_READINGS,
    STEP_INTERVALS,
    USERS,
    Table,
)
from pulselake.sources.warehouse import Warehouse
from pulselake.streaming.runner import (
    Clock,
    narrowed,
    start,
    create_tick_stream,
    wall_clock,
)
from pulselake.vocabulary import FROM_FEED


def start_hourly_heart_rate(
    feed: DataFrame,
    warehouse: Warehouse,
    hours: tuple[datetime, datetime] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the hourly heart-rate rollup, optionally within the hour-aligned range ``hours``."""
    predicate = rollups.HEART_RATE.matches()
    if hours is not None:
        predicate &= (col("ts") >= as_timestamp_column(hours[0])) & (
            col("ts") < as_timestamp_column(hours[1])
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_days_df = _merge_and_read_affected_days(
            warehouse, HEART_RATE_READINGS, batch_df
        )
        warehouse.upsert(HEART_RATE_HOURLY, rollups.hourly_heart_rate(affected_days_df))

    return start(
        narrowed(feed, predicate),
        warehouse,
        "hourly_heart_rate",
        process_batch,
        interval,
    )


def start_sliding_heart_rate(
    feed: DataFrame,
    warehouse: Warehouse,
    history: DataFrame | None = None,
    clock: Clock = wall_clock,
    policy: rollup.RefreshPolicy = rollup.RefreshPolicy(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the heart-rate rollup as if it were refreshed on every full hour of ``clock``.

    The refresh window slides with the clock: readings in an incomplete hour are deferred to a
    later refresh, and hours that have left the window keep their aggregates. Feed rows are limited
    to registered users. ``history`` is an optional stream of observations that are accepted as is.
    """
    observations_df = versions.feed_to_versions(feed)
    if history is not None:
        observations_df = observations_df.unionByName(history)
    if interval:
        # Add ticks so that scheduled refreshes still run when the feed is idle.
        observations_df = observations_df.unionByName(
            create_tick_stream(warehouse.spark), allowMissingColumns=True
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        flagged_df = with_is_registered(
            batch_df, warehouse.read(USERS), spread_by=["ts"]
        )
        is_accepted = col("is_registered") | ~col("delivery_kind").eqNullSafe(FROM_FEED)
        rollup.refresh_rollup_incrementally(
            warehouse, clock(), policy, flagged_df.filter(is_accepted)
        )

    readings_df = narrowed(observations_df, rollups.HEART_RATE.matches())
    return start(readings_df, warehouse, "sliding_heart_rate", process_batch, interval)


def start_daily_steps(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each user's daily sum of step intervals and its partial-day flag."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        daily_df = series.step_days(
            _merge_and_read_affected_days(warehouse, STEP_INTERVALS, batch_df)
        )
        warehouse.upsert(
            DAILY_STEPS, daily_df.withColumnRenamed("interval_steps", "steps")
        )

    step_intervals_df = narrowed(feed, series.is_step_interval())
    return start(step_intervals_df, warehouse, "daily_steps", process_batch, interval)


def _merge_and_read_affected_days(
    warehouse: Warehouse, table: Table, batch_df: DataFrame
) -> DataFrame:
    warehouse.upsert(table, versions.get_latest_feed_rows(batch_df))
    return warehouse.read_days_of(table, batch_df)
