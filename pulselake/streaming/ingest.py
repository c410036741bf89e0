"""Streaming ingestion of the time series and incremental refresh of its analytics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pulselake.jobs import analytics, cycles, daily_figures, ingest
from pulselake.operators.cycles import Schedule
from pulselake.sources.landing import read_landing
from pulselake.sources.tables import PAYLOADS
from pulselake.sources.warehouse import Warehouse
from pulselake.streaming.runner import Clock, start, create_tick_stream, wall_clock


def start_payload_ingest(
    payloads: DataFrame,
    warehouse: Warehouse,
    clock: Clock = wall_clock,
    interval: str | None = None,
    max_items: int | None = None,
) -> StreamingQuery:
    """Load every incoming payload, regardless of date, and enqueue analytics for its user."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest.load_payloads(warehouse, batch_df, clock(), max_items)

    return start(payloads, warehouse, "payload_ingest", process_batch, interval)


def start_analytics_refresh(
    feed: DataFrame,
    warehouse: Warehouse,
    clock: Clock = wall_clock,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each batch of feed rows, then recompute analytics for the affected users only.

    Time-range analytics are built from stored daily aggregates, which are backfilled at startup.
    """
    daily_figures.catch_up(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        accepted_df = ingest.merge_feed(warehouse, batch_df)
        analytics.refresh_users(warehouse, accepted_df, clock(), is_streamed=True)

    return start(feed, warehouse, "analytics_refresh", process_batch, interval)


def start_daily_restatement(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge each batch of feed rows, then recompute aggregates for the affected days only."""
    daily_figures.catch_up(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest.merge_feed(warehouse, batch_df)
        daily_figures.catch_up(warehouse)

    return start(feed, warehouse, "daily_restatement", process_batch, interval)


def start_ingest_cycles(
    landing_path: str,
    warehouse: Warehouse,
    schedule: Schedule = Schedule(),
    clock: Clock = wall_clock,
    file_format: str = "json",
    max_items: int | None = None,
) -> StreamingQuery:
    """Catch up on missed ingest cycles, then run each one on schedule until stopped."""

    def process_tick(_: DataFrame, __: int) -> None:
        payloads_df = read_landing(warehouse.spark, PAYLOADS, landing_path, file_format)
        cycles.run_due_cycles(warehouse, payloads_df, clock(), schedule, max_items)

    interval = f"{schedule.interval.total_seconds():.0f} seconds"
    return start(
        create_tick_stream(warehouse.spark), warehouse, "cycles", process_tick, interval
    )
