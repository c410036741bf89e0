"""Queries that run the loading jobs against working copies of a snapshot's tables.

To match the data the service has already stored, these queries truncate long lists as its legacy
loader did. :func:`ingest_whole_lists` skips truncation, and :func:`restore_cut_lists` repairs it.
"""

from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, when, xxhash64

from pulselake.functions import json_values
from pulselake.jobs import backfill, ingest, registry, repairs
from pulselake.operators import diagnostics, lineage
from pulselake.operators.screening import DEFAULT_DAYS_BACK
from pulselake.operators.shredding import LEGACY_MAX_ITEMS
from pulselake.plans.reuse import checkpointed
from pulselake.queries import resolve_as_of
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import (
    FETCH_TRIGGERS,
    LOADED_PAYLOADS,
    METRIC_CATALOG,
    OBSERVATION_FEED,
    OBSERVATIONS,
    PAYLOADS,
    SIGNUPS,
    USERS,
    Table,
)
from pulselake.sources.warehouse import UpdateThresholds, Warehouse
from pulselake.streaming.ingest import start_payload_ingest
from pulselake.streaming.runner import replay_as_stream
from pulselake.vocabulary import FROM_PAYLOAD, OBSERVATION_KEY


def ingest_payloads(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    days_back: int = DEFAULT_DAYS_BACK,
    max_items: int | None = LEGACY_MAX_ITEMS,
) -> DataFrame:
    """Run one ingest cycle over recent payloads and return the resulting observations."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(OBSERVATIONS, USERS)
    ingest.run_ingest_cycle(
        warehouse, snapshot.read(PAYLOADS), as_of, days_back, max_items
    )
    return _load_stored_readings(warehouse)


def ingest_whole_lists(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    days_back: int = DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Run :func:`ingest_payloads` without list truncation, which is the ingest job's default."""
    return ingest_payloads(spark, data_dir, as_of, days_back, max_items=None)


def restore_cut_lists(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Restore truncated lists unless superseded; return every one with its recovered steps."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(OBSERVATIONS, USERS)
    return repairs.restore_truncated_lists(warehouse, snapshot.read(PAYLOADS), as_of)


def trace_observations(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Run an ingest cycle, merge the feed, and return the observations with their lineage."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(OBSERVATIONS, USERS)
    ingest.run_ingest_cycle(
        warehouse, snapshot.read(PAYLOADS), as_of, max_items=LEGACY_MAX_ITEMS
    )
    ingest.merge_feed(warehouse, snapshot.read(OBSERVATION_FEED))
    lineage_df = lineage.with_lineage(
        warehouse.read(OBSERVATIONS), warehouse.read(LOADED_PAYLOADS)
    )
    return lineage_df.select(
        *_reading_columns(), "source", "source_id", "report_date", "raw_length"
    )


def stream_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Stream all payloads into an empty table and return the resulting observations."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(USERS)
    payloads = replay_as_stream(snapshot.read(PAYLOADS), PAYLOADS)
    query = start_payload_ingest(
        payloads, warehouse, lambda: as_of, max_items=LEGACY_MAX_ITEMS
    )
    query.awaitTermination()
    return _load_stored_readings(warehouse)


def audit_stream_ingest(
    landing_df: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Ingest a landing stream as :func:`stream_ingest` does and return each line's outcome."""
    query = start_payload_ingest(
        landing_df, warehouse, lambda: as_of, max_items=LEGACY_MAX_ITEMS
    )
    query.awaitTermination()
    return ingest.get_line_outcomes(warehouse)


def rebuild_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the observations from the latest payload per user, day and data type."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    payloads = snapshot.read(PAYLOADS)
    users = snapshot.read(USERS)
    ingest.rebuild_observations(warehouse, payloads, users, LEGACY_MAX_ITEMS)
    return _load_stored_readings(warehouse)


def load_bare_summaries(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Load daily summary objects in the bare (unqualified) format and return the observations."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(USERS)
    ingest.load_bare_summaries(warehouse, snapshot.read(PAYLOADS), as_of)
    return warehouse.read(OBSERVATIONS).select(
        *OBSERVATION_KEY,
        "value_json",
        json_values.number(col("value_json")).alias("reading"),
        json_values.string(col("value_json")).alias("reading_text"),
        "created_at",
        col("delivery_id").alias("payload_id"),
    )


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, keeping the latest version of each key, and return the observations."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(OBSERVATIONS, USERS)
    ingest.merge_feed(warehouse, snapshot.read(OBSERVATION_FEED))
    return warehouse.read(OBSERVATIONS).select(
        *OBSERVATION_KEY, "value_json", "created_at"
    )


def read_during_load(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Return what a concurrent reader sees per user and day during a feed merge and compaction.

    The table is read when the first batch's files are written but not committed (``loading``), when
    compaction has replaced half of its partitions and written the rest (``compacting``), and once
    compaction has finished (``after``).
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(OBSERVATIONS, USERS)
    reader = Snapshot(spark, warehouse.root)
    inventories = {}

    def capture_inventory(phase: str, table: Table = OBSERVATIONS) -> None:
        if table is OBSERVATIONS:
            inventory = diagnostics.daily_inventory(reader.observations())
            inventories[phase] = checkpointed(
                inventory.select(lit(phase).alias("read_phase"), "*")
            )

    feed = snapshot.read(OBSERVATION_FEED)
    for batch_index in range(num_batches):
        writer = (
            warehouse
            if batch_index
            else replace(warehouse, before_commit=partial(capture_inventory, "loading"))
        )
        ingest.merge_feed(
            writer,
            feed.filter(pmod(xxhash64("feed_id"), lit(num_batches)) == batch_index),
        )
    num_updated_days = (
        warehouse.written_after(OBSERVATIONS, 0).select("obs_date").distinct().count()
    )
    thresholds = UpdateThresholds(
        partitions_per_step=(num_updated_days // 2 + 1) * warehouse.user_buckets
    )
    Warehouse(
        spark, warehouse.root, thresholds, partial(capture_inventory, "compacting")
    ).compact(OBSERVATIONS)
    # With no updates, compaction is a no-op, so the "compacting" phase may not be captured yet.
    for phase in {"compacting", "after"} - set(inventories):
        capture_inventory(phase)
    return reduce(lambda acc, df: acc.union(df), inventories.values())


def migrate_bare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate bare (unqualified) rows to the qualified format and return each row's outcome."""
    warehouse = Snapshot(spark, data_dir).working_copy(OBSERVATIONS)
    return ingest.migrate_bare_rows(warehouse).drop("created_at")


def backfill_requests(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Process pending backfill requests and return all requests with payload and row counts."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(OBSERVATIONS, USERS, FETCH_TRIGGERS)
    processed = backfill.serve_requests(
        warehouse, snapshot.read(PAYLOADS), as_of, LEGACY_MAX_ITEMS
    )
    load_counts = processed.select("trigger_id", "stored_payloads", "shredded_rows")
    requests = warehouse.read(FETCH_TRIGGERS).select("trigger_id", "user_id", "status")
    return requests.join(load_counts, "trigger_id", "left")


def register_users(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Register all sign-ups and return the users with their previous IDs and sign-up counts."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(USERS)
    signups = snapshot.read(SIGNUPS)
    registry.register_users(warehouse, signups, as_of)
    previous_ids = snapshot.read(USERS).select(
        "email", col("user_id").alias("previous_id")
    )
    signup_counts = signups.groupBy("email").agg(count("*").alias("request_count"))
    return (
        warehouse.read(USERS)
        .join(previous_ids, "email", "left")
        .join(signup_counts, "email", "left")
        .select("email", "user_id", "previous_id", "created_at", "request_count")
        .fillna(0, ["request_count"])
    )


def seed_metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert any missing standard metrics and return the catalog with new entries flagged."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy(METRIC_CATALOG)
    registry.seed_metric_catalog(warehouse)
    existing = snapshot.read(METRIC_CATALOG).select(
        "metric_name", lit(False).alias("is_new")
    )
    seeded = warehouse.read(METRIC_CATALOG)
    return seeded.join(existing, "metric_name", "left").fillna(True, ["is_new"])


def _load_stored_readings(warehouse: Warehouse) -> DataFrame:
    payload_id = when(col("delivery_kind") == FROM_PAYLOAD, col("delivery_id"))
    return warehouse.open(OBSERVATIONS).select(
        *_reading_columns(), payload_id.alias("payload_id")
    )


def _reading_columns() -> list[Column | str]:
    reading = json_values.lone_number(col("value_json")).alias("reading")
    return [*OBSERVATION_KEY, "value_json", reading, "created_at"]
