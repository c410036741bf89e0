"""Load payloads and feed rows into the observations table.

All list items are stored by default. For a list longer than ``max_items``, only its length is.
Malformed lines in landing files are quarantined in ``torn_lines``, and the other lines are loaded.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulselake.functions.times import date_of
from pulselake.jobs import torn_lines
from pulselake.jobs.analytics import queue_analytics
from pulselake.operators import (
    constraints,
    dialects,
    lineage,
    screening,
    shredding,
    versions,
)
from pulselake.plans.concurrency import run_concurrently
from pulselake.plans.joins import filter_by_users
from pulselake.plans.reuse import checkpointed
from pulselake.sources.tables import (
    LOADED_PAYLOADS,
    OBSERVATIONS,
    REJECTED_FEED,
    REJECTED_PAYLOADS,
    TORN_LINES,
    USERS,
)
from pulselake.sources.warehouse import Warehouse


def run_ingest_cycle(
    warehouse: Warehouse,
    payloads: DataFrame,
    now: datetime,
    days_back: int = screening.DEFAULT_DAYS_BACK,
    max_items: int | None = None,
) -> None:
    """Load payloads from the last ``days_back`` dates, and report those without a valid date."""
    recent = screening.filter_recent_days(
        payloads, date_of(now), days_back, or_undated=True
    )
    load_payloads(warehouse, recent, now, max_items)


def load_payloads(
    warehouse: Warehouse,
    payloads: DataFrame,
    now: datetime,
    max_items: int | None = None,
) -> None:
    """Upsert the accepted payloads, record the rejected ones, then queue analytics.

    The latest fetch of a reading takes precedence, so late-arriving older versions have no effect.
    A payload is marked as loaded only after every step succeeds, and is skipped afterwards. Loads
    are therefore idempotent: a rerun completes an interrupted load and duplicates no rows or jobs.
    """
    validated = validate_new_payloads(warehouse, payloads)
    accepted = validated.filter(screening.is_accepted())
    rejected = validated.filter(~screening.is_accepted())
    writes = [
        partial(store_readings, warehouse, accepted, max_items),
        partial(warehouse.insert_missing, REJECTED_PAYLOADS, rejected),
    ]
    run_concurrently(warehouse.spark, writes)
    queue_analytics(warehouse, accepted, now)
    warehouse.append(LOADED_PAYLOADS, to_loaded_payloads(accepted, max_items))


def validate_new_payloads(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Quarantine malformed lines, and validate the payloads that have not been loaded yet."""
    new_payloads = warehouse.lacking(
        LOADED_PAYLOADS, torn_lines.quarantine_malformed_lines(warehouse, payloads)
    )
    return checkpointed(screening.screened(new_payloads, warehouse.read(USERS)))


def store_readings(
    warehouse: Warehouse, accepted: DataFrame, max_items: int | None = None
) -> DataFrame:
    """Shred accepted payloads, upsert them as observations, and return the shredded rows."""
    shredded = shredding.shred(
        shredding.repartition_by_text_size(accepted),
        shredding.build_sections(max_items),
    )
    warehouse.upsert(OBSERVATIONS, versions.get_latest_shredded_rows(shredded))
    return shredded


def to_loaded_payloads(accepted: DataFrame, max_items: int | None = None) -> DataFrame:
    """Convert accepted payloads to ``loaded_payloads`` records with their truncated item counts."""
    return accepted.withColumn("items_left_out", shredding.items_left_out(max_items))


def get_line_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of each payload and malformed line, based on the stored load records."""
    tables = (OBSERVATIONS, LOADED_PAYLOADS, REJECTED_PAYLOADS, TORN_LINES)
    return lineage.line_outcomes(*map(warehouse.open, tables))


def load_bare_summaries(
    warehouse: Warehouse, payloads: DataFrame, now: datetime
) -> None:
    """Upsert registered users' daily summaries in the bare dialect, then queue analytics."""
    parseable = screening.filter_parseable(
        torn_lines.quarantine_malformed_lines(warehouse, payloads)
    )
    user_payloads = filter_by_users(parseable, warehouse.read(USERS), ["payload_id"])
    shredded = checkpointed(shredding.shred_bare(user_payloads))
    warehouse.upsert(OBSERVATIONS, versions.get_latest_shredded_rows(shredded))
    queue_analytics(warehouse, shredded, now)


def rebuild_observations(
    target: Warehouse,
    payloads: DataFrame,
    users: DataFrame,
    max_items: int | None = None,
) -> None:
    """Build a new observations table from only the latest payload per user, day and type.

    An upsert keeps rows that appear only in an older fetch; a rebuild drops them. ``target`` must
    not contain observations yet, so that a rebuild can never destroy readings from other sources.
    """
    well_formed = torn_lines.quarantine_malformed_lines(target, payloads)
    accepted = screening.screened(well_formed, users).filter(screening.is_accepted())
    latest = checkpointed(versions.get_latest_payloads(accepted))
    shredded = shredding.shred(
        shredding.repartition_by_text_size(latest), shredding.build_sections(max_items)
    )
    target.create(OBSERVATIONS, versions.get_latest_shredded_rows(shredded))
    target.create(LOADED_PAYLOADS, to_loaded_payloads(latest, max_items))


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert and return the valid feed rows; record the constraint violations of the rest."""
    well_formed = torn_lines.quarantine_malformed_lines(warehouse, feed)
    validated = constraints.with_violations(well_formed, warehouse.read(USERS))
    accepted = validated.filter("is_storable")
    rejected = validated.filter(~col("is_storable")).distinct()
    writes = [
        partial(
            warehouse.upsert, OBSERVATIONS, versions.get_latest_feed_rows(accepted)
        ),
        partial(warehouse.upsert, REJECTED_FEED, rejected),
    ]
    run_concurrently(warehouse.spark, writes)
    return accepted


def migrate_bare_rows(warehouse: Warehouse) -> DataFrame:
    """Insert each bare row in qualified form unless that key exists; return all converted rows."""
    qualified = checkpointed(dialects.qualify_bare_rows(warehouse.open(OBSERVATIONS)))
    warehouse.append(OBSERVATIONS, dialects.rows_to_insert(qualified))
    return qualified
