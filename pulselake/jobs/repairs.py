"""Backfill observations for lists that were truncated by a load's ``max_items`` limit."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pulselake.functions.times import utc_date
from pulselake.jobs import torn_lines
from pulselake.jobs.analytics import queue_analytics
from pulselake.jobs.ingest import to_loaded_payloads, store_readings
from pulselake.operators import daily, screening, shredding, versions
from pulselake.plans.reuse import checkpointed
from pulselake.sources.tables import LOADED_PAYLOADS, OBSERVATIONS, USERS
from pulselake.sources.warehouse import Warehouse

_DAY_KEY_COLUMNS = ["user_id", "data_type", "obs_date"]


def restore_truncated_lists(
    warehouse: Warehouse,
    payloads: DataFrame,
    now: datetime,
    max_items: int = shredding.LEGACY_MAX_ITEMS,
) -> DataFrame:
    """Store all items of current lists longer than ``max_items``, then queue analytics.

    A list is current if it is the latest payload for its user, type and date, and no observation
    with that key was created after it was fetched. Returns one row per truncated list, current or
    not, with the day's step count before and after the repair.
    """
    warehouse.prepare(OBSERVATIONS)
    accepted = (
        screening.screened(
            torn_lines.quarantine_malformed_lines(warehouse, payloads),
            warehouse.read(USERS),
        )
        .filter(screening.is_accepted())
        .withColumn("item_count", shredding.items_left_out(max_items))
    )
    is_truncated = col("item_count") > 0
    # Only truncated lists need their payload text downstream.
    accepted = checkpointed(
        accepted.withColumn("payload", when(is_truncated, col("payload")))
    )
    truncated = accepted.filter(is_truncated).withColumn(
        "obs_date", utc_date(col("base_ts"))
    )
    latest = versions.get_latest_payloads(accepted).select(
        "payload_id", lit(True).alias("is_newest")
    )

    existing = warehouse.read_days_of(OBSERVATIONS, truncated)
    last_written = existing.groupBy(*_DAY_KEY_COLUMNS).agg(
        F.max("created_at").alias("last_written")
    )
    is_superseded = (col("last_written") > col("fetched_at")).eqNullSafe(True)
    candidates = checkpointed(
        truncated.join(latest.hint("merge"), "payload_id", "left")
        .join(last_written, _DAY_KEY_COLUMNS, "left")
        .join(_get_daily_steps(existing, "steps_before"), _DAY_KEY_COLUMNS, "left")
        .withColumn("is_restored", col("is_newest").isNotNull() & ~is_superseded)
    )
    to_restore = candidates.filter("is_restored")
    store_readings(warehouse, to_restore)
    queue_analytics(warehouse, to_restore, now)
    warehouse.upsert(LOADED_PAYLOADS, to_loaded_payloads(to_restore))

    steps_after = _get_daily_steps(
        warehouse.read_days_of(OBSERVATIONS, candidates), "steps_after"
    )
    return candidates.join(steps_after, _DAY_KEY_COLUMNS, "left").select(
        "payload_id",
        "user_id",
        "data_type",
        col("obs_date").alias("metric_date"),
        "item_count",
        "is_restored",
        "steps_before",
        "steps_after",
    )


def _get_daily_steps(observations: DataFrame, output_column: str) -> DataFrame:
    return daily.daily_metrics(observations, ["steps"]).select(
        "user_id",
        lit("steps").alias("data_type"),
        col("metric_date").alias("obs_date"),
        col("steps").try_cast("bigint").alias(output_column),
    )
