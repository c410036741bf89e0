"""Queries that read, screen, shred and audit raw payloads."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, map_values

from pulselake.functions import json_values
from pulselake.functions.times import date_of
from pulselake.operators import nested_json, payload_audit, scans, screening, shredding
from pulselake.plans.reuse import new_scratch_path
from pulselake.queries import resolve_as_of
from pulselake.sources import landing
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import PAYLOADS, USERS

_ROW_COLUMNS = ("payload_id", "user_id", "ts", "metric_name", "value_json")


def read_payloads(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    days_back: int = screening.DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Write the payloads as JSON Lines and read back those in the fetch window at ``as_of``."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    landing_dir = new_scratch_path(spark)
    landing.write_landing(
        Snapshot(spark, data_dir).read(PAYLOADS), PAYLOADS, landing_dir
    )
    landing_df = landing.read_landing(spark, PAYLOADS, landing_dir)
    return screening.filter_fetch_window(landing_df, date_of(as_of), days_back).select(
        *PAYLOADS.columns
    )


def screen_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's base timestamp and outcome: accepted, or the rejection reason."""
    snapshot = Snapshot(spark, data_dir)
    screened = screening.screened(snapshot.read(PAYLOADS), snapshot.read(USERS))
    return screened.select(
        "payload_id", "user_id", "data_type", "base_ts", "outcome", "shape"
    )


def shred_payloads(
    spark: SparkSession,
    data_dir: str,
    max_items: int | None = shredding.LEGACY_MAX_ITEMS,
) -> DataFrame:
    """Shred all parseable payloads into observation rows, without merging them.

    A list longer than ``max_items`` yields only its count row; pass ``None`` to keep all items.
    """
    return shredding.shred(
        _load_parseable_payloads(spark, data_dir), shredding.build_sections(max_items)
    ).select(
        "payload_id",
        "row_no",
        "user_id",
        "ts",
        "data_type",
        "metric_name",
        "value_json",
        _reading_column(),
        "created_at",
    )


def shred_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract daily summary values from top-level scalar fields and from scalar payloads."""
    rows = shredding.shred(
        _load_parseable_payloads(spark, data_dir), [shredding.scalars]
    )
    scalar_value = map_values(json_values.members(col("value_json")))[0]
    return rows.withColumn("value", scalar_value).select(
        *_ROW_COLUMNS,
        json_values.number(col("value")).alias("reading"),
        json_values.string(col("value")).alias("reading_text"),
    )


def shred_hrv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nested summaries and individual readings from heart rate variability payloads."""
    payloads = _load_parseable_payloads(spark, data_dir, "hrv")
    rows = shredding.shred(payloads, [shredding.hrv], after=[shredding.scalars])
    return rows.select(*_ROW_COLUMNS, _reading_column())


def shred_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract durations from sleep payloads, handling device-specific nesting."""
    payloads = _load_parseable_payloads(spark, data_dir, "sleep")
    rows = shredding.shred(payloads, [shredding.sleep], after=[shredding.scalars])
    return rows.select(*_ROW_COLUMNS, _reading_column())


def shred_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode intraday series into one row per entry, with the entry's timestamp if valid."""
    return shredding.shred(
        _load_parseable_payloads(spark, data_dir), [shredding.series]
    ).select(
        "payload_id",
        "series_key",
        "entry_index",
        "user_id",
        "metric_name",
        "own_ts",
        "value_json",
        _reading_column(),
    )


def shred_list(
    spark: SparkSession,
    data_dir: str,
    max_items: int | None = shredding.LEGACY_MAX_ITEMS,
) -> DataFrame:
    """Shred each array payload into a count row and one row per item.

    A list longer than ``max_items`` yields only its count row; pass ``None`` to keep all items.
    """
    rows = shredding.shred(
        _load_parseable_payloads(spark, data_dir),
        [partial(shredding.list_items, max_items)],
    )
    return rows.select(*_ROW_COLUMNS, _reading_column())


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten object and array payloads into one row per leaf value, with its full path."""
    payloads = screening.deduplicate_payloads(Snapshot(spark, data_dir).read(PAYLOADS))
    return nested_json.leaves(payloads, "payload", keep=["payload_id", "data_type"])


def normalize_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively convert the JSON keys of every valid payload to snake_case."""
    payloads = screening.deduplicate_payloads(Snapshot(spark, data_dir).read(PAYLOADS))
    return nested_json.rename_members(payloads, "payload", keep=["payload_id"])


def refused_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payloads that all loads reject for malformed JSON, duplicate keys or exceeded limits."""
    return payload_audit.find_unparseable_payloads(
        Snapshot(spark, data_dir).read(PAYLOADS)
    )


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types per data type to detect schema drift."""
    return payload_audit.profile_schema(Snapshot(spark, data_dir).read(PAYLOADS))


def payload_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each daily payload changed between fetches and when it last changed."""
    return payload_audit.summarise_revisions(Snapshot(spark, data_dir).read(PAYLOADS))


def audit_empty_fetches(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    days_back: int = screening.DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Summarize recent fetch outcomes per user to identify accounts that return no data."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    snapshot = Snapshot(spark, data_dir)
    payloads = snapshot.read(PAYLOADS)
    users = snapshot.read(USERS)
    return payload_audit.fetch_outcomes(payloads, users, date_of(as_of), days_back)


def _load_parseable_payloads(
    spark: SparkSession, data_dir: str, data_type: str | None = None
) -> DataFrame:
    payloads = scans.filter_matching(
        Snapshot(spark, data_dir).read(PAYLOADS), data_type=data_type
    )
    return screening.filter_parseable(payloads)


def _reading_column() -> Column:
    return json_values.lone_number(col("value_json")).alias("reading")
