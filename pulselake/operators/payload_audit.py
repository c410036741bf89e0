"""Audit source payloads for availability, schema drift and revision frequency."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    length,
    lit,
    map_entries,
    max_by,
    sha2,
    struct,
    transform_values,
    when,
)

from pulselake.functions import json_values
from pulselake.functions.statistics import percent
from pulselake.functions.times import SECONDS_PER_HOUR, bucket_number
from pulselake.operators import screening
from pulselake.operators.nested_json import parse_failure_reason
from pulselake.operators.screening import deduplicate_payloads
from pulselake.plans.reuse import checkpointed, with_column_evaluated_once
from pulselake.vocabulary import DATA_TYPES

_DOCUMENT_KEY = ("user_id", "report_date", "data_type")
_EMPTY_PAYLOAD_PATTERN = r'\A\s*(?:false|""|\[\s*\]|\{\s*\})\s*\z'


def fetch_outcomes(
    payloads: DataFrame, users: DataFrame, today: date, days_back: int
) -> DataFrame:
    """Count days by fetch outcome per user and known data type over the last ``days_back`` days.

    Each date is classified as answered, empty or broken by its latest fetch, or as missing if it
    has none. ``account_status`` is ``no_data`` if none of a user's expected fetches was answered,
    ``under_half`` if fewer than half were, and ``ok`` otherwise. Payload text is never shuffled.
    """
    payload = col("payload")
    answered_days = col("answered_days")
    outcome = (
        when(screening.is_missing_payload(), "empty")
        .when(json_values.parse(payload).isNull(), "broken")
        .when(payload.rlike(_EMPTY_PAYLOAD_PATTERN), "empty")
        .when(payload.rlike(r"\A\s*[-\d]") & (payload.try_cast("double") == 0), "empty")
        .otherwise("answered")
    )
    conditions = {
        f"{name}_days": col("outcome") == name
        for name in ("answered", "empty", "broken")
    }
    outcome_counts = (
        screening.filter_recent_days(payloads, today, days_back)
        .filter(col("data_type").isin(*DATA_TYPES))
        .withColumns({"age": screening.age_in_days(today), "outcome": outcome})
        .groupBy("user_id", "data_type", "age")
        .agg(max_by("outcome", struct("fetched_at", "payload_id")).alias("outcome"))
        .groupBy("user_id", "data_type")
        .agg(
            *[
                count_if(condition).cast("int").alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    total_answered = F.sum(answered_days).over(Window.partitionBy("user_id"))
    status = (
        when(total_answered == 0, "no_data")
        .when(2 * total_answered < days_back * len(DATA_TYPES), "under_half")
        .otherwise("ok")
    )
    return (
        users.select("user_id", explode(lit(list(DATA_TYPES))).alias("data_type"))
        .join(outcome_counts, ["user_id", "data_type"], "left")
        .fillna(0, list(conditions))
        .withColumn("missing_days", days_back - sum(map(col, conditions)))
        .withColumn("account_status", status)
    )


def find_unparseable_payloads(payloads: DataFrame) -> DataFrame:
    """Return unparseable payloads with the failure ``reason``. Ingestion rejects these payloads."""
    payload = col("payload")
    is_unparseable = payload.isNotNull() & json_values.parse(payload).isNull()
    unparseable = with_column_evaluated_once(
        payloads, "is_refused", is_unparseable
    ).filter("is_refused")
    return deduplicate_payloads(unparseable).select(
        "payload_id",
        "user_id",
        "data_type",
        length(payload).cast("bigint").alias("payload_length"),
        parse_failure_reason(payload).alias("reason"),
    )


def profile_schema(payloads: DataFrame) -> DataFrame:
    """Count how often each top-level member occurs with each JSON type, per data type."""
    members = json_values.members(col("payload"))
    member_types = transform_values(members, lambda _, value: json_values.kind(value))
    object_payloads = with_column_evaluated_once(
        deduplicate_payloads(payloads), "kinds", member_types
    ).filter(col("kinds").isNotNull())
    # Append a null sentinel per payload so the same pass also yields totals per data type.
    entries = array_append(map_entries("kinds"), None)
    counts = checkpointed(
        object_payloads.select("*", inline(entries).alias("member_name", "member_kind"))
        .groupBy("data_type", "member_name", "member_kind")
        .agg(
            count("*").alias("payload_count"),
            count_distinct("user_id").alias("user_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    is_total = col("member_name").isNull()
    totals = counts.filter(is_total).select(
        "data_type", col("payload_count").alias("objects")
    )
    return (
        counts.filter(~is_total)
        .join(totals, "data_type")
        .select(
            "data_type",
            "member_name",
            "member_kind",
            "payload_count",
            "user_count",
            percent(col("payload_count"), col("objects")).alias("share_pct"),
            "first_seen",
            "last_seen",
        )
    )


def summarise_revisions(payloads: DataFrame) -> DataFrame:
    """Return the fetch count, change count and last change per user, report date and data type.

    Only a SHA-256 digest of each payload is shuffled. Fetches are compared within each hour and
    then across hour boundaries, so a frequently fetched document does not skew a single task.
    """
    fetches = deduplicate_payloads(
        payloads.filter(col("report_date").isNotNull()).select(
            *_DOCUMENT_KEY,
            "payload_id",
            "fetched_at",
            bucket_number(col("fetched_at"), SECONDS_PER_HOUR).alias("hour"),
            coalesce(sha2("payload", 256), lit("")).alias("digest"),
        )
    )
    hour_window = Window.partitionBy(*_DOCUMENT_KEY, "hour").orderBy(
        "fetched_at", "payload_id"
    )
    fetch = struct("fetched_at", "payload_id", "digest")
    hourly_stats = (
        fetches.withColumn(
            "changed", _differs(col("digest"), lag("digest").over(hour_window))
        )
        .groupBy(*_DOCUMENT_KEY, "hour")
        .agg(
            count("*").alias("fetches"),
            count_if("changed").alias("changes"),
            F.max(when(col("changed"), col("fetched_at"))).alias("changed_at"),
            F.min(fetch).alias("opening"),
            F.max(fetch).alias("closing"),
        )
    )
    previous_digest = lag("closing.digest").over(
        Window.partitionBy(*_DOCUMENT_KEY).orderBy("hour")
    )
    changed_at = coalesce("changed_at", when(col("at_seam"), col("opening.fetched_at")))
    return (
        hourly_stats.withColumn(
            "at_seam", _differs(col("opening.digest"), previous_digest)
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum("fetches").alias("fetch_count"),
            (F.sum("changes") + count_if("at_seam")).alias("change_count"),
            F.min("opening.fetched_at").alias("first_fetched_at"),
            coalesce(F.max(changed_at), F.min("opening.fetched_at")).alias(
                "settled_at"
            ),
            max_by("closing.payload_id", "hour").alias("latest_payload_id"),
        )
    )


def _differs(digest: Column, previous_digest: Column) -> Column:
    return coalesce(digest != previous_digest, lit(False))
