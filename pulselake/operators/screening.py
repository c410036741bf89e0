"""Deduplication, filtering and validation of landed payloads before loading."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from pulselake.functions import json_values
from pulselake.functions.times import report_time, utc_date
from pulselake.plans.joins import with_is_registered
from pulselake.plans.reuse import with_column_evaluated_once
from pulselake.vocabulary import DATA_TYPES

ACCEPTED = "accepted"
DEFAULT_DAYS_BACK = 7


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate by ``payload_id``. Duplicates are exact copies, so they are dropped map-side first."""
    return payloads.dropDuplicates(["payload_id"])


def filter_fetch_window(
    payloads: DataFrame, today: date, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Return unique, non-null payloads of known types for the ``days_back`` days up to ``today``."""
    report_dates = [
        (today - timedelta(days=age)).isoformat() for age in range(days_back)
    ]
    is_requested = col("report_date").isin(report_dates) & col("data_type").isin(
        *DATA_TYPES
    )
    return deduplicate_payloads(
        filter_recent_days(payloads, today, days_back).filter(
            is_requested & ~is_missing_payload()
        )
    )


def age_in_days(today: date) -> Column:
    """Return the days from a payload's UTC report date to ``today``; null if the date is invalid."""
    return datediff(lit(today), utc_date(report_time(col("report_date"))))


def filter_recent_days(
    payloads: DataFrame, today: date, days_back: int, or_undated: bool = False
) -> DataFrame:
    """Keep payloads whose report date falls in the ``days_back`` days up to ``today``.

    If the payloads are partitioned by date, filter on that column to enable partition pruning.
    """
    is_partitioned = "report_day" in payloads.columns
    age = datediff(lit(today), "report_day") if is_partitioned else age_in_days(today)
    in_range = coalesce(age.between(0, days_back - 1), lit(or_undated))
    return payloads.filter(in_range).drop("report_day")


def add_payload_metadata(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads and add ``base_ts`` and ``shape``, each null if parsing fails."""
    return _add_metadata(deduplicate_payloads(payloads))


def filter_parseable(payloads: DataFrame) -> DataFrame:
    """Add metadata and keep the unique payloads that have both a valid date and a JSON value."""
    return add_payload_metadata(payloads).filter(
        col("base_ts").isNotNull() & col("shape").isNotNull()
    )


def screened(payloads: DataFrame, users: DataFrame) -> DataFrame:
    """Add metadata and ``outcome`` (accepted or the first rejection reason) to each unique payload."""
    outcome = (
        when(is_missing_payload(), "no_data")
        .when(col("base_ts").isNull(), "bad_date")
        .when(col("shape").isNull(), "bad_json")
        .when(~col("data_type").isin(*DATA_TYPES), "unknown_type")
        .when(~col("is_registered"), "unknown_user")
        .otherwise(ACCEPTED)
    )
    flagged = with_is_registered(
        deduplicate_payloads(payloads), users, spread_by=["payload_id"]
    )
    return (
        _add_metadata(flagged)
        .withColumn("outcome", outcome)
        .withColumn("shape", when(is_accepted(), col("shape")))
        .drop("is_registered")
    )


def is_accepted() -> Column:
    """Return whether a screened payload can be loaded."""
    return col("outcome") == ACCEPTED


def is_missing_payload() -> Column:
    """Return whether the payload is SQL null or the JSON literal ``null``."""
    return col("payload").isNull() | col("payload").rlike(r"\A\s*null\s*\z")


def _add_metadata(payloads: DataFrame) -> DataFrame:
    payload = col("payload")
    shape = (
        when(is_missing_payload() | json_values.parse(payload).isNull(), None)
        .when(payload.rlike(r"\A\s*\{"), "object")
        .when(payload.rlike(r"\A\s*\["), "array")
        .otherwise("scalar")
    )
    with_base_ts = payloads.withColumn("base_ts", report_time(col("report_date")))
    return with_column_evaluated_once(with_base_ts, "shape", shape)
