"""Deduplicate observations and daily payloads, keeping the latest version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from pulselake.functions.times import utc_date
from pulselake.plans.ordering import keep_first_per_key
from pulselake.vocabulary import FROM_FEED, FROM_PAYLOAD, OBSERVATION_KEY

_VERSION_COLUMNS = ("created_at", "delivery_kind", "delivery_id")


def latest_first_order(*tiebreakers: str) -> list[Column]:
    """Return the latest-first sort order: by creation time (nulls last), then by delivery.

    For equal creation times, feed rows rank first, then payload rows, then rows of unknown origin.
    """
    return [desc(column) for column in (*_VERSION_COLUMNS, *tiebreakers)]


def get_latest_observations(versions: DataFrame, *tiebreakers: str) -> DataFrame:
    """Return the latest observation per key, as ranked by :func:`latest_first_order`."""
    latest = keep_first_per_key(
        versions, OBSERVATION_KEY, latest_first_order(*tiebreakers)
    )
    return latest.select(*OBSERVATION_KEY, "value_json", *_VERSION_COLUMNS)


def feed_to_versions(feed: DataFrame) -> DataFrame:
    """Convert feed rows to observation versions."""
    df = feed.withColumnRenamed("feed_id", "delivery_id")
    return df.withColumn("delivery_kind", lit(FROM_FEED))


def shredded_to_versions(shredded: DataFrame) -> DataFrame:
    """Convert shredded payload rows to observation versions."""
    df = shredded.withColumnRenamed("payload_id", "delivery_id")
    return df.withColumn("delivery_kind", lit(FROM_PAYLOAD))


def get_latest_shredded_rows(shredded: DataFrame) -> DataFrame:
    """Return the latest observation per key by fetch time, arrival order and payload position."""
    return get_latest_observations(shredded_to_versions(shredded), "row_no")


def get_latest_feed_rows(feed: DataFrame) -> DataFrame:
    """Deduplicate feed rows with :func:`get_latest_observations`."""
    return get_latest_observations(feed_to_versions(feed))


def preview_upsert(observations: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the result of upserting ``feed`` into ``observations``, without writing anything."""
    return get_latest_observations(
        observations.unionByName(feed_to_versions(feed), allowMissingColumns=True)
    )


def get_latest_payloads(payloads: DataFrame) -> DataFrame:
    """Return the most recently fetched payload per user, data type and UTC date of ``base_ts``."""
    dated = payloads.withColumn("base_date", utc_date(col("base_ts")))
    order = [desc("fetched_at"), desc("payload_id")]
    return keep_first_per_key(dated, ["user_id", "data_type", "base_date"], order).drop(
        "base_date"
    )
