"""An hourly heart-rate rollup with bounded state, for a feed whose readings are never corrected.

The state store deduplicates readings within open hourly windows, and a watermark evicts a window's
state once it closes. Only the first occurrence of a reading is added to the stored hourly totals,
so raw readings are never stored or reread.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    min_by,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    bucket_start,
    utc_date,
)
from pulselake.jobs import torn_lines
from pulselake.operators import rollups
from pulselake.plans.reuse import checkpointed, bind_to_session
from pulselake.sources.landing import is_corrupt_record
from pulselake.sources.tables import HEART_RATE_TOTALS
from pulselake.sources.warehouse import Warehouse
from pulselake.streaming.runner import narrowed, start_foreach_batch

ALLOWED_LATENESS = timedelta(days=31)

_SECOND = timedelta(seconds=1)

# The watermark starts at the Unix epoch and drops anything at or before it, such as readings from
# a device whose clock was reset. Event times are shifted forward by this offset to avoid that.
_EPOCH_OFFSET_SECONDS = 1_000_000 * SECONDS_PER_DAY


def start_append_only_heart_rate(
    feed: DataFrame,
    warehouse: Warehouse,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that adds each batch to the totals read by :func:`read_hourly_aggregates`.

    After each batch, windows that start at least ``allowed_lateness`` before the latest hour across
    all users are closed. Rows for a closed window only count as late, deduplicated per batch. Other
    rows are deduplicated by user and timestamp, keeping the lowest ID from the earliest batch.
    """
    if allowed_lateness < timedelta(0):
        raise ValueError(f"the lateness cannot be negative, as {allowed_lateness} is")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id, watermark_seconds = _read_progress(warehouse)
        is_late = _is_closed(watermark_seconds)
        affects_totals = when(col("is_first"), ~is_late).otherwise(is_late)
        # Materialize replayed batches too, since evaluating a batch updates the state store.
        filtered_df = checkpointed(
            batch_df.filter(affects_totals | is_corrupt_record(batch_df))
        )
        # Stateful streams disable AQE and its partition coalescing, so use the warehouse session.
        # Otherwise every task would write a small file per date, forcing compaction on each batch.
        valid_df = torn_lines.quarantine_malformed_lines(
            warehouse, bind_to_session(warehouse.spark, filtered_df)
        )
        latest_hour = valid_df.agg(unix_seconds(F.max("hour_start"))).first()[0]
        if batch_id > last_batch_id and latest_hour is not None:
            progress = batch_id, max(
                watermark_seconds, latest_hour + -allowed_lateness // _SECOND
            )
            warehouse.upsert(
                HEART_RATE_TOTALS,
                _compute_updated_totals(warehouse, valid_df),
                progress,
            )

    heart_rate_df = narrowed(feed, rollups.HEART_RATE.matches())
    hour_start = bucket_start(col("ts"), SECONDS_PER_HOUR)
    raw_df = heart_rate_df.withColumn("hour_start", hour_start).drop("value_json")
    readings_df = rollups.extract_readings(
        heart_rate_df, rollups.HEART_RATE, keep=["feed_id"]
    )
    deduped_df = _deduplicate_readings(
        readings_df.withColumn("hour_start", hour_start), allowed_lateness
    )
    # The watermark drops late rows without identifying them, so union in the raw rows to count them.
    combined_df = deduped_df.unionByName(raw_df, allowMissingColumns=True)
    return start_foreach_batch(
        combined_df,
        warehouse,
        "append_only_heart_rate",
        process_batch,
        interval,
        "update",
    )


def read_hourly_aggregates(warehouse: Warehouse) -> DataFrame:
    """Read accepted readings' aggregates per user and hour, with ``late_rows`` and ``is_closed``."""
    _, watermark_seconds = _read_progress(warehouse)
    return warehouse.open(HEART_RATE_TOTALS).select(
        "user_id",
        "hour_start",
        try_divide("reading_sum", "summed_count").alias("avg_heart_rate"),
        "min_heart_rate",
        "max_heart_rate",
        "reading_count",
        "late_rows",
        _is_closed(watermark_seconds).alias("is_closed"),
    )


def _read_progress(warehouse: Warehouse) -> tuple[int, int]:
    """Return the last committed batch ID and the watermark on ``hour_start``, in epoch seconds."""
    return warehouse.bookmark(HEART_RATE_TOTALS) or (-1, -_EPOCH_OFFSET_SECONDS)


def _is_closed(watermark_seconds: int) -> Column:
    return unix_seconds("hour_start") <= watermark_seconds


def _deduplicate_readings(
    readings_df: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    """Emit each reading once, in the batch where it first appears, with ``is_first`` set.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. An aggregation keeps the
    lowest ID, and also combines duplicates of a hot key before the shuffle.
    """
    event_time = timestamp_seconds(unix_seconds("hour_start") + _EPOCH_OFFSET_SECONDS)
    return (
        readings_df.withColumns(
            {"event_time": event_time, "batch_time": current_timestamp()}
        )
        .withWatermark("event_time", f"{-(-allowed_lateness // _SECOND)} seconds")
        .groupBy("event_time", "hour_start", "user_id", "ts")
        .agg(
            min_by("reading", "feed_id").alias("reading"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_first"),
        )
        .filter("is_first")
        .drop("event_time")
    )


def _compute_updated_totals(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Return the stored totals for the affected hours plus the new and late rows in ``df``."""
    key = list(HEART_RATE_TOTALS.key)
    distinct_df = df.select(*key, "ts", "feed_id", "reading", "is_first").distinct()
    increments_df = checkpointed(
        distinct_df.groupBy(*key).agg(
            F.sum("reading").alias("reading_sum"),
            count("reading").alias("summed_count"),
            F.min("reading").alias("min_heart_rate"),
            F.max("reading").alias("max_heart_rate"),
            count("is_first").alias("reading_count"),
            count_if(col("is_first").isNull()).alias("late_rows"),
        )
    )
    warehouse.prepare(HEART_RATE_TOTALS)
    days_df = increments_df.withColumn("obs_date", utc_date(col("hour_start")))
    existing_df = warehouse.read_days_of(HEART_RATE_TOTALS, days_df).join(
        increments_df, key, "left_semi"
    )
    agg_overrides = {"min_heart_rate": F.min, "max_heart_rate": F.max}
    agg_exprs = [
        agg_overrides.get(name, F.sum)(name).alias(name)
        for name in increments_df.drop(*key).columns
    ]
    return (
        increments_df.union(existing_df.select(increments_df.columns))
        .groupBy(*key)
        .agg(*agg_exprs)
    )
