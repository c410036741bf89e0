"""Streaming validation of feed rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.statistics import percent
from pulselake.operators import validation
from pulselake.plans.concurrency import run_concurrently
from pulselake.plans.reuse import checkpointed
from pulselake.sources.tables import FEED_ERROR_COUNTS, FEED_ERRORS, VALIDATED_FEED_IDS
from pulselake.sources.warehouse import Warehouse
from pulselake.streaming.runner import narrowed, start

# Maps each count column to the error codes it includes.
ERROR_COUNTS = {
    "invalid_json": ("invalid_json",),
    "missing_values": ("missing",),
    "out_of_range": ("below_min", "above_max"),
}


def start_feed_validation(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Record each invalid feed row once, and maintain error counts per date and type.

    Duplicates can arrive arbitrarily late, so rows are deduplicated against a table of validated
    ids, from which each batch reads only the blocks covering its ids. The stream itself is
    stateless. A batch's ids are appended last, so an interrupted batch is reprocessed on restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = warehouse.lacking(VALIDATED_FEED_IDS, batch_df).dropDuplicates(
            ["feed_id"]
        )
        validated_df = checkpointed(validation.validate(new_df))
        counts_df = _compute_updated_counts(warehouse, validated_df, batch_id)
        writes = [
            partial(
                warehouse.upsert, FEED_ERRORS, validated_df.filter(~col("is_valid"))
            ),
            partial(warehouse.upsert, FEED_ERROR_COUNTS, counts_df),
        ]
        run_concurrently(warehouse.spark, writes)
        warehouse.append(VALIDATED_FEED_IDS, validated_df)

    stream = narrowed(
        feed, col("data_type").isNotNull() & col("metric_name").isNotNull()
    )
    return start(stream, warehouse, "feed_validation", process_batch, interval)


def _compute_updated_counts(
    warehouse: Warehouse, validated_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the stored counts plus this batch's, skipping keys that already include the batch."""
    key_columns = list(FEED_ERROR_COUNTS.key)
    batch_counts_df = validated_df.groupBy(*key_columns).agg(
        count("*").alias("total_records"),
        *[
            count_if(col("error_code").isin(*codes)).alias(name)
            for name, codes in ERROR_COUNTS.items()
        ],
    )
    stored_counts_df = warehouse.open(FEED_ERROR_COUNTS)
    totals = [
        (batch_counts_df[name] + coalesce(stored_counts_df[name], lit(0))).alias(name)
        for name in ("total_records", *ERROR_COUNTS)
    ]
    error_rate = percent(sum(map(col, ERROR_COUNTS)), col("total_records"))
    return (
        batch_counts_df.join(stored_counts_df, key_columns, "left")
        .filter(col("batch_id").isNull() | (col("batch_id") < batch_id))
        .select(*key_columns, *totals)
        .withColumns({"error_rate": error_rate, "batch_id": lit(batch_id)})
    )
