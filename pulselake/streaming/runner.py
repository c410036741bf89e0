"""Helpers to start streaming queries against a warehouse and replay stored tables as streams."""

import math
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, unix_date
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions.times import utc_date
from pulselake.jobs import torn_lines
from pulselake.operators.scans import with_obs_date
from pulselake.plans.reuse import new_scratch_path
from pulselake.sources import files
from pulselake.sources.landing import (
    is_corrupt_record,
    read_landing,
    read_landing_stream,
)
from pulselake.sources.tables import Table
from pulselake.sources.warehouse import Warehouse

Clock = Callable[[], datetime]

_FILES_PER_REPLAYED_BATCH = 4


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def narrowed(feed: DataFrame, predicate: Column) -> DataFrame:
    """Keep matching rows with a user and timestamp, plus all corrupt records; add ``obs_date``."""
    has_key = col("user_id").isNotNull() & col("ts").isNotNull()
    return with_obs_date(feed.filter((has_key & predicate) | is_corrupt_record(feed)))


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, but quarantine each batch's malformed lines first."""

    def quarantine_and_process(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            torn_lines.quarantine_malformed_lines(warehouse, batch_df), batch_id
        )

    return start_foreach_batch(
        stream, warehouse, name, quarantine_and_process, interval
    )


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that triggers every ``interval``, such as ``1 hour``.

    Without an interval, the query processes all available data and stops. The checkpoint is stored
    inside the warehouse because it is only valid together with the warehouse's tables.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = f"{warehouse.root}/_checkpoints/{name}"
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )
    return writer.outputMode(output_mode).foreachBatch(process_batch).start()


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one zero-column row per trigger, to drive scheduled work."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
        .select()
    )


def replay_as_stream(df: DataFrame, table: Table, n_batches: int = 3) -> DataFrame:
    """Replay all rows of ``df``, unchanged, as a stream of about ``n_batches`` micro-batches."""
    spark = df.sparkSession
    landing_path = new_scratch_path(spark)
    rows_per_file = math.ceil(df.count() / (n_batches * _FILES_PER_REPLAYED_BATCH))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(landing_path)
    landing_df = read_landing(spark, table, landing_path, "parquet")
    # Spark's first task writes a file even if it has no rows.
    file_count = 1 + landing_df.select("_metadata.file_name").distinct().count()
    return read_landing_stream(
        spark, table, landing_path, "parquet", math.ceil(file_count / n_batches)
    )


def replay_by_day(df: DataFrame, table: Table, arrived: str) -> DataFrame:
    """Replay ``df`` with one micro-batch per UTC date of ``arrived``, ascending, nulls first."""
    spark = df.sparkSession
    staging_path = new_scratch_path(spark)
    landing_path = new_scratch_path(spark)
    dated_df = df.withColumn("day", unix_date(utc_date(col(arrived))))
    dated_df.hint("rebalance", "day").write.parquet(staging_path, partitionBy="day")
    staged_df = spark.read.schema(dated_df.schema).parquet(staging_path)
    file_counts_df = (
        staged_df.groupBy("day")
        .agg(count_distinct("_metadata.file_name"))
        .orderBy("day")
    )
    file_counts = dict(file_counts_df.collect())
    files_per_batch = max(file_counts.values(), default=1)
    files.touch(spark, f"{landing_path}/_SUCCESS")
    for batch_index, day in enumerate(file_counts):
        batch_path = f"{landing_path}/{batch_index:07}"
        day_df = staged_df.filter(col("day").eqNullSafe(day))
        day_df.drop("day").coalesce(files_per_batch).write.parquet(batch_path)
        # Each micro-batch reads a fixed number of files, oldest first, so pad with empty files.
        for padding_index in range(
            len(files.find(spark, f"{batch_path}/*.parquet")), files_per_batch
        ):
            files.touch(spark, f"{batch_path}/unfilled-{padding_index}")
    return read_landing_stream(spark, table, landing_path, "parquet", files_per_batch)
