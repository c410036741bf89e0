"""Quarantine malformed lines from landing files so that a load can continue without losing them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, sha2

from pulselake.plans.reuse import checkpointed
from pulselake.sources.landing import is_corrupt_record
from pulselake.sources.tables import TORN_LINES
from pulselake.sources.warehouse import Warehouse


def quarantine_malformed_lines(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Record malformed lines with their source files, and return the well-formed rows.

    Duplicate lines in a file are stored as one record with a count, so rereading it is idempotent.
    """
    if "torn_line" not in raw_df.columns:
        return raw_df
    malformed = checkpointed(
        raw_df.filter(is_corrupt_record(raw_df))
        .groupBy(
            col("torn_line.file").alias("file"),
            col("torn_line.text").alias("torn_text"),
        )
        .agg(count("*").alias("line_count"))
        .withColumn("text_digest", sha2("torn_text", 256))
    )
    if not malformed.isEmpty():
        warehouse.insert_missing(TORN_LINES, malformed)
    return raw_df.filter(~is_corrupt_record(raw_df)).drop("torn_line")
