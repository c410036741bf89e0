"""Diagnostic queries for troubleshooting stale reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    row_number,
)


def daily_inventory(observations: DataFrame) -> DataFrame:
    """Return row count, total value length and latest ``created_at`` per user and ``obs_date``."""
    return observations.groupBy("user_id", "obs_date").agg(
        count("*").alias("row_count"),
        F.sum(coalesce(length("value_json"), lit(0))).alias("value_length"),
        F.max("created_at").alias("newest_created_at"),
    )


def table_health(
    observations: DataFrame, jobs: DataFrame, documents: DataFrame, job_limit: int = 10
) -> DataFrame:
    """Return each table's row count (``recency_rank`` 0), the latest jobs and latest document."""
    latest_jobs = _newest(
        jobs.select("job_id", "user_id", col("status").alias("detail"), "created_at"),
        job_limit,
        desc("job_id"),
    )
    latest_document = _newest(
        documents.select("user_id", col("time_range").alias("detail"), "created_at"),
        1,
        asc("user_id"),
        asc("detail"),
    )
    sections = [
        ("observations", _row_count(observations)),
        ("analytics_jobs", _row_count(jobs)),
        ("user_analytics", _row_count(documents)),
        ("analytics_jobs", latest_jobs),
        ("user_analytics", latest_document),
    ]
    dfs = [df.select(lit(name).alias("table_name"), "*") for name, df in sections]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _row_count(df: DataFrame) -> DataFrame:
    return df.select(lit(0).alias("recency_rank"), count("*").alias("row_count"))


def _newest(df: DataFrame, limit: int, *tiebreakers: Column) -> DataFrame:
    """Rank the latest rows. A per-partition top-N means only ``limit`` rows reach the window."""
    sort_order = [desc("created_at"), *tiebreakers]
    rank = row_number().over(Window.orderBy(*sort_order))
    return df.orderBy(*sort_order).limit(limit).withColumn("recency_rank", rank)
