"""Publish the dashboard's serving tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, struct

from pulselake.functions.times import as_timestamp_column
from pulselake.operators import charts, insights, ranges, scans, series
from pulselake.plans.concurrency import run_concurrently
from pulselake.plans.reuse import checkpointed
from pulselake.sources.editions import new_edition
from pulselake.vocabulary import PERIOD_KEY, MAX_RANGE_DAYS

INSIGHT_TABLES = {
    "insight_documents": lambda parsed: parsed.drop("members"),
    "kpi_summary": insights.key_figures,
    "correlation_grid": insights.correlation_grid,
    "top_correlations": insights.top_correlations,
    "pct_change_table": insights.percentage_changes,
    "trend_table": insights.trend_labels,
}


def publish_insights(
    user_analytics: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Publish a new edition of :data:`INSIGHT_TABLES` in ``output_dir``; return the written tables.

    All tables derive from a single parse of the latest document per user and range.
    ``insight_documents`` records which document was used.
    """
    latest_docs = insights.with_members(insights.latest_documents(user_analytics))
    parsed = checkpointed(
        latest_docs.select(*PERIOD_KEY, "end_date", "created_at", "members")
    )
    return publish_tables(
        {name: transform(parsed) for name, transform in INSIGHT_TABLES.items()},
        output_dir,
    )


def publish_pages(
    observations: DataFrame, now: datetime, output_dir: str
) -> dict[str, DataFrame]:
    """Publish every user's ``overview`` points and ``detail`` table for each range.

    Each range is charted independently, so its default series are the first ones within that
    range. The observations are scanned and parsed once for all six page and range combinations.
    """
    recent = scans.filter_recent(observations, now, MAX_RANGE_DAYS)
    chart_observations = recent.filter(col("data_type").isin(*series.CHARTED_TYPES))
    range_names = ranges.ranges_covering(col("ts"), as_timestamp_column(now))
    # A range covers only part of its first date, so aggregate that date's intervals per segment.
    day_segment = ranges.count_ranges_covering(col("ts"), as_timestamp_column(now))
    readings = series.aggregate_step_intervals(
        series.extract_chart_readings(chart_observations), day_segment
    )
    range_readings = checkpointed(readings).withColumn(
        "time_range", explode(range_names)
    )
    # Charts are grouped by user_id, so substitute a composite (user, range) key for it.
    keyed_readings = range_readings.withColumn("user_id", struct(*PERIOD_KEY))
    pages = {
        "overview": charts.build_overview(keyed_readings),
        "detail": charts.build_detail(series.chart_points(keyed_readings)),
    }
    flattened = {
        name: page.select("user_id.*", *page.columns[1:])
        for name, page in pages.items()
    }
    return publish_tables(flattened, output_dir)


def publish_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables as one new edition in ``output_dir``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    with new_edition(spark, output_dir) as edition_path:
        writes = [
            partial(df.hint("rebalance").write.parquet, f"{edition_path}/{name}")
            for name, df in tables.items()
        ]
        run_concurrently(spark, writes)
    return {
        name: spark.read.schema(df.schema).parquet(f"{edition_path}/{name}")
        for name, df in tables.items()
    }
