"""Dashboard insights queries over the latest analytics document per user and time range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pulselake.jobs.dashboard import publish_insights
from pulselake.operators import insights
from pulselake.plans.reuse import new_scratch_path
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import USER_ANALYTICS
from pulselake.vocabulary import PERIOD_KEY

# Maps each published table to (output column name, column to count).
_PUBLISHED_COUNTS = {
    "kpi_summary": ("kpi_values", "kpi_value"),
    "correlation_grid": ("grid_rows", "*"),
    "top_correlations": ("top_rows", "*"),
    "pct_change_table": ("change_rows", "*"),
    "trend_table": ("trend_rows", "*"),
}


def dashboard_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the insights tables and return per-document counts for each table."""
    tables = publish_insights(
        Snapshot(spark, data_dir).read(USER_ANALYTICS), new_scratch_path(spark)
    )
    summary = tables["insight_documents"].select(*PERIOD_KEY, "end_date")
    for table, (output_col, input_col) in _PUBLISHED_COUNTS.items():
        counts = (
            tables[table].groupBy(*PERIOD_KEY).agg(count(input_col).alias(output_col))
        )
        summary = summary.join(counts, list(PERIOD_KEY), "left")
    return summary.fillna(0)


def latest_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest analytics document per user and time range, unmodified."""
    return insights.latest_documents(Snapshot(spark, data_dir).read(USER_ANALYTICS))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight formatted KPIs from the latest document per user and time range."""
    return insights.key_figures(_load_parsed_analytics(spark, data_dir))


def correlation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored correlation matrix as a metric-by-metric table."""
    return insights.correlation_grid(_load_parsed_analytics(spark, data_dir))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most strongly correlated metric pairs in each stored matrix."""
    return insights.top_correlations(_load_parsed_analytics(spark, data_dir))


def pct_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored percentage change for each metric."""
    return insights.percentage_changes(_load_parsed_analytics(spark, data_dir))


def trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direction and significance of each stored trend."""
    return insights.trend_labels(_load_parsed_analytics(spark, data_dir))


def _load_parsed_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.with_members(latest_analytics(spark, data_dir))
