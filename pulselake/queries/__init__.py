"""Predefined queries, each taking a session and a data directory (an export or live warehouse).

Queries never modify that directory. Those that run a write job run it on copies of the tables in
the checkpoint directory and return what the job wrote. Each module has a ``*_sql`` counterpart
with equivalent DuckDB SQL, which the tests use as a reference.

If no time or dates are given, a query derives them from :func:`resolve_as_of`.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from pulselake.sources.snapshot import Snapshot

DateRange = tuple[date, date]

# Export timestamp of the sample snapshot. Pass `as_of` for any other export.
SNAPSHOT_TIME = datetime(2025, 6, 10, 12, tzinfo=UTC)

# Inclusive UTC date range covered by the quality reports in the sample snapshot.
REPORT_DATES = (date(2025, 5, 30), date(2025, 6, 4))


def resolve_as_of(spark: SparkSession, data_dir: str) -> datetime:
    """Return the current time for a live warehouse, or ``SNAPSHOT_TIME`` for an export."""
    return datetime.now(UTC) if Snapshot(spark, data_dir).is_live() else SNAPSHOT_TIME


def resolve_report_dates(spark: SparkSession, data_dir: str) -> DateRange:
    """Return the last seven UTC days for a live warehouse, or ``REPORT_DATES`` for an export."""
    if not Snapshot(spark, data_dir).is_live():
        return REPORT_DATES
    today = resolve_as_of(spark, data_dir).date()
    return today - timedelta(days=6), today
