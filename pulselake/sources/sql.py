"""Ad-hoc SQL over stored tables."""

from typing import Any

from pyspark.sql import DataFrame

from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import ALL_TABLES
from pulselake.sources.warehouse import Warehouse


def run_sql(
    store: Snapshot | Warehouse,
    statement: str,
    parameters: dict[str, Any] | list[Any] | None = None,
) -> DataFrame:
    """Register the store's tables as temporary views by name and run ``statement``.

    ``parameters`` fill ``:name`` or ``?`` placeholders. They are bound as values, which prevents
    SQL injection. Errors propagate instead of producing an empty result.
    """
    for table in ALL_TABLES:
        if store.has(table):
            store.read(table).createOrReplaceTempView(table.name)
        else:
            # Drop any stale view registered by an earlier query against a different store.
            store.spark.catalog.dropTempView(table.name)
    return store.spark.sql(statement, args=parameters)
