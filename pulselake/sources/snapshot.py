"""Read-only access to a directory of tables: either a service export or a live warehouse.

An export has one ``<table>.parquet`` file or directory per table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators.scans import with_obs_date
from pulselake.plans.concurrency import run_concurrently
from pulselake.plans.reuse import bind_to_session, new_scratch_path
from pulselake.sources import files, parquet
from pulselake.sources.tables import (
    CORE_TABLES,
    OBSERVATION_FEED,
    OBSERVATIONS,
    PAYLOADS,
    Table,
)
from pulselake.sources.warehouse import Warehouse, estimate_user_bucket_count


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the table's warehouse path if it exists, otherwise its export path."""
        warehouse = self._warehouse()
        return (
            warehouse.path(table)
            if warehouse.has(table)
            else f"{self.folder}/{table.name}.parquet"
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return bool(files.find(self.spark, self.path(table)))

    def is_live(self) -> bool:
        """Return whether this is a live warehouse that jobs write to, rather than an export."""
        return any(map(self._warehouse().has, CORE_TABLES))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        return self._scan(table).select(*table.columns)

    def observations(self) -> DataFrame:
        """Read observations with ``obs_date``, which enables partition pruning in a warehouse."""
        return with_obs_date(self._scan(OBSERVATIONS)).select(
            *OBSERVATIONS.columns, "obs_date"
        )

    def working_copy(self, *tables: Table) -> Warehouse:
        """Copy ``tables`` into a new warehouse in the shared scratch directory."""
        return self.copy_to(new_scratch_path(self.spark), tables)

    def copy_to(self, root: str, tables: Sequence[Table]) -> Warehouse:
        """Copy ``tables`` into a new warehouse, bucketed for all readings it may ingest."""
        inputs = {*tables, OBSERVATIONS, PAYLOADS, OBSERVATION_FEED}
        size_bytes = sum(
            files.size(self.spark, self.path(table))
            for table in inputs
            if self.has(table)
        )
        warehouse = Warehouse.start(
            self.spark, root, estimate_user_bucket_count(size_bytes)
        )
        copy_session = parquet.get_copy_session(self.spark)
        copy_tasks = [
            partial(
                warehouse.create, table, bind_to_session(copy_session, self.read(table))
            )
            for table in tables
        ]
        run_concurrently(self.spark, copy_tasks)
        return warehouse

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    def _scan(self, table: Table) -> DataFrame:
        if self._warehouse().has(table):
            return self._warehouse().read(table)
        export_df = (
            parquet.build_reader(self.spark)
            .schema(table.schema)
            .parquet(self.path(table))
        )
        return bind_to_session(self.spark, export_df)
