"""Keyed, merge-on-read Parquet tables under one root directory.

An upsert only appends *update files* to the affected partitions, so its cost scales with the batch
rather than the table. Reads resolve the latest version only for keys that have updates. A partition
is compacted once its update files reach a count or size threshold.

Every change is a single atomic Spark write that tolerates executor loss and is safe to retry
(:mod:`pulselake.sources.table_files`). Files are never modified or deleted, so a DataFrame remains
a consistent snapshot during later loads and compactions. Each table supports only one writer at a
time.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    lit,
    pmod,
    split,
    unix_date,
    xxhash64,
)

from pulselake.plans.bloom import GroupedBloomFilter
from pulselake.plans.ordering import keep_first_per_key, repartition_by_key
from pulselake.plans.reuse import checkpointed
from pulselake.sources import files, parquet, table_files
from pulselake.sources.table_files import ADDED, MERGED, UPDATES, Bookmark, TableFiles
from pulselake.sources.tables import Partitioning, Table, to_ddl

# With 100 days of history, this gives about 1 GB per bucket per day.
BYTES_PER_USER_BUCKET = 100_000_000_000

_BUCKET_COUNT_MARKER_PREFIX = "_user_buckets_"


@dataclass(frozen=True)
class UpdateThresholds:
    """Compaction and broadcast thresholds. These affect performance only, never results.

    Attributes:
        files_per_partition: Number of update files that triggers compaction of a partition.
        bytes_per_partition: Total size of update files that triggers compaction of a partition.
        broadcast_rows: Maximum number of updates for which a read broadcasts key hashes.
            Also the maximum number of user-days that a read broadcasts.
        filter_bytes: Size budget for the per-partition Bloom filters used above ``broadcast_rows``.
        partitions_per_step: Maximum number of partitions compacted in one write.
    """

    files_per_partition: int = 100
    bytes_per_partition: int = 256_000_000
    broadcast_rows: int = 2_000_000
    filter_bytes: int = 256_000_000
    partitions_per_step: int = 2000


def estimate_user_bucket_count(size_bytes: int) -> int:
    """Estimate the number of user buckets needed for ``size_bytes`` of readings."""
    return 1 + size_bytes // BYTES_PER_USER_BUCKET


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``root``, each in a directory named after the table.

    ``before_commit`` is called after a write's files are in place, just before they become visible
    to readers. If it raises, the write is never committed.
    """

    spark: SparkSession
    root: str
    limits: UpdateThresholds = UpdateThresholds()
    before_commit: Callable[[Table], None] = lambda table: None

    @classmethod
    def start(cls, spark: SparkSession, root: str, user_buckets: int = 1) -> Self:
        """Initialize a warehouse whose per-user tables split each partition into ``user_buckets``.

        Queries for a few users can then prune the other buckets. The bucket count is persisted
        under ``root``, since it cannot change once data is written.
        """
        if files.find(spark, f"{root}/*"):
            raise FileExistsError(f"{root} is not empty")
        if user_buckets > 1:
            files.touch(spark, f"{root}/{_BUCKET_COUNT_MARKER_PREFIX}{user_buckets}")
        return cls(spark, root)

    @cached_property
    def user_buckets(self) -> int:
        """The user bucket count that the warehouse was initialized with."""
        markers = files.find(self.spark, f"{self.root}/{_BUCKET_COUNT_MARKER_PREFIX}*")
        return int(markers[0].rpartition("_")[2]) if markers else 1

    def path(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return bool(files.find(self.spark, self.path(table)))

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows, including partition columns. Raises if it does not exist."""
        listing = self._files(table)
        return self._resolved(table, listing, listing.read())

    def read_buckets_of(self, table: Table, users_df: DataFrame) -> DataFrame:
        """Like :meth:`read`, but prune buckets that contain none of the users in ``users_df``."""
        listing = self._files(table)
        return self._resolved(
            table, listing, self._in_buckets_of(table, listing.read(), users_df)
        )

    def read_days_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the rows for each user and ``obs_date`` in ``df``, pruning other partitions.

        The result is partitioned by user and date, so per-user-day work needs no further shuffle.
        """
        user_days_df = checkpointed(df.select("user_id", "obs_date").distinct())
        dates_expr = concat_ws(",", collect_set(unix_date("obs_date")))
        user_day_count, dates_csv = user_days_df.agg(count("*"), dates_expr).first()
        # Spark estimates the user-days to be as large as ``df`` and would choose a shuffle join.
        if user_day_count <= self.limits.broadcast_rows:
            user_days_df = broadcast(user_days_df)
        # Pass all dates as one literal, since each literal costs several Py4J calls.
        epoch_days = split(lit(dates_csv), ",").try_cast("array<int>")
        pruned_df = self._in_buckets_of(table, self._files(table).read(), user_days_df)
        pruned_df = pruned_df.filter(array_contains(epoch_days, unix_date("obs_date")))
        matched_df = pruned_df.join(user_days_df, ["user_id", "obs_date"], "left_semi")
        return self._shown(
            table,
            self._newest(table, repartition_by_key(matched_df, "user_id", "obs_date")),
        )

    def written_after(self, table: Table, write_id: int) -> DataFrame:
        """Read row versions written after ``write_id`` (see :meth:`last_write`) from newer files.

        Superseded versions are included until compaction drops them. Older rows that compaction
        only rewrote are excluded, so incremental consumers do not reprocess whole partitions.
        """
        new_files_df = self._files(table).read(lambda file: file.write > write_id)
        return new_files_df.filter(table_files.origin_write() > write_id).drop(
            "_file", "_origin"
        )

    def last_write(self, table: Table) -> int:
        """Return the table's latest committed write ID, which increases with every change."""
        return max(table_files.list_committed_writes(self.spark, self.path(table)))

    def bookmark(self, table: Table) -> Bookmark:
        """Return the table's latest non-empty bookmark, or an empty tuple if there is none.

        Bookmarks are committed atomically with the data, so the single job that tracks its
        progress in a table can neither lose nor duplicate a write.
        """
        bookmarks = table_files.list_committed_writes(
            self.spark, self.path(table)
        ).values()
        return next(filter(None, reversed(bookmarks)), ())

    def unused_files(self, table: Table) -> list[str]:
        """List the files that new reads ignore. They can be deleted once in-flight reads finish."""
        return self._files(table).unused()

    def open(self, table: Table) -> DataFrame:
        """Read a table, creating it if it does not exist. Intended for the table's writer."""
        self.prepare(table)
        return self.read(table)

    def prepare(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            files.touch(self.spark, f"{self.path(table)}/_SUCCESS")

    def create(self, table: Table, df: DataFrame) -> None:
        """Create a table from ``df``. Raises if it already exists."""
        self._writer(table, self._arranged(table, df)).parquet(
            self.path(table), "errorifexists"
        )

    def append(self, table: Table, df: DataFrame, bookmark: Bookmark = ()) -> None:
        """Append rows whose keys are known to be new."""
        self._write(table, self._arranged(table, df), ADDED, bookmark)

    def lacking(self, table: Table, df: DataFrame) -> DataFrame:
        """Return rows of ``df`` whose keys are not in the table, scanning only their partitions."""
        if not self.has(table):
            return df
        existing_df = self.read(table)
        if spec := table.partitioning:
            # Safe to collect: partition values are dates or ID blocks, so cardinality is bounded.
            partition_values = [
                value for (value,) in df.select(spec.derive()).distinct().collect()
            ]
            existing_df = existing_df.filter(col(spec.column).isin(partition_values))
        return df.join(existing_df.hint("merge"), list(table.key), "left_anti")

    def insert_missing(self, table: Table, df: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows as is. Keys in ``df`` must be unique."""
        self.append(table, self.lacking(table, df))

    def upsert(self, table: Table, df: DataFrame, bookmark: Bookmark = ()) -> None:
        """Upsert ``df`` (one row per key) into a partitioned table without reading existing rows.

        Partitions that had already reached a threshold before this write are then compacted.
        """
        thresholds = self.limits.files_per_partition, self.limits.bytes_per_partition
        to_compact = (
            self._files(table).partitions_at(*thresholds) if self.has(table) else ()
        )
        self._write(table, self._arranged(table, df), UPDATES, bookmark)
        if to_compact:
            self.compact(table, to_compact)

    def compact(self, table: Table, partitions: Collection[str] | None = None) -> None:
        """Compact ``partitions`` (by default, all with updates) to one version per key.

        Partitions are committed in batches, so an interrupted run resumes with those remaining.
        """
        listing = self._files(table)
        to_compact = sorted(
            listing.update_counts() if partitions is None else partitions
        )
        for batch in batched(to_compact, self.limits.partitions_per_step):
            self._merge(table, listing, set(batch))

    def _merge(self, table: Table, listing: TableFiles, partitions: set[str]) -> None:
        # One range shuffle on the full key serves both deduplication and file layout: tasks stay
        # balanced despite user or date skew, and each writes one sorted run. Tombstones are kept,
        # since otherwise a partition might get no new file to supersede its old ones.
        versions_df = listing.read(lambda file: file.partition in partitions)
        latest_df = self._newest(
            table, versions_df.repartitionByRange(*self._full_key(table))
        )
        compacted_df = latest_df.select(
            *self._stored_columns(table), table_files.origin_write()
        )
        self._write(table, compacted_df, MERGED)

    def _write(
        self, table: Table, sorted_df: DataFrame, kind: str, bookmark: Bookmark = ()
    ) -> None:
        with table_files.new_write(
            self.spark, self.path(table), kind, bookmark
        ) as prefix:
            writer = self._writer(table, sorted_df)
            writer.option("mapreduce.output.basename", prefix).parquet(
                self.path(table), "append"
            )
            self.before_commit(table)

    def _writer(self, table: Table, sorted_df: DataFrame) -> DataFrameWriter:
        writer = sorted_df.write.options(**parquet.WRITE_OPTIONS)
        return writer.partitionBy(*self._folder_columns(table))

    def _files(self, table: Table) -> TableFiles:
        schema = to_ddl(self._stored_columns(table))
        depth = len(self._folder_columns(table))
        return TableFiles(self.spark, self.path(table), schema, depth)

    def _in_buckets_of(
        self, table: Table, df: DataFrame, users_df: DataFrame
    ) -> DataFrame:
        if not self._is_bucketed(table):
            return df
        buckets = users_df.select(self._user_bucket()).distinct().collect()
        return df.filter(col("user_bucket").isin([bucket for (bucket,) in buckets]))

    def _resolved(self, table: Table, listing: TableFiles, df: DataFrame) -> DataFrame:
        """Deduplicate to the latest row per key, shuffling only rows that may have been updated.

        Candidates are matched by key hash if the updates are small enough to broadcast, otherwise
        by a per-partition Bloom filter. A false positive only shuffles one extra row. Matching is
        limited to partitions with updates, so the rest are scanned once. Bloom filters are skipped
        if the table contains only update files, since every row would match.
        """
        if not listing.update_counts():
            return self._shown(table, df)
        updates_df = df.filter(table_files.is_update())
        partition_cols = self._folder_columns(table)
        # Use one SQL expression for all partitions, since each literal costs several Py4J calls.
        partition_hash = f"xxhash64({', '.join(['0', *partition_cols])})"
        stats_df = updates_df.selectExpr(
            "count(*)", f"concat_ws(',', collect_set({partition_hash}))"
        )
        update_count, updated_partitions = stats_df.first()
        if not update_count:
            return self._shown(table, df)
        if update_count <= self.limits.broadcast_rows:
            hashes_df = broadcast(
                updates_df.select(xxhash64(*table.key).alias("_mark"))
            )
            hash_matches = xxhash64(*table.key) == col("_mark")
            candidates_df, unchanged_df = (
                df.join(hashes_df, hash_matches, how) for how in ("semi", "anti")
            )
        elif all(file.kind == UPDATES for file in listing.current):
            return self._shown(table, self._newest(table, df))
        else:
            max_bytes = self.limits.filter_bytes
            candidates_df, unchanged_df = GroupedBloomFilter(
                updates_df, partition_cols, table.key, max_bytes
            ).split(df)
        candidates_df = candidates_df.filter(
            f"{partition_hash} IN ({updated_partitions})"
        )
        return self._shown(
            table, unchanged_df.unionByName(self._newest(table, candidates_df))
        )

    def _newest(self, table: Table, versions_df: DataFrame) -> DataFrame:
        latest_first = [desc(column) for column in (*table.version, "_file")]
        return keep_first_per_key(versions_df, self._full_key(table), latest_first)

    def _shown(self, table: Table, df: DataFrame) -> DataFrame:
        if "is_withdrawn" in table.bookkeeping:
            df = df.filter("is_withdrawn IS NOT TRUE")
        return df.selectExpr(*self._stored_columns(table))

    def _full_key(self, table: Table) -> list[str]:
        return list(dict.fromkeys([*self._folder_columns(table), *table.key]))

    def _is_bucketed(self, table: Table) -> bool:
        return table.is_per_user and self.user_buckets > 1

    def _user_bucket(self) -> Column:
        return pmod(xxhash64("user_id"), lit(self.user_buckets))

    def _partitionings(self, table: Table) -> list[Partitioning]:
        specs = [table.partitioning] if table.partitioning else []
        if self._is_bucketed(table):
            specs.append(Partitioning("user_bucket", "bigint", self._user_bucket))
        return specs

    def _folder_columns(self, table: Table) -> list[str]:
        return [spec.column for spec in self._partitionings(table)]

    def _stored_columns(self, table: Table) -> dict[str, str]:
        partition_cols = {
            spec.column: spec.sql_type for spec in self._partitionings(table)
        }
        return {**table.columns, **table.bookkeeping, **partition_cols}

    def _arranged(self, table: Table, df: DataFrame) -> DataFrame:
        """Cast, rebalance and sort for writing. Only version and bookkeeping columns are optional."""
        missing_cols = {*table.version, *table.bookkeeping} - set(df.columns)
        cast_exprs = [
            f"CAST({'NULL' if name in missing_cols else name} AS {sql_type}) AS {name}"
            for name, sql_type in {**table.columns, **table.bookkeeping}.items()
        ]
        partition_cols = {
            spec.column: spec.derive() for spec in self._partitionings(table)
        }
        # Rebalancing splits large partitions across tasks and coalesces small ones.
        rebalanced_df = (
            df.selectExpr(*cast_exprs)
            .withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
        )
        return rebalanced_df.sortWithinPartitions(
            *partition_cols, *(table.key or table.columns)
        )
