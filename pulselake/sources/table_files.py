"""The commit protocol that determines which of a table's files are visible to readers.

Data files are immutable. Each write adds files with its write ID in their names, followed by an
empty commit marker. Readers only see committed files, which makes writes atomic. Within each
partition, they also skip files that a compaction has superseded.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, substring

from pulselake.plans.reuse import bind_to_session
from pulselake.sources import files, parquet

# File name prefixes. When two active row versions tie, the later one's file name sorts last.
MERGED = "merged"
ADDED = "part"
UPDATES = "update"

Bookmark = tuple[int, ...]

_WRITE_NUMBER_DIGITS = 10
_FILE_PREFIX_PATTERN = re.compile(rf"([a-z]+)-(\d{{{_WRITE_NUMBER_DIGITS}}})-")
_COMMIT_MARKER = "finished"

# Long enough to identify a file's kind and write ID. The full name would only add sort overhead.
_FILE_PREFIX_LENGTH = (
    max(map(len, (MERGED, ADDED, UPDATES))) + _WRITE_NUMBER_DIGITS + len("--")
)


class DataFile(NamedTuple):
    """Metadata for a data file. Files written at table creation have write ID 0."""

    path: str
    partition: str
    kind: str
    write: int


@contextmanager
def new_write(
    spark: SparkSession, table_path: str, kind: str, bookmark: Bookmark
) -> Iterator[str]:
    """Yield the file name prefix for a new write, and commit it if the block succeeds.

    The write ID is reserved up front so a later write never commits an aborted write's files.
    """
    last_id = max(
        (int(write_id) for write_id, *_ in _list_commit_markers(spark, table_path)),
        default=0,
    )
    write_id = f"{last_id + 1:0{_WRITE_NUMBER_DIGITS}}"
    files.touch(spark, f"{table_path}/_writes/{write_id}_begun")
    yield f"{kind}-{write_id}"
    files.touch(
        spark,
        "_".join(
            [f"{table_path}/_writes/{write_id}", _COMMIT_MARKER, *map(str, bookmark)]
        ),
    )


def list_committed_writes(spark: SparkSession, table_path: str) -> dict[int, Bookmark]:
    """Return a mapping of committed write IDs to their bookmarks, in write order."""
    return {0: ()} | {
        int(write_id): tuple(map(int, bookmark))
        for write_id, state, *bookmark in _list_commit_markers(spark, table_path)
        if state == _COMMIT_MARKER
    }


def is_update() -> Column:
    """Return a predicate matching the rows of :meth:`TableFiles.read` written by an upsert."""
    return col("_file").startswith(UPDATES)


def origin_write() -> Column:
    """Return the original write ID of each :meth:`TableFiles.read` row, aliased as ``_origin``.

    Compacted files store it as a column. For other files, it is parsed from the file name.
    """
    digits = regexp_extract("_file", rf"\A{_FILE_PREFIX_PATTERN.pattern}", 2)
    # Files from write 0 have no ID. Prepend "0", since a failed cast costs an exception per row.
    return coalesce("_origin", concat(lit("0"), digits).cast("bigint")).alias("_origin")


class TableFiles:
    """A point-in-time file listing of a table with ``depth`` levels of partition directories."""

    def __init__(self, spark: SparkSession, table_path: str, schema: str, depth: int):
        # Read commit markers first: a write that commits mid-listing may be only partially listed.
        commits = list_committed_writes(spark, table_path)
        self._spark, self._depth = spark, depth
        reader = parquet.build_reader(spark).option("basePath", table_path)
        self._reader = reader.schema(f"_origin bigint, {schema}")
        self._scan = self._reader.parquet(table_path)
        self._listed = [
            self._described(path) for path in files.list_input_files(self._scan)
        ]

        committed = [file for file in self._listed if file.write in commits]
        compactions = sorted(
            (file.partition, file.write) for file in committed if file.kind == MERGED
        )
        last_compaction = dict(compactions)
        self.current = [
            file
            for file in committed
            if file.write >= last_compaction.get(file.partition, 0)
        ]
        self._last_write = max(commits)

    def read(
        self, file_filter: Callable[[DataFile], bool] = lambda file: True
    ) -> DataFrame:
        """Read all row versions from matching active files, with the name prefix as ``_file``."""
        return bind_to_session(self._spark, self._scanned(file_filter))

    def unused(self) -> list[str]:
        """Return the paths that new readers ignore: superseded files and aborted writes."""
        inactive_files = set(self._listed).difference(self.current)
        return sorted(
            file.path for file in inactive_files if file.write < self._last_write
        )

    def update_counts(self) -> Counter[str]:
        """Count active update files per partition, omitting partitions with none."""
        return Counter(file.partition for file in self.current if file.kind == UPDATES)

    def partitions_at(self, max_files: int, max_bytes: int) -> set[str]:
        """Return the partitions whose active update files have reached either threshold."""
        sizes, counts = Counter(), self.update_counts()
        if counts and files.get_input_size_bytes(self._scan) >= max_bytes:
            updates_df = self._scanned(lambda file: file.kind == UPDATES)
            file_sizes_df = updates_df.select(
                "_metadata.file_path", "_metadata.file_size"
            )
            for path, size in file_sizes_df.distinct().toLocalIterator():
                sizes[self._described(path).partition] += size
        return {
            name
            for name in counts
            if counts[name] >= max_files or sizes[name] >= max_bytes
        }

    def _scanned(self, file_filter: Callable[[DataFile], bool]) -> DataFrame:
        paths = [file.path for file in self.current if file_filter(file)]
        is_subset = 0 < len(paths) < len(self._listed)
        scan_df = self._reader.parquet(*paths) if is_subset else self._scan
        df = scan_df.withColumn(
            "_file", substring("_metadata.file_name", 1, _FILE_PREFIX_LENGTH)
        )
        return df if paths else df.limit(0)

    def _described(self, path: str) -> DataFile:
        *partition_dirs, name = path.split("/")[-1 - self._depth :]
        kind, write_id = (
            match.groups()
            if (match := _FILE_PREFIX_PATTERN.match(name))
            else (ADDED, 0)
        )
        return DataFile(path, "/".join(partition_dirs), kind, int(write_id))


def _list_commit_markers(spark: SparkSession, table_path: str) -> list[list[str]]:
    paths = sorted(files.find(spark, f"{table_path}/_writes/[0-9]*"))
    return [path.rpartition("/")[2].split("_") for path in paths]
