"""Read and write Parquet in partitions small enough for one task to sort in memory.

A reading takes 3-8 bytes on disk but about 200 bytes during a sort. Spark's default 128 MB split
size would assign tens of millions of readings to a task, and its default 4 MB file open cost would
pack all of a table's larger files into the same task.
"""

import re
from contextlib import suppress
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader, SparkSession

SPLIT_BYTES = 8 << 20

# About one million readings per shuffle partition, at roughly 25 bytes each.
SHUFFLE_BYTES = 24 << 20

# Parquet files can only be split at row group boundaries.
WRITE_OPTIONS = {"parquet.block.size": SPLIT_BYTES // 4}

_FILES_PER_SPLIT = 64


def build_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader with the settings of ``spark`` and splits capped at :data:`SPLIT_BYTES`.

    Split size is a session setting, so the reader uses a separate session to avoid modifying
    ``spark``. Use ``plans.reuse.bind_to_session`` to rebind its DataFrames to ``spark``.
    """
    size_limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // _FILES_PER_SPLIT,
    }
    return _get_capped_session(spark, size_limits).read


def get_copy_session(spark: SparkSession) -> SparkSession:
    """Return a copy of ``spark`` with AQE's partition size capped at :data:`SHUFFLE_BYTES`."""
    size_limits = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES}
    return _get_capped_session(spark, size_limits)


def _get_capped_session(
    spark: SparkSession, size_limits: dict[str, int]
) -> SparkSession:
    sizes = {
        name: min(limit, _parse_byte_size(spark.conf.get(name)))
        for name, limit in size_limits.items()
    }
    return _get_configured_session(
        spark, frozenset((spark.conf.getAll | sizes).items())
    )


@lru_cache(maxsize=8)
def _get_configured_session(
    spark: SparkSession, settings: frozenset[tuple]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.difference(session.conf.getAll.items()):
        # Application-level settings cannot be set at runtime, but all sessions already share them.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
