"""Deduplicate, count and number ordered rows without sorting a skewed group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

_ID_BUCKETS = 1024


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``.

    Spark plans this as a window group limit on both sides of the shuffle, so each task shuffles
    one row per key regardless of how many versions it reads.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` into the session's full number of shuffle partitions.

    Without an explicit count, Spark would coalesce partitions by their compressed size, leaving a
    single task to sort millions of readings.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def with_preceding_count(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    slice_number: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``count_before``: the number of rows in the same group that precede a row in ``order``.

    ``slice_number`` must be non-decreasing in ``order``. Each slice of a group is sorted
    independently, and only slice sizes are combined in one task. Each row counts ``weight`` times.
    """
    weight = lit(1) if weight is None else weight
    sliced = df.withColumn("_slice", slice_number)
    group_window = Window.partitionBy(group).orderBy("_slice")
    offsets = (
        sliced.groupBy(group, "_slice")
        .agg(F.sum(weight).alias("_size"))
        .withColumn("_offset", F.sum("_size").over(group_window) - col("_size"))
    )
    slice_window = (
        Window.partitionBy(group, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.withColumn("_within", F.sum(weight).over(slice_window) - weight)
        .join(offsets.hint("merge"), [group, "_slice"])
        .select(*df.columns, (col("_offset") + col("_within")).alias("count_before"))
    )


def with_surrogate_ids(
    df: DataFrame, key: str, id_column: str, existing: DataFrame
) -> DataFrame:
    """Assign distinct surrogate IDs above the maximum in ``existing``. ``key`` must be unique.

    Keys are hashed into buckets that are numbered independently and interleaved, so IDs have gaps
    but need no global sort and are deterministic across task retries.
    """
    max_id = coalesce(existing.select(F.max(id_column)).scalar(), lit(0))
    bucket = pmod(xxhash64(key), lit(_ID_BUCKETS))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(key)).cast("bigint") - 1
    )
    numbered = df.withColumn(id_column, row_index * _ID_BUCKETS + bucket + 1)
    return numbered.withColumn(id_column, col(id_column) + max_id)
