"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Rows with equal hashes are compared byte for byte, so a collision costs a little time but never
merges different texts. Groups of any size are counted with map-side aggregation, then salted by
source partition to avoid skew. If the duplicate hashes are few enough to broadcast, the remaining
rows are not shuffled. Otherwise only the largest groups are salted, and the remaining rows are
co-located with their duplicates in a single shuffle of the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    first,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    spark_partition_id,
    struct,
)

from pulselake.llm.batches import text_or_empty
from pulselake.llm.lookup import Lookup
from pulselake.plans.reuse import checkpointed

_NUM_SALTS = 16_384

# A group is large if it has more than _LARGE_GROUP rows and more than 1 / _SHARES of all duplicate
# rows. There are therefore fewer than _SHARES large groups, so their hashes can be broadcast.
_LARGE_GROUP, _SHARES = 500, 100_000


def without_white_space(text: Column) -> Column:
    """Remove ASCII whitespace: spaces and the control characters from tab to carriage return."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def longest_first(text: Column) -> Column:
    """Rank the duplicate with the most code points first, as it retains the most formatting."""
    return -length(text)


@dataclass(frozen=True)
class ExactDedupConfig:
    """Settings for matching duplicates and choosing which row to keep.

    Texts are duplicates if ``content`` returns the same bytes for them. The row with the lowest
    ``preference`` is kept, with ties broken by the smallest id.
    """

    content: Callable[[Column], Column] = lambda text: text
    preference: Callable[[Column], Column] = lambda text: lit(0)
    content_hash: Callable[[Column], Column] = md5


EXACT_MATCH = ExactDedupConfig()
IGNORE_WHITESPACE = ExactDedupConfig(without_white_space, longest_first)


def find_exact_duplicates(
    docs: DataFrame,
    rule: ExactDedupConfig = EXACT_MATCH,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``carried`` for each input row.

    ``carried`` holds the value of ``carry``, which passes other columns through without a join.
    Null text is treated as an empty string, and null ids sort last. Exactly one row per group is
    kept, even if rows are fully identical. Long texts are compared without truncation, and empty
    input returns no rows.
    """
    df = docs.select(
        col(id_column).alias("doc_id"),
        col(text_column).alias("text"),
        (lit(None).cast("string") if carry is None else carry).alias("carried"),
    )
    return _mark_duplicates(df, text_or_empty("text"), rule)


def drop_exact_copies(
    docs: DataFrame,
    rule: ExactDedupConfig = EXACT_MATCH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    df = docs.select(col(id_column).alias("doc_id"), struct("*").alias("carried"))
    marked_df = _mark_duplicates(df, text_or_empty(col("carried")[text_column]), rule)
    return marked_df.filter("kept").select("carried.*")


def _mark_duplicates(df: DataFrame, text: Column, rule: ExactDedupConfig) -> DataFrame:
    content = rule.content(text).cast("binary").alias("content")
    columns = [
        "doc_id",
        "hash",
        rule.preference(text).alias("preference"),
        content,
        "carried",
    ]
    df = df.withColumn("hash", rule.content_hash(content))
    duplicate_hashes = Lookup(df.groupBy("hash").count().filter("count > 1"))
    if duplicate_hashes.is_small:
        hashes_to_salt = broadcast(duplicate_hashes.table)
        unsalted_df = df.join(hashes_to_salt, "hash", "left_anti").select(
            "doc_id",
            col("doc_id").alias("keep_id"),
            lit(1).cast("long").alias("group_size"),
            lit(True).alias("kept"),
            "carried",
        )
    else:
        skew_threshold = (
            duplicate_hashes.table.agg(F.sum("count")).first()[0] or 0
        ) / _SHARES
        hashes_to_salt = broadcast(
            duplicate_hashes.table.filter(
                col("count") > max(skew_threshold, _LARGE_GROUP)
            )
        )
        # Derive the content after repartitioning to avoid shuffling it along with the text.
        repartitioned_df = df.join(hashes_to_salt, "hash", "left_anti").repartition(
            "hash"
        )
        unsalted_df = _compare_unsalted(repartitioned_df.select(columns))
    salted_df = _compare_salted(
        df.join(hashes_to_salt, "hash", "left_semi").select(columns)
    )
    return unsalted_df.unionByName(salted_df)


def _compare_unsalted(df: DataFrame) -> DataFrame:
    """Mark duplicates like ``_compare_salted``, for groups small enough for a single task."""
    rank_window = Window.partitionBy("hash", "content").orderBy(
        "preference", asc_nulls_last("doc_id")
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "doc_id",
        first("doc_id").over(group_window).alias("keep_id"),
        count("*").over(group_window).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("kept"),
        "carried",
    )


def _compare_salted(candidates: DataFrame) -> DataFrame:
    """Split each hash group by exact content and mark the row to keep, using a salted join."""
    # The row id only breaks ties between identical rows. It is non-deterministic, so it is
    # checkpointed before being compared.
    sort_key = struct(
        "preference",
        col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        monotonically_increasing_id().alias("row"),
    )
    salted_df = checkpointed(
        candidates.withColumns(
            {"rank": sort_key, "slice": spark_partition_id() % _NUM_SALTS}
        )
    )
    groups = salted_df.groupBy("hash", "content").agg(
        F.min("rank").alias("best"),
        count("*").alias("group_size"),
        explode(collect_set("slice")).alias("slice"),
    )
    return salted_df.join(groups.hint("merge"), ["hash", "content", "slice"]).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("rank.row") == col("best.row")).alias("kept"),
        "carried",
    )
