"""Validate incoming rows against the time series constraints, which Parquet cannot enforce."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    length,
    when,
)

from pulselake.plans.joins import with_is_registered
from pulselake.vocabulary import OBSERVATION_KEY

# Maximum length of each key column, in characters.
MAX_LENGTHS = {"data_type": 50, "metric_name": 100}

_DUPLICATE_KEY = "duplicate_key"


def with_violations(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``is_storable`` and a ``violations`` array of failed not-null, length and user checks."""
    is_unknown_user = col("user_id").isNotNull() & ~col("is_registered")
    checks = {
        **{f"null_{column}": col(column).isNull() for column in OBSERVATION_KEY},
        **{
            f"long_{column}": length(column) > max_len
            for column, max_len in MAX_LENGTHS.items()
        },
        "unknown_user": is_unknown_user,
    }
    violation_exprs = [when(failed, name) for name, failed in checks.items()]
    return with_is_registered(feed, users, spread_by=["feed_id"]).select(
        *feed.columns,
        coalesce(*violation_exprs).isNull().alias("is_storable"),
        array_compact(array(*violation_exprs)).alias("violations"),
    )


def find_violations(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per feed row and violated constraint, including the unique key constraint."""
    keys = list(OBSERVATION_KEY)
    keys_df = feed.select("feed_id", *keys).distinct()
    # Aggregate and join back instead of using a window, so Spark can split skewed keys.
    duplicates = (
        keys_df.groupBy(*keys).agg(count("*").alias("versions")).filter("versions > 1")
    )
    checked_df = with_violations(keys_df, users).join(
        duplicates.hint("merge"), keys, "left"
    )
    key_violation = when(col("versions").isNotNull(), _DUPLICATE_KEY)
    return (
        checked_df.withColumn(
            "violation", explode(array_append("violations", key_violation))
        )
        .filter(col("violation").isNotNull())
        .withColumn(
            "versions", when(col("violation") == _DUPLICATE_KEY, col("versions"))
        )
        .select("feed_id", "violation", *keys, "versions")
    )
