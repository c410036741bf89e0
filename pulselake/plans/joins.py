"""Skew-aware joins of a large table to per-user rows, where one user may have a third of it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pulselake.plans.reuse import checkpointed

BROADCAST_USER_LIMIT = 2_000_000

# With this value as N, a user with over 1/N of all rows is skewed, so fewer than N users can be.
_SKEW_SHARE_COUNT = 10_000


def join_users(
    df: DataFrame,
    users: DataFrame,
    how: str,
    spread_by: Sequence[str],
    broadcast_limit: int = BROADCAST_USER_LIMIT,
) -> DataFrame:
    """Join ``df`` on ``user_id`` to ``users``, which has a few fixed-width columns per user.

    ``users`` is counted first and broadcast only if it has at most ``broadcast_limit`` rows.
    Otherwise, skewed users' rows are salted by the ``spread_by`` columns, in proportion to their
    row counts. A plain shuffle join is not enough: a downstream aggregation by user reuses its
    partitioning, which prevents Spark from splitting the skewed partition.
    """
    if users.count() <= broadcast_limit:
        return df.join(broadcast(users), "user_id", how)
    skewed_users = broadcast(_find_skewed_users(df))
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(skewed_users, "user_id", "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_salts)
    )
    replicated_users = users.join(skewed_users, "user_id", "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    joined = salted.drop("_salts").join(
        replicated_users.drop("_salts"), ["user_id", "_salt"], how
    )
    return joined.drop("_salt")


def filter_by_users(
    df: DataFrame, users: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Keep rows whose user is in ``users``, which must be unique by ``user_id``."""
    return join_users(df, users.select("user_id"), "left_semi", spread_by)


def with_is_registered(
    df: DataFrame, users: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``is_registered``: whether a row's user is among the given distinct users."""
    registered_users = users.select("user_id", lit(True).alias("is_registered"))
    joined = join_users(df, registered_users, "left", spread_by)
    return joined.withColumn("is_registered", col("is_registered").isNotNull())


def _find_skewed_users(df: DataFrame) -> DataFrame:
    """Return skewed users with the salt count (``_salts``) needed to meet the skew threshold."""
    counts = checkpointed(df.groupBy("user_id").count())
    num_salts = ceil(
        col("count") / counts.select(F.sum("count")).scalar() * _SKEW_SHARE_COUNT
    )
    return counts.select("user_id", num_salts.alias("_salts")).filter("_salts > 1")
