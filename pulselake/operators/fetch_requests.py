"""Match fetch requests to the payloads in their lookback windows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from pulselake.operators.screening import (
    DEFAULT_DAYS_BACK,
    age_in_days,
    filter_recent_days,
)
from pulselake.plans.joins import join_users
from pulselake.vocabulary import PENDING


def pending_requests(fetch_triggers: DataFrame) -> DataFrame:
    """Return pending requests with ``reach``, their lookback in days including today."""
    lookback_days = coalesce("days_back", lit(DEFAULT_DAYS_BACK))
    return fetch_triggers.filter(col("status") == PENDING).withColumn(
        "reach", lookback_days
    )


def covered_payloads(
    payloads: DataFrame, requests: DataFrame, today: date
) -> DataFrame:
    """Return each payload covered by any of its user's requests once, with its ``age`` in days."""
    user_lookbacks = requests.groupBy("user_id").agg(F.max("reach").alias("reach"))
    max_lookback = max(user_lookbacks.agg(F.max("reach")).first()[0] or 0, 0)
    return (
        join_users(
            filter_recent_days(payloads, today, max_lookback),
            user_lookbacks,
            "inner",
            spread_by=["payload_id"],
        )
        .withColumn("age", age_in_days(today))
        .filter((col("age") >= 0) & (col("age") < col("reach")))
        .drop("reach")
    )


def with_coverage_counts(
    requests: DataFrame, payloads: DataFrame, shredded_rows: DataFrame
) -> DataFrame:
    """Add the number of payloads and shredded rows that each request covers.

    All lookback windows end today, so a per-user running total ordered by age gives exact counts
    without joining every request to every payload.
    """
    row_counts = shredded_rows.groupBy("payload_id").agg(count("*").alias("rows"))
    daily_counts = (
        payloads.join(row_counts, "payload_id", "left")
        .groupBy("user_id", (col("age") + 1).alias("reach"))
        .agg(count("*").alias("payloads"), F.sum("rows").alias("rows"))
    )
    request_markers = requests.select(
        "user_id", "reach", lit(True).alias("is_asked")
    ).distinct()
    cumulative_window = Window.partitionBy("user_id").orderBy("reach")
    totals = (
        daily_counts.unionByName(request_markers, allowMissingColumns=True)
        .withColumns(
            {
                "stored_payloads": F.sum("payloads").over(cumulative_window),
                "shredded_rows": F.sum("rows").over(cumulative_window),
            }
        )
        .filter("is_asked")
        .select("user_id", "reach", "stored_payloads", "shredded_rows")
    )
    requests_with_counts = requests.join(totals, ["user_id", "reach"], "left")
    return requests_with_counts.fillna(0, ["stored_payloads", "shredded_rows"])
