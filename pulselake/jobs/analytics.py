"""Recompute users' daily metrics and period documents, and manage the analytics job queue."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from pulselake.functions.times import as_timestamp_column, date_of
from pulselake.jobs import daily_figures
from pulselake.operators import documents, periods, ranges
from pulselake.plans.concurrency import run_concurrently
from pulselake.plans.joins import filter_by_users
from pulselake.plans.ordering import with_surrogate_ids
from pulselake.plans.reuse import checkpointed
from pulselake.sources.tables import (
    ANALYTICS_JOBS,
    CURRENT_STATISTICS,
    DAILY_FIGURES,
    DETAILED_METRICS,
    OBSERVATIONS,
    USER_ANALYTICS,
)
from pulselake.sources.warehouse import Warehouse
from pulselake.vocabulary import (
    COMPLETED,
    FAILED,
    PENDING,
    PERIOD_KEY,
    PROCESSING,
    MAX_RANGE_DAYS,
)


def queue_analytics(warehouse: Warehouse, df: DataFrame, now: datetime) -> None:
    """Ensure that every user in ``df`` has a pending job.

    An existing pending job is reused. A claimed job is not, because its run may already have read
    the observations. Call this after the new rows are written.
    """
    jobs = warehouse.open(ANALYTICS_JOBS)
    pending_users = jobs.filter(col("status") == PENDING).select("user_id").distinct()
    users = df.select("user_id").distinct().join(pending_users, "user_id", "left_anti")
    new_jobs = with_surrogate_ids(users, "user_id", "job_id", jobs).withColumns(
        {"status": lit(PENDING), "created_at": lit(now), "updated_at": lit(now)}
    )
    warehouse.append(ANALYTICS_JOBS, new_jobs)


def process_pending_jobs(
    warehouse: Warehouse, as_of: datetime, observations: DataFrame | None = None
) -> DataFrame:
    """Claim the pending jobs, recompute all their users in one pass, and only then close the jobs.

    ``observations`` defaults to the warehouse's observations. Returns the closed jobs.
    """
    claimed_jobs = claim_jobs(warehouse, as_of)
    saved_periods = refresh_users(warehouse, claimed_jobs, as_of, observations)
    return close_jobs(warehouse, claimed_jobs, saved_periods, as_of)


def claim_jobs(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Mark pending jobs and jobs abandoned by an interrupted run as processing, and return them."""
    is_abandoned = (col("status") == PROCESSING) & col("claimed_at").isNotNull()
    jobs = warehouse.open(ANALYTICS_JOBS).filter(
        (col("status") == PENDING) | is_abandoned
    )
    updates = {
        "status": lit(PROCESSING),
        "updated_at": lit(now),
        "claimed_at": lit(now),
    }
    claimed_jobs = checkpointed(jobs.withColumns(updates))
    warehouse.upsert(ANALYTICS_JOBS, claimed_jobs)
    return claimed_jobs


def close_jobs(
    warehouse: Warehouse,
    claimed_jobs: DataFrame,
    saved_periods: DataFrame,
    now: datetime,
) -> DataFrame:
    """Mark the claimed jobs completed, or failed if ``documents_saved`` is 0, and return them."""
    counts = saved_periods.groupBy("user_id").agg(
        count("*").cast("int").alias("documents_saved")
    )
    status = when(col("documents_saved") > 0, COMPLETED).otherwise(FAILED)
    closed_jobs = (
        claimed_jobs.join(counts, "user_id", "left")
        .fillna(0, ["documents_saved"])
        .withColumns({"status": status, "updated_at": lit(now)})
    )
    warehouse.upsert(ANALYTICS_JOBS, closed_jobs)
    return closed_jobs


def refresh_users(
    warehouse: Warehouse,
    users: DataFrame,
    as_of: datetime,
    observations: DataFrame | None = None,
    is_streamed: bool = False,
) -> DataFrame:
    """Recompute and save the daily values and documents for ``users``; return the saved periods.

    Stored daily aggregates are used if they exist and ``observations`` is not given. Otherwise the
    observations are scanned and parsed once for all outputs. With ``is_streamed``, this also saves
    the documents' statistics in typed form and retracts stale daily values from earlier batches.
    """
    users = checkpointed(users.select("user_id").distinct())
    if observations is None and warehouse.has(DAILY_FIGURES):
        daily_views = daily_figures.get_daily_aggregates_in_ranges(
            warehouse, users, as_of
        )
    else:
        if observations is None:
            observations = warehouse.read_buckets_of(OBSERVATIONS, users)
        daily_views = ranges.daily_range_views(
            filter_by_users(observations, users, ["ts"]), as_timestamp_column(as_of)
        )
    values, observed_periods = ranges.values_and_periods_from_views(daily_views, as_of)
    if is_streamed:
        writes = [
            partial(
                save_documents_and_statistics,
                warehouse,
                values,
                observed_periods,
                as_of,
            ),
            partial(revise_daily_values, warehouse, users, values, as_of),
        ]
    else:
        writes = [
            partial(save_documents, warehouse, values, observed_periods, as_of),
            partial(save_daily_values, warehouse, values, as_of),
        ]
    run_concurrently(warehouse.spark, writes)
    return observed_periods


def save_daily_values(warehouse: Warehouse, values: DataFrame, as_of: datetime) -> None:
    """Upsert computed daily values, overwriting matching rows and deleting nothing."""
    metrics = ranges.widest_range_values(values).withColumn("created_at", lit(as_of))
    warehouse.upsert(DETAILED_METRICS, metrics)


def revise_daily_values(
    warehouse: Warehouse, users: DataFrame, values: DataFrame, as_of: datetime
) -> None:
    """Like :func:`save_daily_values`, but also retract stale values written by earlier calls.

    A retraction restores any value that had been overwritten, so the table does not depend on
    batch boundaries. Days that have only aged out of the widest range keep their values.
    """
    key_columns = list(DETAILED_METRICS.key)
    start_date = date_of(as_of - timedelta(days=MAX_RANGE_DAYS))
    is_recomputed = (col("metric_date") > start_date) | (col("created_at") == as_of)
    stored_state = struct("metric_value", "created_at", lit(True).alias("existed"))
    warehouse.prepare(DETAILED_METRICS)
    existing = (
        filter_by_users(
            warehouse.read_buckets_of(DETAILED_METRICS, users), users, ["metric_date"]
        )
        .filter(col("month_start") >= start_date.replace(day=1))
        .select(
            *key_columns,
            (col("displaced").isNotNull() & is_recomputed).alias("is_revocable"),
            coalesce("displaced", stored_state).alias("displaced"),
        )
    )
    joined = ranges.widest_range_values(values).join(existing, key_columns, "full")
    empty_state = struct(lit(None), lit(None), lit(False))
    empty_state = empty_state.cast(DETAILED_METRICS.bookkeeping["displaced"])
    is_current = col("metric_value").isNotNull()
    prior_state = col("displaced")
    updates = joined.filter(is_current | col("is_revocable")).select(
        *key_columns,
        coalesce("metric_value", prior_state["metric_value"]).alias("metric_value"),
        when(is_current, lit(as_of))
        .otherwise(prior_state["created_at"])
        .alias("created_at"),
        when(is_current, coalesce(prior_state, empty_state)).alias("displaced"),
        when(~is_current, ~prior_state["existed"]).alias("is_withdrawn"),
    )
    warehouse.upsert(DETAILED_METRICS, updates)


def save_documents(
    warehouse: Warehouse,
    values: DataFrame,
    observed_periods: DataFrame,
    as_of: datetime,
    statistics: DataFrame | None = None,
) -> None:
    """Upsert the period documents for the ``as_of`` date, keeping earlier dates as history."""
    period_docs = documents.build_period_documents(
        ranges.explode_by_range(values, as_of), observed_periods, statistics
    )
    warehouse.upsert(USER_ANALYTICS, documents.to_records(period_docs, as_of))


def save_documents_and_statistics(
    warehouse: Warehouse,
    values: DataFrame,
    observed_periods: DataFrame,
    as_of: datetime,
) -> None:
    """Compute statistics once per series, and save them in the documents and in typed form."""
    statistics = checkpointed(
        periods.statistics(ranges.explode_by_range(values, as_of))
    )
    writes = [
        partial(save_documents, warehouse, values, observed_periods, as_of, statistics),
        partial(save_statistics, warehouse, statistics, observed_periods),
    ]
    run_concurrently(warehouse.spark, writes)


def save_statistics(
    warehouse: Warehouse, statistics: DataFrame, observed_periods: DataFrame
) -> None:
    """Replace the current summaries and trends of each observed period."""
    stats_struct = struct(*statistics.drop(*PERIOD_KEY).columns)
    stats_by_period = statistics.groupBy(*PERIOD_KEY).agg(
        sort_array(collect_list(stats_struct)).alias("statistics")
    )
    warehouse.upsert(
        CURRENT_STATISTICS,
        observed_periods.join(stats_by_period, list(PERIOD_KEY), "left"),
    )


def read_current_statistics(warehouse: Warehouse) -> DataFrame:
    """Read the output of :func:`save_statistics` as one row per user, range and metric."""
    return warehouse.open(CURRENT_STATISTICS).select(*PERIOD_KEY, inline("statistics"))
