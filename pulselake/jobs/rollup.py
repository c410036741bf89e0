"""Build and refresh the materialized hourly heart-rate rollup."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    when,
)

from pulselake.functions.times import SECONDS_PER_HOUR, bucket_number, utc_date
from pulselake.operators import rollups, scans, versions
from pulselake.plans.ordering import keep_first_per_key
from pulselake.plans.reuse import checkpointed
from pulselake.sources.tables import (
    HEART_RATE_HOURLY,
    HEART_RATE_VERSIONS,
    ROLLUP_REFRESHES,
    WAITING_DAYS,
)
from pulselake.sources.warehouse import Warehouse

_HOUR = timedelta(hours=1)


@dataclass(frozen=True)
class RefreshPolicy:
    """The time window covered by the refresh at the start of each UTC hour.

    A refresh covers the hours that start at most ``start_offset_months`` calendar months, and more
    than ``end_offset``, before it. A day that does not exist is clamped to the end of its month.
    """

    start_offset_months: int = 1
    end_offset: timedelta = _HOUR

    def first_refresh(self, ts: Column, created_at: Column) -> Column:
        """Return the first refresh at which a reading version is visible and its hour is closed."""
        closed_hour = bucket_number(ts, SECONDS_PER_HOUR) + self.end_offset // _HOUR + 1
        visible_hour = (
            bucket_number(created_at - timedelta.resolution, SECONDS_PER_HOUR) + 1
        )
        return timestamp_seconds(greatest(closed_hour, visible_hour) * SECONDS_PER_HOUR)

    def last_refresh(self, ts: Column) -> Column:
        """Return the last refresh whose window covers a reading's hour."""
        day = utc_date(ts)
        hour = pmod(bucket_number(ts, SECONDS_PER_HOUR), lit(24))
        shifted_day = add_months(day, self.start_offset_months)
        # Month-end clamping: the extra days of a longer month all map to this month's last day,
        # and every refresh on a shorter month's last day covers the day numbers that it lacks.
        last_day = when(day == F.last_day(day), F.last_day(shifted_day)).otherwise(
            shifted_day
        )
        last_hour = when(F.day(shifted_day) < F.day(day), 23).otherwise(hour)
        return timestamp_seconds(
            (unix_date(last_day) * 24 + last_hour) * SECONDS_PER_HOUR
        )


def build_heart_rate_rollup(warehouse: Warehouse, observations: DataFrame) -> None:
    """Create the rollup from the full observation history."""
    warehouse.create(HEART_RATE_HOURLY, rollups.hourly_heart_rate(observations))


def refresh_heart_rate_rollup(
    warehouse: Warehouse, observations: DataFrame, now: datetime
) -> None:
    """Recompute the hours in :func:`get_refresh_range`, leaving all others unchanged."""
    in_range = scans.filter_time_range(observations, *get_refresh_range(now))
    warehouse.upsert(HEART_RATE_HOURLY, rollups.hourly_heart_rate(in_range))


def get_refresh_range(now: datetime) -> tuple[datetime, datetime]:
    """Return the bounds of the whole UTC hours from one calendar month to one hour before now."""
    now = now.astimezone(UTC)
    end_of_last_month = now.replace(day=1) - timedelta(days=1)
    month_ago = end_of_last_month.replace(day=min(now.day, end_of_last_month.day))
    return _truncate_to_hour(
        month_ago + _HOUR - timedelta.resolution
    ), _truncate_to_hour(now - _HOUR)


def refresh_rollup_incrementally(
    warehouse: Warehouse,
    now: datetime,
    policy: RefreshPolicy = RefreshPolicy(),
    arrived: DataFrame | None = None,
) -> None:
    """Store the new reading versions in ``arrived``, and apply all refreshes due by ``now``.

    A version is included from its first refresh onward, unless that is after its hour's last
    refresh. Any backlog of refreshes can therefore run in one pass, re-aggregating only the
    user-days with a version that has arrived or become due since the last call. Pending user-days
    are partitioned by their refresh, so looking them up scans only that refresh's partition.
    """
    refresh_hour = int(now.timestamp()) // SECONDS_PER_HOUR
    max_refreshed_hour = bucket_number(F.max("refreshed_at"), SECONDS_PER_HOUR)
    previous_hour = warehouse.open(ROLLUP_REFRESHES).agg(max_refreshed_hour).first()[0]
    is_due = _due_hour() <= max(refresh_hour, previous_hour or refresh_hour)
    if not warehouse.bookmark(WAITING_DAYS):
        is_unprocessed = coalesce(_due_hour() > previous_hour, lit(True))
        unprocessed = warehouse.open(HEART_RATE_VERSIONS).filter(is_unprocessed)
        warehouse.append(
            WAITING_DAYS, _to_pending_days(unprocessed), bookmark=(refresh_hour,)
        )

    changed_days = get_due_user_days(warehouse, previous_hour, refresh_hour)
    if arrived is not None and not arrived.isEmpty():
        stored_versions = _store_versions(warehouse, arrived, policy)
        warehouse.insert_missing(
            WAITING_DAYS, _to_pending_days(stored_versions.filter(~is_due))
        )
        changed_days = changed_days.unionByName(
            _to_pending_days(stored_versions.filter(is_due))
        )
    if not changed_days.isEmpty():
        readings = warehouse.read_days_of(HEART_RATE_VERSIONS, changed_days)
        hourly_rollup = rollups.hourly_heart_rate(
            versions.get_latest_observations(readings.filter(is_due))
        )
        warehouse.upsert(HEART_RATE_HOURLY, hourly_rollup)
    warehouse.prepare(HEART_RATE_HOURLY)
    if previous_hour is None or previous_hour < refresh_hour:
        refreshed_at = timestamp_seconds(lit(refresh_hour * SECONDS_PER_HOUR)).alias(
            "refreshed_at"
        )
        warehouse.append(
            ROLLUP_REFRESHES, warehouse.spark.range(1).select(refreshed_at)
        )


def get_due_user_days(
    warehouse: Warehouse, previous_hour: int | None, refresh_hour: int
) -> DataFrame:
    """Return the pending user-days due in ``(previous_hour, refresh_hour]``, in epoch hours."""
    is_unprocessed = (
        lit(True) if previous_hour is None else col("due_hour") > previous_hour
    )
    return warehouse.read(WAITING_DAYS).filter(
        is_unprocessed & (col("due_hour") <= refresh_hour)
    )


def _store_versions(
    warehouse: Warehouse, arrived: DataFrame, policy: RefreshPolicy
) -> DataFrame:
    """Upsert and return the latest version per reading and refresh, dropping too-late arrivals."""
    ts = col("ts")
    scheduled = arrived.withColumn(
        "due_at", policy.first_refresh(ts, col("created_at"))
    )
    on_time = scheduled.filter(col("due_at") <= policy.last_refresh(ts))
    latest = checkpointed(
        keep_first_per_key(
            on_time, HEART_RATE_VERSIONS.key, versions.latest_first_order()
        )
    )
    warehouse.upsert(HEART_RATE_VERSIONS, latest)
    return scans.with_obs_date(latest)


def _to_pending_days(stored_versions: DataFrame) -> DataFrame:
    return stored_versions.select(
        _due_hour().alias("due_hour"), "user_id", "obs_date"
    ).distinct()


def _due_hour() -> Column:
    return bucket_number(col("due_at"), SECONDS_PER_HOUR)


def _truncate_to_hour(ts: datetime) -> datetime:
    return ts.replace(minute=0, second=0, microsecond=0)
