"""Schema, key and storage layout of every table. Nothing is ever inferred from files."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, pmod, trunc, xxhash64

from pulselake.functions.times import utc_date
from pulselake.vocabulary import DAILY_METRICS

# Consecutive IDs share a block, and block numbers wrap around to bound the partition count.
_IDS_PER_BLOCK = 10_000_000
_BLOCKS = 1024


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the expression that derives it from a row's key."""

    column: str
    sql_type: str
    derive: Callable[[], Column]


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and storage layout.

    Attributes:
        name: The directory name, also used as the SQL view name.
        columns: Column names and SQL types.
        key: The primary key columns, in file sort order.
        partitioning: The partitioning scheme. Each partition is compacted independently.
        is_per_user: Whether a large warehouse subdivides each partition into user buckets.
        version: Ordering columns for deduplication: the highest version of a key is kept. Null is
            oldest, and on a tie an incoming row replaces the stored one.
        bookkeeping: Warehouse-only metadata columns, optional on write.
            A row with ``is_withdrawn`` set is a tombstone that hides its key from readers.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    is_per_user: bool = False
    version: tuple[str, ...] = ()
    bookkeeping: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return to_ddl(self.columns)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


def _partition_by_day(timestamp_column: str) -> Partitioning:
    return Partitioning("obs_date", "date", lambda: utc_date(col(timestamp_column)))


def _partition_by_date_column(column: str) -> Partitioning:
    return Partitioning(column, "date", lambda: col(column))


def _partition_by_month(date_column: str) -> Partitioning:
    return Partitioning("month_start", "date", lambda: trunc(date_column, "month"))


def _partition_by_id_block(id_column: str) -> Partitioning:
    def derive_block() -> Column:
        return pmod(floor(col(id_column) / _IDS_PER_BLOCK), lit(_BLOCKS))

    return Partitioning("id_block", "bigint", derive_block)


_READING_COLUMNS = {
    "user_id": "bigint",
    "ts": "timestamp",
    "data_type": "string",
    "metric_name": "string",
    "value_json": "string",
    "created_at": "timestamp",
}

# Sort by type first: most jobs read a few types for all users, so they can skip whole row groups.
_READING_KEY = ("data_type", "user_id", "metric_name", "ts")

# Input tables.

PAYLOADS = Table(
    "payloads",
    {
        "payload_id": "bigint",
        "user_id": "bigint",
        "report_date": "string",
        "data_type": "string",
        "payload": "string",
        "fetched_at": "timestamp",
    },
    key=("payload_id",),
)

OBSERVATION_FEED = Table(
    "observation_feed", {"feed_id": "bigint", **_READING_COLUMNS}, key=("feed_id",)
)

SIGNUPS = Table("signups", {"email": "string", "requested_at": "timestamp"})

VALIDATION_RULES = Table(
    "validation_rules",
    {
        "rule_id": "bigint",
        "data_type": "string",
        "rule_key": "string",
        "min_value": "double",
        "max_value": "double",
        "is_required": "boolean",
        "expected_types": "array<string>",
        "json_path": "string",
    },
    key=("rule_id",),
)

# Time series and dimension tables.

# `delivery_kind` and `delivery_id` identify a reading's source payload or feed row. They break
# `created_at` ties deterministically, regardless of merge order. Payloads and feed rows have
# separate ID sequences, so IDs are only comparable within one kind.
OBSERVATIONS = Table(
    "observations",
    {**_READING_COLUMNS, "delivery_id": "bigint", "delivery_kind": "int"},
    key=_READING_KEY,
    partitioning=_partition_by_day("ts"),
    is_per_user=True,
    version=("created_at", "delivery_kind", "delivery_id"),
)

# State for the rollup streams: the latest version of each reading processed so far.
HEART_RATE_READINGS = replace(OBSERVATIONS, name="heart_rate_readings")
STEP_INTERVALS = replace(OBSERVATIONS, name="step_intervals")

# The sliding rollup keeps every version. `due_at` is the earliest refresh that may include it.
HEART_RATE_VERSIONS = replace(
    OBSERVATIONS,
    name="heart_rate_versions",
    columns={**OBSERVATIONS.columns, "due_at": "timestamp"},
    key=(*_READING_KEY, "due_at"),
)
ROLLUP_REFRESHES = Table(
    "rollup_refreshes", {"refreshed_at": "timestamp"}, key=("refreshed_at",)
)

# User-days with a version pending a later refresh, partitioned by that refresh's epoch hour.
WAITING_DAYS = Table(
    "waiting_days",
    {"due_hour": "bigint", "user_id": "bigint", "obs_date": "date"},
    key=("due_hour", "user_id", "obs_date"),
    partitioning=Partitioning("due_hour", "bigint", lambda: col("due_hour")),
)

# Raw source payloads of the stored readings, with the number of list items truncated at load.
LOADED_PAYLOADS = Table(
    "loaded_payloads",
    {**PAYLOADS.columns, "items_left_out": "int"},
    key=("payload_id",),
    partitioning=_partition_by_id_block("payload_id"),
)

USERS = Table(
    "users",
    {"user_id": "bigint", "email": "string", "created_at": "timestamp"},
    key=("email",),
)

METRIC_CATALOG = Table(
    "metric_catalog",
    {
        "metric_name": "string",
        "display_name": "string",
        "description": "string",
        "unit": "string",
        "data_type": "string",
        "visualization_type": "string",
    },
    key=("metric_name",),
)

# Job queues.

# `claimed_at` distinguishes jobs claimed by this pipeline from those others left in `processing`.
ANALYTICS_JOBS = Table(
    "analytics_jobs",
    {
        "job_id": "bigint",
        "user_id": "bigint",
        "status": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("job_id",),
    partitioning=_partition_by_id_block("job_id"),
    bookkeeping={"claimed_at": "timestamp"},
)

FETCH_TRIGGERS = Table(
    "fetch_triggers",
    {
        "trigger_id": "bigint",
        "user_id": "bigint",
        "requested_at": "timestamp",
        "status": "string",
        "days_back": "int",
    },
    key=("trigger_id",),
    partitioning=_partition_by_id_block("trigger_id"),
)

# Output tables.

# The analytics stream saves the value it overwrites in `displaced`, so it can be rolled back.
DETAILED_METRICS = Table(
    "detailed_metrics",
    {
        "user_id": "bigint",
        "metric_date": "date",
        "metric_name": "string",
        "metric_value": "double",
        "created_at": "timestamp",
    },
    key=("user_id", "metric_name", "metric_date"),
    partitioning=_partition_by_month("metric_date"),
    is_per_user=True,
    bookkeeping={
        "displaced": "struct<metric_value double, created_at timestamp, existed boolean>",
        "is_withdrawn": "boolean",
    },
)

# Daily aggregates per user, with the timestamp of the day's last reading of any type.
DAILY_FIGURES = Table(
    "daily_figures",
    {
        "user_id": "bigint",
        "metric_date": "date",
        **dict.fromkeys(DAILY_METRICS, "double"),
        "last_ts": "timestamp",
    },
    key=("user_id", "metric_date"),
    partitioning=_partition_by_month("metric_date"),
    is_per_user=True,
)

USER_ANALYTICS = Table(
    "user_analytics",
    {
        "user_id": "bigint",
        "analytics_type": "string",
        "time_range": "string",
        "start_date": "date",
        "end_date": "date",
        "metrics_json": "string",
        "created_at": "timestamp",
    },
    key=("user_id", "analytics_type", "time_range", "start_date", "end_date"),
    partitioning=_partition_by_date_column("end_date"),
    is_per_user=True,
)

# One row holds all metrics for a period, so an upsert also removes metrics that no longer exist.
CURRENT_STATISTICS = Table(
    "current_statistics",
    {
        "user_id": "bigint",
        "time_range": "string",
        "statistics": (
            "array<struct<metric_name string, day_count int, avg_value double, min_value double,"
            " max_value double, slope double, r_squared double, p_value double,"
            " significant boolean, pct_change double>>"
        ),
    },
    key=("user_id", "time_range"),
    partitioning=_partition_by_id_block("user_id"),
    is_per_user=True,
)

HEART_RATE_HOURLY = Table(
    "heart_rate_hourly",
    {
        "user_id": "bigint",
        "hour_start": "timestamp",
        "avg_heart_rate": "double",
        "min_heart_rate": "double",
        "max_heart_rate": "double",
        "reading_count": "bigint",
    },
    key=("user_id", "hour_start"),
    partitioning=_partition_by_day("hour_start"),
    is_per_user=True,
)

# The append-only rollup stores sums instead of means so it can be updated incrementally.
HEART_RATE_TOTALS = replace(
    HEART_RATE_HOURLY,
    name="heart_rate_totals",
    columns={
        "user_id": "bigint",
        "hour_start": "timestamp",
        "reading_sum": "double",
        "summed_count": "bigint",
        "min_heart_rate": "double",
        "max_heart_rate": "double",
        "reading_count": "bigint",
        "late_rows": "bigint",
    },
)

DAILY_STEPS = Table(
    "daily_steps",
    {
        "user_id": "bigint",
        "obs_date": "date",
        "steps": "double",
        "interval_count": "bigint",
        "is_partial": "boolean",
    },
    key=("user_id", "obs_date"),
    partitioning=_partition_by_month("obs_date"),
    is_per_user=True,
)

VALIDATED_DAILY_METRICS = Table(
    "validated_daily_metrics",
    {
        "user_id": "bigint",
        "metric_date": "date",
        **dict.fromkeys(DAILY_METRICS, "double"),
        "rejected_rows": "bigint",
    },
    key=("user_id", "metric_date"),
    partitioning=_partition_by_month("metric_date"),
)

# Rejected records and their rejection reasons.

REJECTED_PAYLOADS = Table(
    "rejected_payloads",
    {**PAYLOADS.columns, "outcome": "string"},
    key=("payload_id",),
    partitioning=_partition_by_id_block("payload_id"),
)

TORN_LINES = Table(
    "torn_lines",
    {
        "file": "string",
        "text_digest": "string",
        "torn_text": "string",
        "line_count": "bigint",
    },
    key=("file", "text_digest"),
    partitioning=Partitioning(
        "file_block", "bigint", lambda: pmod(xxhash64("file"), lit(_BLOCKS))
    ),
)

REJECTED_FEED = Table(
    "rejected_feed",
    {**OBSERVATION_FEED.columns, "violations": "array<string>"},
    key=("feed_id",),
    partitioning=_partition_by_id_block("feed_id"),
)

QUARANTINE = Table(
    "quarantine",
    {**_READING_COLUMNS, "error_code": "string", "error_message": "string"},
    key=_READING_KEY,
    partitioning=Partitioning(
        "month_start", "date", lambda: trunc(utc_date(col("ts")), "month")
    ),
)

FEED_ERRORS = Table(
    "feed_errors",
    {**OBSERVATION_FEED.columns, "error_code": "string", "error_message": "string"},
    key=("feed_id",),
    partitioning=_partition_by_id_block("feed_id"),
)

VALIDATED_FEED_IDS = Table(
    "validated_feed_ids",
    {"feed_id": "bigint"},
    key=("feed_id",),
    partitioning=_partition_by_id_block("feed_id"),
)

# `batch_id` is the last micro-batch applied to a row, so a replayed batch is not double-counted.
FEED_ERROR_COUNTS = Table(
    "feed_error_counts",
    {
        "obs_date": "date",
        "data_type": "string",
        "total_records": "bigint",
        "invalid_json": "bigint",
        "missing_values": "bigint",
        "out_of_range": "bigint",
        "error_rate": "double",
        "batch_id": "bigint",
    },
    key=("obs_date", "data_type"),
    partitioning=_partition_by_month("obs_date"),
)

# The tables that hold the service's state. All others are inputs or can be recomputed.
CORE_TABLES = (
    OBSERVATIONS,
    USERS,
    METRIC_CATALOG,
    ANALYTICS_JOBS,
    FETCH_TRIGGERS,
    DETAILED_METRICS,
    USER_ANALYTICS,
)

ALL_TABLES = (
    *CORE_TABLES,
    PAYLOADS,
    OBSERVATION_FEED,
    SIGNUPS,
    VALIDATION_RULES,
    HEART_RATE_READINGS,
    STEP_INTERVALS,
    HEART_RATE_VERSIONS,
    ROLLUP_REFRESHES,
    WAITING_DAYS,
    LOADED_PAYLOADS,
    DAILY_FIGURES,
    CURRENT_STATISTICS,
    HEART_RATE_HOURLY,
    HEART_RATE_TOTALS,
    DAILY_STEPS,
    VALIDATED_DAILY_METRICS,
    REJECTED_PAYLOADS,
    TORN_LINES,
    REJECTED_FEED,
    QUARANTINE,
    FEED_ERRORS,
    VALIDATED_FEED_IDS,
    FEED_ERROR_COUNTS,
)
