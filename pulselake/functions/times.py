"""UTC date arithmetic and timestamp parsing, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rint,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from pulselake.functions import json_values
from pulselake.functions.columns import bind

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Thresholds for inferring whether a numeric timestamp is in epoch milliseconds or epoch seconds.
_EPOCH_MILLIS_ABOVE = 1e12
_EPOCH_SECONDS_ABOVE = 1e9

# Epoch seconds at the start of year 1 (inclusive bound) and year 10000 (exclusive bound).
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800

_DATE = r"\d{4}-\d\d-\d\d"
_REPORT_TIME = rf"\A{_DATE}(?:T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|\+\d\d:\d\d))?\z"
_ISO_TIME = rf"{_DATE}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?"


def date_of(ts: datetime) -> date:
    """Return the UTC date of a timezone-aware datetime."""
    if ts.tzinfo is None:
        raise ValueError(f"{ts} has no time zone")
    return ts.astimezone(UTC).date()


def as_timestamp_column(ts: datetime | Column) -> Column:
    """Convert a timezone-aware datetime to a literal column; pass columns through unchanged."""
    if isinstance(ts, datetime) and ts.tzinfo is None:
        raise ValueError(f"{ts} has no time zone")
    return lit(ts)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time.min, UTC)


def end_of_day(day: date) -> datetime:
    """Return the last microsecond of a UTC date."""
    return datetime.combine(day, time.max, UTC)


def bucket_number(ts: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``ts``."""
    return floor(unix_seconds(ts) / bucket_seconds)


def bucket_start(ts: Column, bucket_seconds: int) -> Column:
    """Return the start of the epoch-aligned time bucket containing ``ts``."""
    return timestamp_seconds(bucket_number(ts, bucket_seconds) * bucket_seconds)


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bucket_number(ts, SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def days_before(ts: Column, days: int) -> Column:
    """Subtract ``days`` fixed 24-hour periods from a timestamp."""
    return timestamp_micros(
        unix_micros(ts) - days * SECONDS_PER_DAY * MICROS_PER_SECOND
    )


def with_microsecond(ts: Column, microsecond: Column) -> Column:
    """Replace the microsecond component of a timestamp."""
    fraction = microsecond % MICROS_PER_SECOND
    return timestamp_micros(unix_seconds(ts) * MICROS_PER_SECOND + fraction)


def report_time(text: Column) -> Column:
    """Parse a payload's report time: a date (midnight UTC) or a timestamp with ``Z`` or ``+hh:mm``.

    Return null for anything else, including padded text, a missing zone or a negative offset.
    """
    normalized = when(length(text) == 10, concat(text, lit("T00:00:00Z"))).otherwise(
        text
    )
    is_valid = text.rlike(_REPORT_TIME) & ~text.startswith("0000")
    return when(is_valid, normalized.try_cast("timestamp_ltz"))


def series_time(value: Column) -> Column:
    """Parse the JSON text of a series entry's first item as a timestamp; return null if invalid.

    Devices send epoch milliseconds, epoch seconds or ISO 8601 strings, which default to UTC.
    """
    text = regexp_extract(value, rf'\A"({_ISO_TIME})"\z', 1)
    epoch_ts = bind(value.cast("double"), _parse_epoch_time)
    return when(json_values.is_number(value), epoch_ts).otherwise(_parse_iso_time(text))


def _parse_epoch_time(epoch_value: Column) -> Column:
    def to_timestamp(micros_per_unit: int) -> Column:
        fraction = rint(epoch_value % 1 * micros_per_unit).cast("bigint")
        micros = epoch_value.cast("bigint") * micros_per_unit + fraction
        upper_bound = _END_SECOND * MICROS_PER_SECOND / micros_per_unit
        return when(epoch_value < upper_bound, timestamp_micros(micros))

    return when(epoch_value > _EPOCH_MILLIS_ABOVE, to_timestamp(1000)).when(
        epoch_value > _EPOCH_SECONDS_ABOVE, to_timestamp(MICROS_PER_SECOND)
    )


def _parse_iso_time(text: Column) -> Column:
    with_time = regexp_replace(text, r"\A.{10}\z", "$0T00:00")
    with_seconds = regexp_replace(with_time, r"\A.{16}(?!:)", "$0:00")
    with_zone = regexp_replace(with_seconds, r"\A.{19}[.\d]*\z", "$0Z")
    return bind(
        with_zone.try_cast("timestamp_ltz"),
        lambda ts: when(unix_seconds(ts).between(_FIRST_SECOND, _END_SECOND - 1), ts),
    )
