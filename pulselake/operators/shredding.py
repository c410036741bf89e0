"""Flatten nested payloads into long-format observation rows.

Each *section* below extracts one kind of reading from a payload and returns them as an array. The
arrays are concatenated, indexed and exploded per payload row, so shredding is stateless, needs no
shuffle, and works on both batch and streaming DataFrames.

The input is a DataFrame of payloads with metadata; see :mod:`pulselake.operators.screening`.
"""

import math
from collections.abc import Callable, Sequence
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    from_json,
    is_variant_null,
    json_array_length,
    lit,
    map_entries,
    map_values,
    octet_length,
    posexplode,
    replace,
    spark_partition_id,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from pulselake.functions import json_values
from pulselake.functions.columns import bind, array_or_empty
from pulselake.functions.times import series_time, with_microsecond

# Nested fields extracted from heart-rate-variability and sleep payloads, in this order.
HRV_SUMMARY_FIELDS = (
    "weeklyAvg",
    "lastNightAvg",
    "lastNight5MinHigh",
    "lastNight5MinLow",
    "hrvValue",
)
SLEEP_FIELDS = (
    "sleepTimeSeconds",
    "totalSleepTimeSeconds",
    "deepSleepSeconds",
    "napTimeSeconds",
)

# The legacy loader stored only the length of arrays longer than this. Pass it as `max_items` to
# reproduce that loader's output; by default nothing is truncated.
LEGACY_MAX_ITEMS = 250

# A reading takes about 20 bytes of payload text but about 200 in the sort that follows shredding.
# Spark sizes tasks by shuffle or file size, where a reading takes far fewer than 20.
TEXT_BYTES_PER_TASK = 16 << 20

Section = Callable[[], Column]


def scalars() -> Column:
    """Extract an object's top-level scalars in document order, or a scalar payload's value."""
    scalar_members = F.filter(
        map_entries("members"), lambda member: _is_scalar(member["value"])
    )
    object_readings = transform(
        scalar_members,
        lambda member: _build_member_reading(member["key"], member["value"]),
    )
    scalar_readings = F.array(
        _build_member_reading(lit("value"), try_parse_json("payload"))
    )
    return when(col("shape") == "scalar", scalar_readings).otherwise(object_readings)


def hrv() -> Column:
    """Extract the summary fields and individual readings of a heart-rate-variability payload."""
    summary = _extract_fields(col("members")["hrvSummary"], HRV_SUMMARY_FIELDS)
    readings = transform(
        try_variant_get(
            col("members")["hrvReadings"], "$", "array<struct<hrvValue:variant>>"
        ),
        lambda reading, index: _build_reading(
            concat(lit("hrvReading_"), index), lit("hrvValue"), reading["hrvValue"]
        ),
    )
    non_null_readings = F.filter(readings, lambda reading: reading["value"].isNotNull())
    return when(
        col("data_type") == "hrv", concat(summary, array_or_empty(non_null_readings))
    )


def sleep() -> Column:
    """Extract a sleep payload's durations from each child object, then from the top level."""
    nested = transform(
        map_values("members"), lambda child: _extract_fields(child, SLEEP_FIELDS)
    )
    candidates = F.array(
        *[
            _build_member_reading(lit(field), col("members")[field])
            for field in SLEEP_FIELDS
        ]
    )
    top_level = F.filter(
        candidates, lambda field: _has_value(field) & _is_scalar(field["value"])
    )
    return when(col("data_type") == "sleep", concat(flatten(nested), top_level))


def series() -> Column:
    """Extract ``[time, value, ...]`` entries from ``*Values`` and ``*ValuesArray`` members."""
    series_members = F.filter(
        map_entries("members"), lambda member: member["key"].rlike(r"Values(Array)?\z")
    )
    return flatten(
        transform(
            series_members, lambda member: _entries(member["key"], member["value"])
        )
    )


def list_items(max_items: int | None = None) -> Column:
    """Extract an array payload's length and, unless it exceeds ``max_items``, each raw item."""
    length = array_size("items")
    count = F.array(_build_member_reading(lit("count"), length.cast("variant")))
    items = transform(
        "items",
        lambda item, index: _build_reading(concat(lit("item_"), index), None, item),
    )
    limit = length if max_items is None else max_items
    return when(length <= limit, concat(count, items)).when(length > limit, count)


def items_left_out(max_items: int | None) -> Column:
    """Count the items dropped from a payload because it exceeds ``max_items``."""
    if max_items is None:
        return lit(0)
    length = when(col("shape") == "array", json_array_length("payload"))
    return when(length > max_items, length).otherwise(0)


def build_sections(max_items: int | None = None) -> tuple[Section, ...]:
    """Return all sections in the order in which their readings are numbered."""
    return scalars, hrv, sleep, series, partial(list_items, max_items)


def repartition_by_text_size(payloads: DataFrame) -> DataFrame:
    """Repartition payloads to at most roughly :data:`TEXT_BYTES_PER_TASK` of text per task.

    Measuring the partitions triggers an action, so pass materialized data. The payloads are
    shuffled only if a partition exceeds the limit.
    """
    size = F.sum(octet_length("payload")).alias("size")
    partition_sizes = payloads.groupBy(spark_partition_id()).agg(size)
    total_bytes, max_partition_bytes = partition_sizes.agg(
        F.sum("size"), F.max("size")
    ).first()
    if (max_partition_bytes or 0) <= TEXT_BYTES_PER_TASK:
        return payloads
    parallelism = payloads.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        total_bytes / (parallelism * TEXT_BYTES_PER_TASK)
    )
    return payloads.repartition(num_partitions, xxhash64("payload_id"))


def shred(
    payloads: DataFrame,
    sections: Sequence[Section] = build_sections(),
    after: Sequence[Section] = (),
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one observation row per reading extracted by ``sections``, numbered by ``row_no``.

    Readings without a timestamp get the payload's base second plus consecutive microsecond
    offsets, which avoids key collisions within a payload. Readings from the sections in ``after``
    are not returned, but reserve the first row numbers and microsecond offsets. Payload columns
    listed in ``passthrough_columns`` are copied to the output.
    """
    is_object = col("shape") == "object"
    is_array = col("shape") == "array"
    parsed = payloads.withColumns(
        {
            # Unlike a variant object, this map keeps the members in document order.
            "members": when(is_object, from_json("payload", "map<string,variant>")),
            "items": when(is_array, from_json("payload", "array<variant>")),
            "may_overflow": json_values.may_overflow(col("payload")),
        }
    )
    numbered = parsed.withColumns(
        {
            "readings": transform(
                _concat_sections([*after, *sections]),
                lambda reading, index: reading.withField("row_no", index),
            ),
            "first_row_no": F.size(_concat_sections(after)) if after else lit(0),
        }
    )
    # Put readings without a timestamp first, so their array position is their microsecond offset.
    null_ts_first = concat(
        F.filter("readings", lambda reading: reading["own_ts"].isNull()),
        F.filter("readings", lambda reading: reading["own_ts"].isNotNull()),
    )
    exploded = numbered.select(
        "*", posexplode(null_ts_first).alias("position", "reading")
    )

    reading = col("reading")
    ts = coalesce(reading["own_ts"], with_microsecond(col("base_ts"), col("position")))
    value_json = when(reading["member"].isNull(), to_json(reading["value"])).otherwise(
        json_values.single_member_object(reading["member"], reading["value"])
    )
    return exploded.filter(reading["row_no"] >= col("first_row_no")).select(
        "payload_id",
        "reading.row_no",
        "user_id",
        ts.alias("ts"),
        "data_type",
        concat("data_type", lit("."), reading["name"]).alias("metric_name"),
        json_values.restore_overflowed_numbers(value_json, col("may_overflow")).alias(
            "value_json"
        ),
        col("fetched_at").alias("created_at"),
        "reading.series_key",
        "reading.entry_index",
        "reading.own_ts",
        *passthrough_columns,
    )


def shred_bare(payloads: DataFrame) -> DataFrame:
    """Shred daily objects in the bare dialect: one row per top-level member, all at midnight."""
    daily_objects = payloads.filter(
        (col("shape") == "object") & (F.length("report_date") == 10)
    )
    members = explode(from_json("payload", "map<string,variant>"))
    flagged = daily_objects.withColumn(
        "may_overflow", json_values.may_overflow(col("payload"))
    )
    return flagged.select("*", members.alias("metric_name", "value")).select(
        "payload_id",
        lit(0).alias("row_no"),
        "user_id",
        col("base_ts").alias("ts"),
        "data_type",
        "metric_name",
        json_values.restore_overflowed_numbers(
            to_json("value"), col("may_overflow")
        ).alias("value_json"),
        col("fetched_at").alias("created_at"),
    )


def _build_reading(
    name: Column,
    member: Column | None,
    value: Column,
    own_ts: Column | None = None,
    series_key: Column | None = None,
    entry_index: Column | None = None,
) -> Column:
    """Build a reading struct, stored as ``{member: value}`` or unwrapped if ``member`` is None."""
    return struct(
        name.alias("name"),
        lit(member).cast("string").alias("member"),
        value.alias("value"),
        lit(own_ts).cast("timestamp_ltz").alias("own_ts"),
        lit(series_key).cast("string").alias("series_key"),
        lit(entry_index).cast("int").alias("entry_index"),
    )


def _build_member_reading(member: Column, value: Column) -> Column:
    return _build_reading(member, member, value)


def _concat_sections(sections: Sequence[Section]) -> Column:
    return concat(*map(_extract_section_readings, sections))


# Cached because these expressions take thousands of JVM calls to build and streams need them often.
@lru_cache
def _extract_section_readings(section: Section) -> Column:
    return array_or_empty(section())


def _is_scalar(value: Column) -> Column:
    # Check for a first element to avoid serializing a long series to JSON.
    has_items = try_variant_get(value, "$[0]", "variant").isNotNull()
    return ~has_items & ~json_values.is_container(to_json(value))


def _has_value(reading: Column) -> Column:
    return reading["value"].isNotNull() & ~is_variant_null(reading["value"])


def _extract_fields(parent: Column, fields: Sequence[str]) -> Column:
    readings = [
        _build_member_reading(
            lit(field), try_variant_get(parent, f"$.{field}", "variant")
        )
        for field in fields
    ]
    return F.filter(F.array(*readings), _has_value)


def _entries(series_key: Column, array: Column) -> Column:
    name = replace(replace(series_key, lit("ValuesArray")), lit("Values"))

    def parse_entry(entry: Column, index: Column) -> Column:
        length = array_size(entry)
        value_array = to_variant_object(F.slice(entry, 2, length))
        value = when(length == 2, entry[1]).otherwise(value_array)
        own_ts = bind(to_json(entry[0]), series_time)
        return when(
            length >= 2,
            _build_reading(name, lit("value"), value, own_ts, series_key, index),
        )

    entries = try_variant_get(array, "$", "array<array<variant>>")
    return array_or_empty(array_compact(transform(entries, parse_entry)))
