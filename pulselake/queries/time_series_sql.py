"""DuckDB SQL equivalents of the queries in :mod:`pulselake.queries.time_series`."""

from pulselake.queries.common_sql import (
    AS_OF,
    KEY,
    MONTH_AGO,
    decoded,
    number,
    try_parse_json,
    pearson,
    utc_date,
)
from pulselake.queries.loading_sql import ACCEPTED_FEED, UPSERT_OBSERVATIONS

_IS_REFRESHED = """(hour_start >= TIMESTAMPTZ '2025-05-10 12:00:00+00'
    AND hour_start < TIMESTAMPTZ '2025-06-10 11:00:00+00')"""

_LATEST_FEED = f"""(
    SELECT * FROM observation_feed WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {KEY} ORDER BY created_at DESC NULLS LAST, feed_id DESC))"""


def _readings_sql(
    metric_name: str, *json_keys: str, source: str = "observations"
) -> str:
    candidates = ", ".join(
        f"nullif({try_parse_json()} -> '{key}', 'null')" for key in json_keys
    )
    return f"""(
        SELECT user_id, ts, {utc_date()} AS obs_date, {number("found", text=True)} AS reading
        FROM (SELECT *, coalesce({candidates}) AS found FROM {source})
        WHERE data_type = '{metric_name.partition(".")[0]}' AND metric_name = '{metric_name}')"""


def _hourly_rollup_sql(source: str) -> str:
    return f"""
    SELECT user_id, make_timestamptz(epoch_us(ts) // 3600000000 * 3600000000) AS hour_start,
        avg(reading) AS avg_heart_rate, min(reading) AS min_heart_rate,
        max(reading) AS max_heart_rate, count(*) AS reading_count
    FROM {_readings_sql("heart_rate.heartRate", "heartRate", "value", source=source)} GROUP BY ALL
    """


HEART_RATE_HOURLY = _hourly_rollup_sql("observations")

HOURLY_HEART_RATE = f"""
SELECT user_id, hour_start, avg_heart_rate FROM ({HEART_RATE_HOURLY})
WHERE {utc_date("hour_start")} = '2025-05-18'
"""

REFRESH_HEART_RATE_HOURLY = f"""
SELECT * FROM ({HEART_RATE_HOURLY}) WHERE NOT {_IS_REFRESHED}
UNION ALL
SELECT * FROM ({_hourly_rollup_sql(f"({UPSERT_OBSERVATIONS})")}) WHERE {_IS_REFRESHED}
"""

STREAM_HEART_RATE_HOURLY = (
    f"SELECT * FROM ({_hourly_rollup_sql(_LATEST_FEED)}) WHERE {_IS_REFRESHED}"
)

STREAM_DAILY_STEPS = f"""
SELECT user_id, {utc_date()} AS obs_date,
    sum({number("doc -> 'steps'", text=True, boolean=True)}) AS steps,
    count(*) AS interval_count, count(*) < 80 AS is_partial
FROM (SELECT *, {decoded()} AS doc FROM {_LATEST_FEED})
WHERE data_type = 'steps' AND starts_with(metric_name, 'steps.item_') GROUP BY ALL
"""

RECENT_STEP_COUNTS = rf"""
SELECT user_id, ts, {utc_date()} AS obs_date,
    if(regexp_full_match(written, ' *[+-]?\d+ *'), try_cast(written AS BIGINT), NULL) AS steps
FROM (SELECT *, {try_parse_json()} ->> 'steps' AS written FROM observations)
WHERE data_type = 'steps' AND metric_name = 'steps.count'
  AND ts >= TIMESTAMPTZ '2025-06-03 12:00:00+00' AND ts < {AS_OF}
"""

DAILY_MAX_STRESS = f"""
SELECT user_id, obs_date, max(reading) AS max_stress
FROM {_readings_sql("stress.stress", "stressLevel", "value")} WHERE ts >= {MONTH_AGO} GROUP BY ALL
"""

_RESTING_RATES = _readings_sql("heart_rate.restingHeartRate", "restingHeartRate")

DAILY_AVG_RESTING_HR = f"""
SELECT user_id, obs_date, avg(reading) AS avg_rhr
FROM {_RESTING_RATES} WHERE ts >= TIMESTAMPTZ '2025-03-12 12:00:00+00' GROUP BY ALL
"""

SLEEP_RHR_CORRELATION = f"""
SELECT user_id, count(sleep.reading + heart.reading) AS pair_count,
    {pearson("sleep.reading / 3600", "heart.reading", 2)} AS correlation
FROM {_readings_sql("sleep.sleepTimeSeconds", "sleepTimeSeconds")} sleep
JOIN {_RESTING_RATES} heart USING (user_id, obs_date)
WHERE sleep.ts >= {MONTH_AGO} AND heart.ts >= {MONTH_AGO} GROUP BY user_id
"""

HEART_RATES_BY_USER = f"""
SELECT user_id, list(reading) FROM {_readings_sql("heart_rate.heartRate", "heartRate", "value")}
WHERE reading IS NOT NULL GROUP BY user_id
"""

_SEEN_BY_LAST_REFRESH = f"""(
    WITH versions AS (
        SELECT *, make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS hour
        FROM ({ACCEPTED_FEED} UNION ALL BY NAME FROM observations)
        WHERE metric_name = 'heart_rate.heartRate'
    ), refreshes AS (
        SELECT hour, hour + to_hours(later) AS refresh
        FROM (SELECT DISTINCT hour FROM versions), range(24 * 33) steps(later)
    ), last_refreshes AS (
        SELECT hour, max(refresh) AS refresh FROM refreshes
        WHERE hour >= refresh - to_months(1) AND hour < refresh - to_hours(1)
          AND epoch_us(refresh) <= epoch_us({AS_OF})
        GROUP BY hour
    )
    SELECT * FROM versions JOIN last_refreshes USING (hour)
    WHERE created_at IS NULL OR epoch_us(created_at) <= epoch_us(refresh)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {KEY} ORDER BY created_at DESC NULLS LAST, feed_id DESC NULLS LAST))"""

SLIDING_ROLLUP = _hourly_rollup_sql(_SEEN_BY_LAST_REFRESH)

APPEND_ONLY_ROLLUP = f"""
WITH arrivals AS (
    SELECT DISTINCT *, coalesce({utc_date("created_at")}, '-infinity') AS batch,
        make_timestamptz(epoch_us(ts) // 3600000000 * 3600000000) AS hour_start
    FROM observation_feed
    WHERE data_type = 'heart_rate' AND metric_name = 'heart_rate.heartRate'
      AND user_id IS NOT NULL AND ts IS NOT NULL
), judged AS MATERIALIZED (
    SELECT *, (hour_start + to_hours(31 * 24) <= (
        SELECT max(hour_start) FROM arrivals earlier WHERE earlier.batch < arrivals.batch
    )) IS TRUE AS is_late
    FROM arrivals
), kept AS (
    FROM judged WHERE NOT is_late
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id, ts ORDER BY batch, feed_id)
)
SELECT user_id, hour_start, avg_heart_rate, min_heart_rate, max_heart_rate,
    coalesce(reading_count, 0) AS reading_count, late_rows,
    hour_start + to_hours(31 * 24) <= max(hour_start) OVER () AS is_closed
FROM (SELECT user_id, hour_start, count(*) FILTER (is_late) AS late_rows FROM judged GROUP BY ALL)
LEFT JOIN ({_hourly_rollup_sql("kept")}) USING (user_id, hour_start)
"""
