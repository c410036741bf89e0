"""DuckDB reference queries for :mod:`pulselake.queries.daily`."""

from pulselake.queries.common_sql import KEY, decoded, number, try_parse_json, utc_date
from pulselake.queries.loading_sql import (
    ACCEPTED_FEED,
    TRUNCATED_LISTS,
    MIGRATE_BARE_ROWS,
    RESTORED_OBSERVATIONS,
    UPSERT_OBSERVATIONS,
)
from pulselake.queries.quality_sql import validation_results_sql

METRICS = """steps, resting_hr, avg_hr, sleep_duration, deep_sleep, avg_stress, avg_hrv,
    avg_body_battery, avg_spo2, hrv_weekly_avg, hrv_last_night_avg, hrv_5min_high, hrv_5min_low,
    hrv_readings_avg"""

_MEMBERS_BY_PRIORITY = """CASE data_type
    WHEN 'heart_rate' THEN ['restingHeartRate', 'value', 'avgHeartRate', 'heartRateValues']
    WHEN 'resting_hr' THEN ['value', 'restingHeartRate']
    WHEN 'sleep' THEN ['sleepTimeSeconds', 'totalSleepTimeSeconds', 'deepSleepSeconds']
    WHEN 'stress' THEN ['avgStressLevel', 'overallStressLevel', 'value']
    WHEN 'hrv' THEN ['weeklyAvg', 'lastNightAvg', 'lastNight5MinHigh', 'lastNight5MinLow',
        'hrvValue', 'avgHRV', 'value']
    WHEN 'body_battery' THEN ['bodyBatteryValue', 'value']
    WHEN 'spo2' THEN ['avgSpo2', 'value'] END"""


def _is_truthy(value: str) -> str:
    return f"({value})::VARCHAR NOT IN ('null', 'false', '0', '0.0', '-0.0', '\"\"', '[]', '{{}}')"


def _with_samples(source: str) -> str:
    """Return SQL adding each row's top-priority JSON field (``member``) and its ``samples``."""
    return f"""
    SELECT *, if(len(numbers) = list_count(numbers), numbers, []) AS samples
    FROM (
        SELECT *, list_transform(
            list_filter(items, lambda item: {_is_truthy("item")}),
            lambda item: {number("item", text=True, boolean=True)}) AS numbers
        FROM (
            SELECT *, if(member = 'heartRateValues' AND json_type(doc -> member) = 'ARRAY',
                json_extract(doc -> member, '$[*]'), [json_extract(doc, member)]) AS items
            FROM (
                SELECT *, list_filter({_MEMBERS_BY_PRIORITY}, lambda name:
                    {_is_truthy("json_extract(doc, name)")} AND (name <> 'value'
                        OR data_type = 'resting_hr' OR starts_with(metric_name, data_type))
                )[1] AS member
                FROM (SELECT *, {decoded()} AS doc FROM ({source}))
            )
        )
    )
    """


def _collapse_daily_sql(source: str, by: str) -> str:
    return f"""
    SELECT {by}, {utc_date()} AS metric_date, data_type, metric_name,
        first(value_json ORDER BY ts) AS value_json, min(ts) AS first_ts, max(ts) AS last_ts,
        count(*) AS row_count
    FROM {source} GROUP BY ALL
    """


def _sample_mean(condition: str) -> str:
    return f"list_avg(flatten(list(samples) FILTER ({condition})))"


def _first_sample(condition: str) -> str:
    return f"""first(samples[1] ORDER BY last_ts, metric_name)
        FILTER ({condition} AND len(samples) > 0)"""


def _to_integer(value: str) -> str:
    return rf"""if(
        json_type({value}) = 'VARCHAR' AND NOT regexp_full_match({value} ->> '$', ' *[+-]?\d+ *'),
        NULL, trunc({number(value, text=True, boolean=True)}))"""


def daily_metrics_sql(source: str, by: str = "user_id") -> str:
    """Return SQL aggregating ``source`` observations into daily metrics per ``by`` and date."""
    return f"""
    SELECT {by}, metric_date, {METRICS} FROM (
        SELECT {by}, metric_date,
            greatest(
                max(0) FILTER (data_type = 'steps'),
                max({_to_integer("(doc -> 'count')")})
                    FILTER (data_type = 'steps' AND metric_name = 'steps.count'),
                sum({_to_integer("(doc -> 'steps')")})
                    FILTER (data_type = 'steps' AND starts_with(metric_name, 'steps.item_')),
                max(trunc({number("doc", boolean=True)})) FILTER (data_type = 'steps'
                    AND metric_name = 'steps' AND json_type({try_parse_json()}) = 'VARCHAR')) AS steps,
            coalesce({_first_sample("data_type = 'resting_hr'")},
                {_first_sample("member = 'restingHeartRate'")}) AS resting_hr,
            {_sample_mean("data_type = 'heart_rate' AND member <> 'restingHeartRate'")} AS avg_hr,
            {_first_sample("data_type = 'sleep' AND member <> 'deepSleepSeconds'")} / 3600
                AS sleep_duration,
            {_first_sample("member = 'deepSleepSeconds'")} / 3600 AS deep_sleep,
            {_sample_mean("data_type = 'stress'")} AS avg_stress,
            {_sample_mean("data_type = 'body_battery'")} AS avg_body_battery,
            {_sample_mean("data_type = 'spo2'")} AS avg_spo2,
            {_first_sample("member = 'weeklyAvg'")} AS hrv_weekly_avg,
            {_first_sample("member = 'lastNightAvg'")} AS hrv_last_night_avg,
            {_first_sample("member = 'lastNight5MinHigh'")} AS hrv_5min_high,
            {_first_sample("member = 'lastNight5MinLow'")} AS hrv_5min_low,
            {_sample_mean("member = 'hrvValue'")} AS hrv_readings_avg,
            coalesce(hrv_last_night_avg, hrv_weekly_avg, hrv_readings_avg,
                {_sample_mean("data_type = 'hrv' AND member IN ('avgHRV', 'value')")}) AS avg_hrv
        FROM ({_with_samples(_collapse_daily_sql(source, by))})
        WHERE data_type IN (
            'steps', 'heart_rate', 'resting_hr', 'sleep', 'stress', 'hrv', 'body_battery', 'spo2')
        GROUP BY {by}, metric_date
    )
    """


def _metrics_for_types_sql(columns: str, data_types: str) -> str:
    source = f"(SELECT * FROM observations WHERE data_type IN ({data_types}))"
    return f"SELECT user_id, metric_date, {columns} FROM ({daily_metrics_sql(source)})"


COLLAPSE_DAILY = _collapse_daily_sql("observations", "user_id")

DAILY_METRICS = daily_metrics_sql("observations")

DAILY_METRICS_LONG = f"""
SELECT * FROM ({DAILY_METRICS}) UNPIVOT (metric_value FOR metric_name IN ({METRICS}))
"""

_MIGRATED = f"""(
    SELECT * FROM observations
    UNION ALL BY NAME
    SELECT {KEY}, arg_min(value_json, bare_name) AS value_json
    FROM ({MIGRATE_BARE_ROWS}) WHERE NOT is_shadowed GROUP BY ALL)"""

DAILY_METRICS_WITH_BARE_ROWS = daily_metrics_sql(_MIGRATED)

DAILY_STEPS = _metrics_for_types_sql("steps::BIGINT AS steps", "'steps'")

STEPS_AROUND_RESTORED_LISTS = f"""
SELECT cut.*, if(data_type = 'steps', earlier.steps, NULL)::BIGINT AS steps_before,
    if(data_type = 'steps', later.steps, NULL)::BIGINT AS steps_after
FROM ({TRUNCATED_LISTS}) cut
LEFT JOIN ({DAILY_STEPS}) earlier USING (user_id, metric_date)
LEFT JOIN ({daily_metrics_sql(f"({RESTORED_OBSERVATIONS})")}) later USING (user_id, metric_date)
"""

DAILY_HEART_RATE = _metrics_for_types_sql(
    "resting_hr, avg_hr", "'heart_rate', 'resting_hr'"
)

DAILY_SLEEP = _metrics_for_types_sql("sleep_duration, deep_sleep", "'sleep'")

DAILY_STRESS = _metrics_for_types_sql("avg_stress", "'stress'")

DAILY_HRV = _metrics_for_types_sql(
    "avg_hrv, hrv_weekly_avg, hrv_last_night_avg, hrv_5min_high, hrv_5min_low, hrv_readings_avg",
    "'hrv'",
)

DAILY_BATTERY_SPO2 = _metrics_for_types_sql(
    "avg_body_battery, avg_spo2", "'body_battery', 'spo2'"
)

DAILY_INTRADAY_MEANS = f"""
SELECT user_id, metric_date, list_avg(heart) AS avg_hr, coalesce(len(heart), 0) AS hr_samples,
    list_avg(stress) AS avg_stress, coalesce(len(stress), 0) AS stress_samples
FROM (
    SELECT user_id, {utc_date()} AS metric_date,
        flatten(list(samples) FILTER (data_type = 'heart_rate' AND member <> 'restingHeartRate'))
            AS heart,
        flatten(list(samples) FILTER (data_type = 'stress')) AS stress
    FROM ({_with_samples("SELECT * FROM observations")})
    WHERE data_type IN ('heart_rate', 'stress') GROUP BY ALL
)
"""

VALIDATED_DAILY_METRICS = f"""
WITH verdicts AS ({validation_results_sql("observations")})
SELECT *, (
    SELECT count(error_code) FROM verdicts
    WHERE verdicts.user_id = daily.user_id AND {utc_date()} = daily.metric_date) AS rejected_rows
FROM ({daily_metrics_sql("(SELECT * FROM verdicts WHERE error_code IS NULL)")}) daily
"""

RESTATED_DAILY_VALUES = f"""
WITH merged AS MATERIALIZED ({UPSERT_OBSERVATIONS})
SELECT *,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'withdrawn'
         WHEN old_value = new_value THEN 'unchanged'
         WHEN abs(new_value - old_value) <= 1e-9 * greatest(1, abs(old_value)) THEN 'unchanged'
         ELSE 'changed' END AS outcome
FROM (FROM ({DAILY_METRICS}) UNPIVOT (old_value FOR metric_name IN ({METRICS})))
FULL JOIN (FROM ({daily_metrics_sql("merged")}) UNPIVOT (new_value FOR metric_name IN ({METRICS})))
    USING (user_id, metric_date, metric_name)
WHERE (user_id, metric_date) IN (SELECT user_id, {utc_date()} FROM ({ACCEPTED_FEED}))
"""
