"""DuckDB reference queries for :mod:`pulselake.queries.analytics`."""

from pulselake.queries.common_sql import (
    AS_OF,
    KEY,
    RANGES,
    TODAY,
    utc_midnight,
    utc_date,
)
from pulselake.queries.daily_sql import METRICS, daily_metrics_sql
from pulselake.queries.insights_sql import KPI_SUMMARY
from pulselake.queries.loading_sql import (
    ACCEPTED_FEED,
    BACKFILLED_OBSERVATIONS,
    DUE_PAYLOADS,
    INGEST_PAYLOADS,
    UPSERT_OBSERVATIONS,
)
from pulselake.queries.payloads_sql import SCREEN_PAYLOADS, SHRED_PAYLOADS
from pulselake.queries.statistics_sql import (
    PERIOD_SUMMARY,
    important_correlations_sql,
    correlation_matrix_sql,
    trends_sql,
)


def _join_ranges(source: str, as_of: str = AS_OF) -> str:
    return f"""(SELECT * FROM {source} JOIN {RANGES}
        ON ts BETWEEN {as_of} - to_hours(24 * range_days) AND {as_of})"""


def _ranged_values_sql(source: str, as_of: str = AS_OF) -> str:
    daily = daily_metrics_sql(
        _join_ranges(source, as_of), by="user_id, time_range, range_days"
    )
    return f"(SELECT * FROM ({daily}) UNPIVOT (metric_value FOR metric_name IN ({METRICS})))"


def _statistics_sql(source: str) -> str:
    return f"""
    SELECT * EXCLUDE (slope_per_day) REPLACE (
        if(starts_with(metric_name, 'hrv_'), NULL, avg_value) AS avg_value,
        if(starts_with(metric_name, 'hrv_'), NULL, min_value) AS min_value,
        if(starts_with(metric_name, 'hrv_'), NULL, max_value) AS max_value)
    FROM ({trends_sql(source)})
    """


PERIOD_ANALYTICS = _statistics_sql(_ranged_values_sql("observations"))

ANALYTICS_DOCUMENT_LEAVES = f"""
WITH ranged AS {_ranged_values_sql("observations")},
figures AS ({_statistics_sql("ranged")}),
matrix AS ({correlation_matrix_sql("ranged")}),
important AS (
    SELECT *, 'important_correlations[' || row_number() OVER (
        PARTITION BY user_id, time_range ORDER BY metric1, metric2) - 1 || '].' AS item
    FROM ({important_correlations_sql("matrix")})
), leaves(user_id, time_range, leaf_path, leaf_number, leaf_text) AS (
    SELECT user_id, time_range, leaf.* FROM figures, LATERAL (VALUES
        ('avg_' || metric_name, avg_value, NULL), ('min_' || metric_name, min_value, NULL),
        ('max_' || metric_name, max_value, NULL), (metric_name || '_pct_change', pct_change, NULL),
        (metric_name || '_trend.slope', slope, NULL),
        (metric_name || '_trend.r_squared', r_squared, NULL),
        (metric_name || '_trend.p_value', p_value, NULL),
        (metric_name || '_trend.significant', NULL, significant::VARCHAR)) leaf
    UNION ALL
    SELECT user_id, time_range, 'deep_sleep_ratio',
        max(avg_value) FILTER (metric_name = 'deep_sleep')
            / max(avg_value) FILTER (metric_name = 'sleep_duration' AND avg_value > 0), NULL
    FROM figures GROUP BY user_id, time_range
    UNION ALL
    SELECT user_id, time_range, leaf.* FROM important, LATERAL (VALUES
        (item || 'metric1', NULL, metric1), (item || 'metric2', NULL, metric2),
        (item || 'correlation', correlation, NULL), (item || 'strength', NULL, strength)) leaf
)
SELECT * FROM leaves WHERE leaf_number IS NOT NULL OR leaf_text IS NOT NULL
UNION ALL
SELECT user_id, time_range, 'correlations.' || metric1 || '.' || metric2, correlation, NULL
FROM matrix
"""

RECOMPUTED_DAILY_VALUES = f"""
SELECT user_id, metric_date, metric_name, arg_max(metric_value, range_days) AS metric_value,
    {AS_OF} AS created_at
FROM {_ranged_values_sql("observations")} GROUP BY ALL
"""

UPSERT_DETAILED_METRICS = f"""
SELECT user_id, metric_date, metric_name, metric_value, created_at
FROM (
    SELECT *, {AS_OF} AS created_at FROM {_ranged_values_sql("observations")}
    UNION ALL BY NAME
    SELECT *, 0 AS range_days FROM detailed_metrics
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, metric_date, metric_name ORDER BY range_days DESC)
"""

_OBSERVED_PERIODS = f"""
SELECT DISTINCT user_id, 'biometric' AS analytics_type, time_range,
    {TODAY} - range_days AS start_date, {TODAY} AS end_date, {AS_OF} AS created_at
FROM {_join_ranges("observations")}
"""

DOCUMENT_OUTCOMES = f"""
SELECT user_id, analytics_type, time_range, start_date, end_date,
    coalesce(fresh.created_at, earlier.created_at) AS created_at,
    CASE WHEN fresh.created_at IS NULL THEN 'kept'
         WHEN metrics_json IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome,
    if(outcome = 'kept', metrics_json, NULL) AS kept_json
FROM user_analytics earlier
FULL JOIN ({_OBSERVED_PERIODS}) fresh
    USING (user_id, analytics_type, time_range, start_date, end_date)
"""

PROCESS_ANALYTICS_JOBS = f"""
SELECT job_id, user_id,
    if(job.status = 'pending', if(saved > 0, 'completed', 'failed'), job.status) AS status,
    if(job.status = 'pending', {AS_OF}, job.updated_at) AS updated_at,
    if(job.status = 'pending', coalesce(saved, 0), NULL)::INT AS documents_saved
FROM analytics_jobs job
LEFT JOIN (SELECT user_id, count(*) AS saved FROM ({_OBSERVED_PERIODS}) GROUP BY user_id)
    USING (user_id)
"""

STREAM_REFRESH_ANALYTICS = f"""
SELECT * FROM ({_statistics_sql(_ranged_values_sql(f"({UPSERT_OBSERVATIONS})"))})
WHERE user_id IN (SELECT user_id FROM ({ACCEPTED_FEED}))
"""

MANUAL_REFRESH = f"""
SELECT user_id, requests, avg(steps) AS avg_steps, avg(resting_hr) AS avg_resting_hr,
    avg(sleep_duration) AS avg_sleep_duration, avg(avg_stress) AS avg_avg_stress
FROM (
    SELECT user_id, count(*) AS requests FROM fetch_triggers JOIN users USING (user_id)
    WHERE status = 'pending' GROUP BY user_id
)
LEFT JOIN (
    WITH this_week AS (
        SELECT * FROM {_join_ranges(f"({BACKFILLED_OBSERVATIONS})")} WHERE time_range = 'week')
    {daily_metrics_sql("this_week")}
) USING (user_id)
GROUP BY user_id, requests
"""

_SECOND_RUN = f"({AS_OF} + to_minutes(5))"

DAILY_VALUES_AFTER_TWO_RUNS = f"""
SELECT user_id, metric_date, metric_name, metric_value, created_at
FROM (
    SELECT *, 2 AS run, {_SECOND_RUN} AS created_at
    FROM {_ranged_values_sql(f"({INGEST_PAYLOADS})", _SECOND_RUN)}
    WHERE user_id IN (SELECT user_id FROM ({DUE_PAYLOADS}))
    UNION ALL BY NAME
    SELECT *, 1 AS run, {AS_OF} AS created_at FROM {_ranged_values_sql("observations")}
    WHERE user_id IN (SELECT user_id FROM analytics_jobs WHERE status = 'pending')
    UNION ALL BY NAME
    SELECT *, 0 AS run FROM detailed_metrics
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, metric_date, metric_name ORDER BY run DESC, range_days DESC)
"""

EXPLAIN_MISSING_FIGURES = f"""
WITH feeds(metric_name, data_type) AS (VALUES
    ('steps', 'steps'), ('resting_hr', 'heart_rate'), ('resting_hr', 'resting_hr'),
    ('sleep_duration', 'sleep'), ('avg_stress', 'stress'), ('avg_hrv', 'hrv')
), counted AS (
    SELECT user_id, time_range, feeds.metric_name, count(*) AS readings
    FROM {_join_ranges("observations")} JOIN feeds USING (data_type) GROUP BY ALL
)
SELECT user_id, time_range, metric_name, coalesce(readings, 0) AS raw_rows,
    coalesce(derived.day_count, 0) AS derived_days, coalesce(saved.day_count, 0) AS stored_days,
    kpi_value AS shown_value,
    CASE WHEN shown_value IS NOT NULL THEN 'shown' WHEN raw_rows = 0 THEN 'no_readings'
         WHEN derived_days = 0 THEN 'unreadable' WHEN stored_days = 0 THEN 'not_saved'
         ELSE 'not_in_document' END AS diagnosis,
    (SELECT status FROM analytics_jobs j WHERE j.user_id = users.user_id
     ORDER BY j.created_at DESC NULLS LAST, job_id DESC LIMIT 1) AS last_job_status
FROM users CROSS JOIN {RANGES} CROSS JOIN (SELECT DISTINCT metric_name FROM feeds)
LEFT JOIN counted USING (user_id, time_range, metric_name)
LEFT JOIN ({PERIOD_ANALYTICS}) derived USING (user_id, time_range, metric_name)
LEFT JOIN ({PERIOD_SUMMARY}) saved USING (user_id, time_range, metric_name)
LEFT JOIN (SELECT *, kpi[5:] AS metric_name FROM ({KPI_SUMMARY}) WHERE starts_with(kpi, 'avg_'))
    USING (user_id, time_range, metric_name)
"""

DOCUMENTS_AFTER_HOURLY_CYCLES = f"""
WITH taken AS MATERIALIZED (
    SELECT payload_id, user_id, min(run_at) AS taken_at
    FROM (
        SELECT *, {utc_midnight(utc_date("base_ts"))} + to_hours(later) AS run_at
        FROM ({SCREEN_PAYLOADS}), range(7 * 24) hours(later) WHERE outcome = 'accepted'
    ) JOIN (SELECT DISTINCT payload_id, fetched_at FROM payloads) USING (payload_id)
    WHERE run_at BETWEEN fetched_at AND {AS_OF} GROUP BY ALL
), loaded AS MATERIALIZED (
    FROM ({SHRED_PAYLOADS}) JOIN taken USING (payload_id, user_id)
), saved AS MATERIALIZED (
    SELECT user_id, time_range, range_days, {utc_date("run_at")} AS end_date, max(run_at) AS run_at
    FROM (SELECT DISTINCT user_id, taken_at AS run_at FROM taken) runs, {RANGES}
    WHERE EXISTS (
        SELECT 1 FROM loaded
        WHERE loaded.user_id = runs.user_id AND taken_at <= run_at
          AND epoch_us(run_at) - epoch_us(ts) BETWEEN 0 AND 86400000000 * range_days)
    GROUP BY ALL
), seen AS MATERIALIZED (
    SELECT * FROM saved JOIN loaded USING (user_id)
    WHERE taken_at <= run_at
      AND epoch_us(run_at) - epoch_us(ts) BETWEEN 0 AND 86400000000 * range_days
    QUALIFY 1 = row_number() OVER (PARTITION BY time_range, run_at, {KEY}
        ORDER BY created_at DESC, payload_id DESC, row_no DESC)
)
SELECT user_id, time_range, end_date - range_days AS start_date, end_date, run_at AS created_at,
    avg(steps) AS avg_steps, avg(resting_hr) AS avg_resting_hr,
    avg(sleep_duration) AS avg_sleep_duration, avg(avg_stress) AS avg_avg_stress,
    avg(avg_hrv) AS avg_avg_hrv
FROM saved
LEFT JOIN ({daily_metrics_sql("seen", "user_id, time_range, run_at")})
    USING (user_id, time_range, run_at)
GROUP BY ALL
"""
