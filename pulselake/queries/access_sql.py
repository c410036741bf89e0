"""DuckDB reference queries for :mod:`pulselake.queries.access`."""

from pulselake.queries.common_sql import AS_OF, KEY, MONTH_AGO, utc_date

_EXTRACT = f"SELECT {KEY}, {utc_date()} AS obs_date, value_json FROM observations"

SCAN_RECENT = f"""
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, data_type, metric_name) AS row_no
FROM ({_EXTRACT} WHERE ts >= {MONTH_AGO})
"""

SCAN_USER_WINDOW = f"{_EXTRACT} WHERE ts BETWEEN {MONTH_AGO} AND {AS_OF}"

SCAN_DATE_RANGE = f"{_EXTRACT} WHERE obs_date BETWEEN '2025-05-30' AND '2025-06-04'"

RECENT_INVENTORY = f"""
SELECT user_id, data_type, email, count(*) AS row_count,
    count(DISTINCT metric_name) AS metric_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM observations JOIN users USING (user_id)
WHERE ts >= {MONTH_AGO} AND data_type <> 'x'' OR ''1''=''1' GROUP BY ALL
"""

TABLE_DIAGNOSTICS = """
SELECT 'observations' AS table_name, 0 AS recency_rank, count(*) AS row_count,
    NULL::BIGINT AS job_id, NULL::BIGINT AS user_id, NULL::VARCHAR AS detail,
    NULL::TIMESTAMPTZ AS created_at
FROM observations
UNION ALL SELECT 'analytics_jobs', 0, count(*), NULL, NULL, NULL, NULL FROM analytics_jobs
UNION ALL SELECT 'user_analytics', 0, count(*), NULL, NULL, NULL, NULL FROM user_analytics
UNION ALL
SELECT 'analytics_jobs',
    row_number() OVER (ORDER BY created_at DESC NULLS LAST, job_id DESC)::INT AS place,
    NULL, job_id, user_id, status, created_at
FROM analytics_jobs QUALIFY place <= 10
UNION ALL
SELECT 'user_analytics',
    row_number() OVER (ORDER BY created_at DESC NULLS LAST, user_id, time_range)::INT AS place,
    NULL, NULL, user_id, time_range, created_at
FROM user_analytics QUALIFY place = 1
"""

IMPORTED_OBSERVATIONS = "SELECT * FROM observations"

EXPORTED_DAILY_VALUES = "SELECT * FROM detailed_metrics WHERE isfinite(metric_value)"
