"""DuckDB reference queries for :mod:`pulselake.queries.charts`."""

from pulselake.queries.common_sql import (
    AS_OF,
    MONTH_AGO,
    decoded,
    utc_midnight,
    number,
    try_parse_json,
    utc_date,
)
from pulselake.queries.loading_sql import INGEST_PAYLOADS

_RECENT_OBSERVATIONS = f"""(
    SELECT *, {utc_date()} AS obs_date, {decoded()} AS doc FROM observations
    WHERE ts >= {MONTH_AGO})"""

_MEMBERS = f"""(
    SELECT user_id, ts, data_type, metric_name, m.key AS member_name, obs_date, doc,
        m.value, m.type, {number("m.value", text=True, boolean=True)} AS figure
    FROM {_RECENT_OBSERVATIONS}, json_each(doc) m WHERE json_type(doc) = 'OBJECT')"""


def _points_sql(data_type: str, series_name: str, point_value: str = "figure") -> str:
    return f"""
    SELECT user_id, ts, metric_name, member_name, obs_date, {series_name} AS series_name,
        ({point_value})::DOUBLE AS point_value
    FROM {_MEMBERS}
    WHERE data_type = '{data_type}' AND series_name IS NOT NULL AND point_value IS NOT NULL
    """


SERIES_STEPS = _points_sql(
    "steps",
    """CASE WHEN metric_name = 'steps.count' AND member_name = 'count' THEN 'steps'
        WHEN starts_with(metric_name, 'steps.item_') AND member_name = 'steps'
        THEN 'step_intervals' END""",
)

SERIES_RESTING_HR = _points_sql(
    "heart_rate",
    """if(metric_name = 'heart_rate.restingHeartRate' AND member_name = 'restingHeartRate',
        member_name, NULL)""",
)

SERIES_SLEEP = _points_sql(
    "sleep",
    """CASE WHEN member_name IN ('sleepTimeSeconds', 'totalSleepTimeSeconds')
        THEN 'sleepTimeSeconds'
        WHEN member_name IN ('avgOvernightHrv', 'bodyBatteryChange', 'hrvStatus')
        THEN member_name END""",
    """CASE WHEN member_name <> 'hrvStatus' THEN figure WHEN type NOT IN ('OBJECT', 'ARRAY')
        THEN coalesce(
            list_position(['POOR', 'LOW', 'UNBALANCED', 'BALANCED', 'HIGH'], value ->> '$'), 3)
        END""",
)

SERIES_STRESS = _points_sql(
    "stress",
    """if(member_name = if('overallStressLevel' IN json_keys(doc), 'overallStressLevel',
        'avgStressLevel'), 'stress_level', NULL)""",
)

SERIES_HRV = _points_sql(
    "hrv",
    """CASE WHEN member_name IN ('weeklyAvg', 'lastNightAvg', 'lastNight5MinHigh',
            'lastNight5MinLow') THEN member_name
        WHEN member_name = 'hrvValue' THEN 'hrvReading'
        WHEN member_name IN ('avgHRV', 'avg_hrv') THEN 'avgHRV' END""",
)

SERIES_GENERIC = f"""
SELECT user_id, ts, data_type, metric_name, m.key AS member_name, obs_date,
    metric_name || '.' || m.key AS series_name,
    {number("m.value", text=True, boolean=True)} AS point_value
FROM {_RECENT_OBSERVATIONS}, json_each(if(json_type(doc) = 'OBJECT', doc, json_object('value', {try_parse_json()}))) m
WHERE data_type NOT IN ('steps', 'heart_rate', 'resting_hr', 'sleep', 'stress', 'hrv')
  AND point_value IS NOT NULL
"""

_INTERVAL_COUNTS = f"""
SELECT user_id, obs_date, count(*) AS interval_count FROM {_RECENT_OBSERVATIONS}
WHERE data_type = 'steps' AND starts_with(metric_name, 'steps.item_') GROUP BY ALL
"""

PARTIAL_DAYS = f"{_INTERVAL_COUNTS} HAVING interval_count < 80"

STEPS_WITH_STATUS = f"""
SELECT *, count(*) FILTER (data_status = 'Partial Data') OVER (PARTITION BY user_id) AS partial_days
FROM (
    SELECT user_id, obs_date, steps, coalesce(counts.interval_count, 0) AS interval_count,
        if(counts.interval_count < 80, 'Partial Data', 'Complete Data') AS data_status
    FROM (
        SELECT user_id, obs_date, greatest(max(point_value) FILTER (series_name = 'steps'),
            sum(point_value) FILTER (series_name = 'step_intervals')) AS steps
        FROM ({SERIES_STEPS}) GROUP BY ALL
    ) LEFT JOIN ({_INTERVAL_COUNTS}) counts USING (user_id, obs_date)
)
"""

DETAIL_SERIES = f"""
SELECT user_id, data_type, ts, obs_date, series_name, point_value FROM (
    SELECT *, 'sleep' AS data_type FROM ({SERIES_SLEEP})
    UNION ALL BY NAME SELECT *, 'stress' AS data_type FROM ({SERIES_STRESS})
    UNION ALL BY NAME SELECT *, 'hrv' AS data_type FROM ({SERIES_HRV})
    UNION ALL BY NAME SELECT *, 'heart_rate' AS data_type FROM ({SERIES_RESTING_HR})
    UNION ALL BY NAME
    SELECT * FROM ({SERIES_GENERIC}) WHERE data_type IN ('body_battery', 'spo2', 'respiration')
    UNION ALL BY NAME
    SELECT *, metric_name AS series_name, {number(try_parse_json(), text=True)} AS point_value
    FROM {_RECENT_OBSERVATIONS}
    WHERE data_type = 'stress' AND json_type({try_parse_json()}) = 'VARCHAR' AND point_value IS NOT NULL
    UNION ALL BY NAME
    SELECT user_id, 'steps' AS data_type, {utc_midnight("obs_date")} AS ts, obs_date,
        'steps' AS series_name, steps AS point_value
    FROM ({STEPS_WITH_STATUS})
)
"""

LIST_METRICS = f"""
SELECT user_id, data_type, series_name, min(ts) AS first_ts, count(*) AS point_count,
    row_number() OVER (PARTITION BY user_id, data_type ORDER BY min(ts), series_name)::INT
        AS series_rank,
    series_rank <= 3 AS is_default
FROM ({DETAIL_SERIES}) GROUP BY user_id, data_type, series_name
"""

DASHBOARD_DETAIL = f"""
SELECT user_id, data_type, series_name, obs_date, series_rank, avg(point_value) AS mean_value,
    count(*) AS point_count
FROM ({DETAIL_SERIES}) JOIN ({LIST_METRICS}) USING (user_id, data_type, series_name)
WHERE is_default GROUP BY ALL
"""

DASHBOARD_OVERVIEW = f"""
SELECT user_id, obs_date, 'steps' AS series_name, steps AS point_value, data_status
FROM ({STEPS_WITH_STATUS})
UNION ALL
SELECT user_id, obs_date, series_name, point_value, NULL FROM ({SERIES_RESTING_HR})
UNION ALL
SELECT user_id, obs_date, 'sleep_hours', point_value / 3600, NULL FROM ({SERIES_SLEEP})
WHERE series_name = 'sleepTimeSeconds'
"""

PIVOT_SERIES = f"""
SELECT user_id, obs_date,
    avg(point_value) FILTER (series_name = 'weeklyAvg') AS weekly_avg,
    avg(point_value) FILTER (series_name = 'lastNightAvg') AS last_night_avg,
    avg(point_value) FILTER (series_name = 'lastNight5MinHigh') AS night_high,
    avg(point_value) FILTER (series_name = 'lastNight5MinLow') AS night_low,
    avg(point_value) FILTER (series_name = 'hrvReading') AS hrv_reading,
    avg(point_value) FILTER (series_name = 'avgHRV') AS legacy_avg
FROM ({SERIES_HRV}) GROUP BY ALL
"""


def _pages_sql(time_range: str, days: int) -> str:
    union_sql = f"""
    SELECT user_id, '{time_range}' AS time_range, 'detail' AS page, data_type, series_name,
        obs_date, mean_value, point_count, series_rank, NULL AS data_status
    FROM ({DASHBOARD_DETAIL})
    UNION ALL
    SELECT user_id, '{time_range}', 'overview',
        CASE series_name WHEN 'steps' THEN 'steps' WHEN 'sleep_hours' THEN 'sleep'
             ELSE 'heart_rate' END,
        series_name, obs_date, avg(point_value), count(*), NULL, any_value(data_status)
    FROM ({DASHBOARD_OVERVIEW}) GROUP BY user_id, series_name, obs_date
    """
    range_sql = union_sql.replace(MONTH_AGO, f"{AS_OF} - to_hours({24 * days})")
    return range_sql.replace("FROM observations", "FROM loaded")


LIVE_PAGES = f"""
WITH loaded AS MATERIALIZED ({INGEST_PAYLOADS})
{_pages_sql("week", 7)} UNION ALL {_pages_sql("month", 30)} UNION ALL {_pages_sql("quarter", 90)}
"""
