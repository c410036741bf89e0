"""DuckDB reference queries for :mod:`pulselake.queries.insights`."""

from pulselake.queries.common_sql import RANGES, number, try_parse_json
from pulselake.queries.daily_sql import METRICS

LATEST_ANALYTICS = f"""
SELECT user_id, time_range, range_days, analytics_type, start_date, end_date, metrics_json,
    created_at
FROM user_analytics LEFT JOIN {RANGES} USING (time_range)
QUALIFY 1 = row_number() OVER (PARTITION BY user_id, time_range
    ORDER BY created_at DESC NULLS LAST, end_date DESC, start_date DESC, analytics_type DESC)
"""

_DOCUMENTS = (
    f"(SELECT *, {try_parse_json('metrics_json')} AS doc FROM ({LATEST_ANALYTICS}))"
)

KPI_SUMMARY = f"""
SELECT user_id, time_range, kpi, kpi_label, {number("doc -> kpi")} AS kpi_value,
    CASE WHEN kpi_value IS NULL THEN 'No data'
         WHEN unit IS NULL THEN format('{{:,}}', trunc(kpi_value)::BIGINT)
         ELSE printf('%.1f', kpi_value) || unit END AS display_text
FROM {_DOCUMENTS}, (VALUES
    ('avg_steps', 'Steps per day', NULL), ('min_steps', 'Fewest steps in a day', NULL),
    ('max_steps', 'Most steps in a day', NULL), ('total_active_time', 'Time active', ' min'),
    ('avg_resting_hr', 'Resting heart rate', ' bpm'),
    ('avg_avg_hrv', 'Heart-rate variability', ' ms'),
    ('avg_sleep_duration', 'Sleep per night', ' hrs'), ('avg_avg_stress', 'Stress level', '')
) cards(kpi, kpi_label, unit)
"""

_OUTER_NAMES = f"""(
    SELECT user_id, time_range, m.key AS outer_name, m.value AS cells
    FROM {_DOCUMENTS}, json_each(doc -> 'correlations') m
    WHERE json_type(doc -> 'correlations') = 'OBJECT')"""

_CELLS = f"""(
    SELECT user_id, time_range, outer_name, m.key AS inner_name, {number("m.value")} AS cell
    FROM {_OUTER_NAMES}, json_each(cells) m WHERE json_type(cells) = 'OBJECT')"""

CORRELATION_GRID = f"""
SELECT * FROM (SELECT * RENAME (inner_name AS row_metric) FROM {_CELLS})
PIVOT (max(cell) FOR outer_name IN ({METRICS}))
"""

TOP_CORRELATIONS = f"""
SELECT user_id, time_range,
    row_number() OVER (PARTITION BY user_id, time_range
        ORDER BY abs(cell) DESC NULLS LAST, inner_name, outer_name)::INT AS pair_rank,
    inner_name AS metric1, outer_name AS metric2, cell AS correlation
FROM (
    SELECT user_id, time_range, a.outer_name AS inner_name, b.outer_name
    FROM {_OUTER_NAMES} a JOIN {_OUTER_NAMES} b USING (user_id, time_range)
    WHERE a.outer_name < b.outer_name
) LEFT JOIN {_CELLS} USING (user_id, time_range, outer_name, inner_name)
QUALIFY pair_rank <= 5
"""

PCT_CHANGE_TABLE = f"""
SELECT user_id, time_range, m.key AS member_name, replace(m.key, '_pct_change', '') AS metric_name,
    {number("m.value")} AS pct_change
FROM {_DOCUMENTS}, json_each(doc) m WHERE ends_with(m.key, '_pct_change')
"""

TREND_TABLE = f"""
SELECT user_id, time_range, member_name, replace(member_name, '_trend', '') AS metric_name,
    if(slope > 0, 'Increasing', 'Decreasing') AS direction,
    if(p_value < 0.05, 'Significant', 'Not Significant') AS significance, p_value, r_squared
FROM (
    SELECT user_id, time_range, m.key AS member_name, {number("m.value -> 'slope'")} AS slope,
        {number("m.value -> 'p_value'")} AS p_value,
        if('r_squared' IN json_keys(m.value), {number("m.value -> 'r_squared'")}, 0) AS r_squared
    FROM {_DOCUMENTS}, json_each(doc) m WHERE ends_with(m.key, '_trend')
) WHERE slope IS NOT NULL AND p_value IS NOT NULL
"""


def _count_subquery(column: str, source: str) -> str:
    return f"""(SELECT count({column}) FROM ({source}) part
        WHERE part.user_id = newest.user_id AND part.time_range = newest.time_range)"""


DASHBOARD_INSIGHTS = f"""
SELECT user_id, time_range, end_date, {_count_subquery("kpi_value", KPI_SUMMARY)} AS kpi_values,
    {_count_subquery("*", CORRELATION_GRID)} AS grid_rows, {_count_subquery("*", TOP_CORRELATIONS)} AS top_rows,
    {_count_subquery("*", PCT_CHANGE_TABLE)} AS change_rows, {_count_subquery("*", TREND_TABLE)} AS trend_rows
FROM ({LATEST_ANALYTICS}) newest
"""
