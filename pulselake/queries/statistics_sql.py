"""DuckDB SQL equivalents of the queries in :mod:`pulselake.queries.statistics`."""

from pulselake.queries.common_sql import RANGES, TODAY, pearson, snap_to_zero

_VALUES = (
    "(SELECT * EXCLUDE (created_at) FROM detailed_metrics WHERE isfinite(metric_value))"
)

_RANGED_VALUES = f"""(
    SELECT * FROM {_VALUES} JOIN {RANGES}
    ON metric_date BETWEEN {TODAY} - range_days AND {TODAY})"""

_IS_SUMMARISED = """metric_name IN ('steps', 'resting_hr', 'avg_hr', 'sleep_duration',
    'deep_sleep', 'avg_stress', 'avg_hrv', 'avg_body_battery', 'avg_spo2')"""

# Two-sided t-test p-value, computed by integrating a power of sine with Simpson's rule.
_P_VALUE = """
    list_sum(list_transform(range(1001), lambda i:
        if(i IN (0, 1000), 1, 2 + 2 * (i % 2)) * sin(i * acos(abs(r)) / 1000) ** (day_count - 3)))
    * acos(abs(r)) / 3000
    * 2 / sqrt(pi()) * exp(lgamma((day_count - 1) / 2) - lgamma((greatest(day_count, 3) - 2) / 2))
"""


def trends_sql(source: str) -> str:
    """Build SQL for the summary statistics and trend of each daily series in ``source``."""
    return f"""
    SELECT user_id, time_range, metric_name, day_count, avg_value, min_value, max_value,
        if(day_count >= 3, {snap_to_zero("by_position")}, NULL) AS slope,
        {snap_to_zero("r * r")} AS r_squared, {snap_to_zero("tail")} AS p_value, tail < 0.05 AS significant,
        {snap_to_zero("by_day")} AS slope_per_day,
        if(day_count >= 3, {snap_to_zero("change")}, NULL) AS pct_change
    FROM (
        SELECT *, {_P_VALUE} AS tail FROM (
            SELECT user_id, time_range, metric_name, count(*)::INT AS day_count,
                avg(metric_value) AS avg_value, min(metric_value) AS min_value,
                max(metric_value) AS max_value, regr_slope(metric_value, place) AS by_position,
                regr_slope(metric_value, metric_date - {TODAY}) AS by_day,
                CASE WHEN day_count < 3 THEN NULL WHEN min_value = max_value THEN 0
                     ELSE least(abs(corr(metric_value, place)), 1) END AS r,
                (arg_max(metric_value, place) / nullif(arg_min(metric_value, place), 0) - 1) * 100
                    AS change
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY user_id, time_range, metric_name ORDER BY metric_date) AS place
                FROM {source}
            ) GROUP BY user_id, time_range, metric_name
        )
    )
    """


def correlation_matrix_sql(source: str) -> str:
    """Build SQL that correlates every ordered metric pair in ``source`` per user and time range."""
    return f"""
    WITH points AS (SELECT * FROM {source}), names AS (
        SELECT user_id, time_range, metric_name FROM points
        GROUP BY user_id, time_range, metric_name
        QUALIFY count(*) OVER (PARTITION BY user_id, time_range) >= 2
    ), grid AS (
        SELECT user_id, time_range, a.metric_name AS metric1, b.metric_name AS metric2
        FROM names a JOIN names b USING (user_id, time_range)
    ), pairs AS (
        SELECT user_id, time_range, a.metric_name AS metric1, b.metric_name AS metric2,
            a.metric_value AS x, b.metric_value AS y
        FROM points a JOIN points b USING (user_id, time_range, metric_date)
    )
    SELECT user_id, time_range, metric1, metric2, count(x)::INT AS shared_days,
        {pearson("x", "y", 3)} AS correlation
    FROM grid LEFT JOIN pairs USING (user_id, time_range, metric1, metric2) GROUP BY ALL
    """


def important_correlations_sql(matrix: str) -> str:
    """Build SQL for the moderate and strong correlations in the upper triangle of ``matrix``."""
    return f"""
    SELECT *, if(round(abs(correlation), 9) > 0.7, 'strong', 'moderate') AS strength
    FROM {matrix} WHERE metric1 < metric2 AND round(abs(correlation), 9) > 0.5
    """


PERIOD_SUMMARY = f"""
SELECT user_id, time_range, metric_name, count(*)::INT AS day_count, avg(metric_value) AS avg_value,
    min(metric_value) AS min_value, max(metric_value) AS max_value
FROM {_RANGED_VALUES} WHERE {_IS_SUMMARISED} GROUP BY ALL
"""

DEEP_SLEEP_RATIO = f"""
WITH means AS ({PERIOD_SUMMARY})
SELECT user_id, time_range, deep.avg_value AS avg_deep_sleep, whole.avg_value AS avg_sleep_duration,
    deep.avg_value / whole.avg_value AS deep_sleep_ratio
FROM means deep JOIN means whole USING (user_id, time_range)
WHERE deep.metric_name = 'deep_sleep' AND whole.metric_name = 'sleep_duration'
  AND whole.avg_value > 0
"""

METRIC_TRENDS = f"""
SELECT * EXCLUDE (avg_value, min_value, max_value) FROM ({trends_sql(_RANGED_VALUES)})
WHERE day_count >= 3
"""

CORRELATION_MATRIX = correlation_matrix_sql(_RANGED_VALUES)

IMPORTANT_CORRELATIONS = important_correlations_sql(f"({CORRELATION_MATRIX})")

LAGGED_CORRELATIONS = f"""
SELECT user_id, habit.metric_name AS driver_metric, outcome.metric_name AS outcome_metric,
    (outcome.metric_date - habit.metric_date)::INT AS lag_days, count(*)::INT AS pair_count,
    {pearson("habit.metric_value", "outcome.metric_value", 3)} AS correlation
FROM {_VALUES} habit JOIN {_VALUES} outcome USING (user_id)
WHERE habit.metric_name IN ('sleep_duration', 'steps', 'avg_stress')
  AND outcome.metric_name IN ('resting_hr', 'avg_hrv') AND lag_days BETWEEN 0 AND 3
GROUP BY ALL HAVING pair_count >= 3
"""

_WITH_EARLIER_VALUES = f"""(
    SELECT later.*, later.metric_date - earlier.metric_date AS age, earlier.metric_value AS past
    FROM {_VALUES} later JOIN {_VALUES} earlier USING (user_id, metric_name) WHERE age >= 0)"""

SUMMARY_HISTORY = f"""
SELECT user_id, metric_name, metric_date AS end_date,
    (count(*) FILTER (age <= 7))::INT AS week_days, avg(past) FILTER (age <= 7) AS week_avg,
    (count(*) FILTER (age <= 30))::INT AS month_days, avg(past) FILTER (age <= 30) AS month_avg,
    (count(*) FILTER (age <= 90))::INT AS quarter_days, avg(past) FILTER (age <= 90) AS quarter_avg
FROM {_WITH_EARLIER_VALUES} WHERE {_IS_SUMMARISED} GROUP BY ALL
"""

BASELINE_ANOMALIES = f"""
SELECT user_id, metric_name, metric_date, metric_value, count(*)::INT AS baseline_days,
    avg(past) AS baseline_avg, stddev_samp(past) AS baseline_stddev,
    (metric_value - baseline_avg) / baseline_stddev AS z_score
FROM {_WITH_EARLIER_VALUES} WHERE age BETWEEN 1 AND 30
GROUP BY user_id, metric_name, metric_date, metric_value
HAVING baseline_days >= 7 AND min(past) < max(past) AND round(abs(z_score), 9) > 3
"""

POPULATION_BENCHMARKS = f"""
SELECT *, count(*) OVER metric AS user_count, avg(user_avg) OVER metric AS population_avg,
    100 * (rank() OVER (PARTITION BY metric_name ORDER BY round(user_avg, 6)) - 1) / user_count
        AS percent_below
FROM (
    SELECT user_id, metric_name, avg(metric_value) AS user_avg
    FROM {_RANGED_VALUES} WHERE time_range = 'month' GROUP BY ALL
)
WINDOW metric AS (PARTITION BY metric_name)
"""

MONTHLY_VALUES = f"""
SELECT metric_name, date_trunc('month', metric_date)::DATE AS month_start, list(metric_value)
FROM {_VALUES} GROUP BY ALL
"""
