"""DuckDB SQL equivalents of the queries in :mod:`pulselake.queries.quality`."""

from pulselake.queries.common_sql import KEY, decoded, kind, number, utc_date

_DEFAULT_RULES = """(VALUES
    ('body_battery', 'value', 0, 100, true), ('heart_rate', 'restingHeartRate', 30, 120, true),
    ('stress', 'avgStress', 0, 100, true), ('sleep', 'sleepTimeSeconds', 0, 43200, true),
    ('steps', 'steps', 0, 100000, true), ('fitness_age', 'fitnessAge', 10, 100, false)
) rules(data_type, type_key, min_value, max_value, is_required)"""

_TYPES_WITH_RULES = (
    "['body_battery', 'fitness_age', 'heart_rate', 'sleep', 'steps', 'stress']"
)


def _checked_value(rule_key: str) -> str:
    return f"""coalesce(doc -> ('/' || {rule_key}), doc -> 'value',
        if(len(json_keys(doc)) = 1, json_extract(doc, '$.*')[1], doc))"""


def validation_results_sql(source: str) -> str:
    """Build SQL that validates each row of ``source`` against the default rules."""
    return f"""
    SELECT *, {number("checked", boolean=True)} AS checked_number,
        CASE WHEN type_key IS NOT NULL AND value_json IS NOT NULL AND doc IS NULL
             THEN 'invalid_json'
             WHEN rule_key IS NULL THEN NULL
             WHEN is_required AND coalesce(json_type(checked), 'NULL') = 'NULL' THEN 'missing'
             WHEN checked_number < min_value THEN 'below_min'
             WHEN checked_number > max_value THEN 'above_max' END AS error_code
    FROM (
        SELECT *, if(contains(metric_name, type_key), type_key, NULL) AS rule_key,
            if(rule_key IS NULL, NULL, {_checked_value("type_key")}) AS checked
        FROM (SELECT *, {decoded()} AS doc FROM {source})
        LEFT JOIN {_DEFAULT_RULES} USING (data_type)
    )
    """


VALIDATE_OBSERVATIONS = f"""
SELECT {KEY}, rule_key, error_code IS NULL AS is_valid, error_code, checked_number
FROM ({validation_results_sql("observations")})
"""

VALIDATE_WITH_RULE_TABLE = f"""
WITH matched AS (
    SELECT o.*, r.* EXCLUDE (data_type), {decoded()} AS doc
    FROM observations o
    LEFT JOIN validation_rules r ON r.data_type = o.data_type AND contains(metric_name, rule_key)
    WHERE o.data_type IN (SELECT data_type FROM validation_rules)
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id, ts, o.data_type, metric_name
        ORDER BY rule_key = string_split(metric_name, '.')[-1] DESC, rule_id)
), extracted AS (
    SELECT *, if(json_path <> '', doc -> ('$."' || replace(json_path, '.', '"."') || '"'),
        {_checked_value("rule_key")}) AS checked
    FROM matched
)
SELECT {KEY}, rule_id,
    CASE WHEN value_json IS NOT NULL AND doc IS NULL THEN 'invalid_json'
         WHEN rule_id IS NULL THEN NULL
         WHEN coalesce(json_type(checked), 'NULL') = 'NULL' THEN if(is_required, 'missing', NULL)
         WHEN len(expected_types) > 0 AND NOT list_contains(expected_types, {kind("checked")})
         THEN 'wrong_type'
         WHEN {number("checked", boolean=True)} < min_value THEN 'below_min'
         WHEN {number("checked", boolean=True)} > max_value THEN 'above_max' END AS error_code
FROM extracted
"""

CUSTOM_CHECK_OUTCOMES = f"""
WITH readings AS (
    SELECT *, {_checked_value("'heartRate'")} AS checked, {number("checked")} AS pulse
    FROM (SELECT *, {decoded()} AS doc FROM observations)
    WHERE data_type = 'heart_rate' AND contains(metric_name, 'heartRate')
)
SELECT user_id, ts, metric_name,
    CASE WHEN value_json IS NOT NULL AND doc IS NULL THEN 'invalid_json'
         WHEN coalesce(json_type(checked), 'NULL') = 'NULL' THEN 'valid'
         WHEN pulse IS NULL THEN 'check_error'
         WHEN pulse BETWEEN 35 AND 200 AND pulse = floor(pulse) THEN 'valid'
         ELSE 'rejected' END AS outcome
FROM readings
"""

_REPORT_VALIDATION_RESULTS = validation_results_sql(
    f"(SELECT * FROM observations WHERE {utc_date()} BETWEEN '2025-05-30' AND '2025-06-04')"
)

VALIDATION_ERRORS = f"""
SELECT {KEY}, value_json, error_code, checked_number,
    CASE error_code WHEN 'below_min' THEN min_value WHEN 'above_max' THEN max_value END::DOUBLE
        AS broken_bound,
    CASE error_code WHEN 'invalid_json' THEN 'The value is not valid JSON'
        WHEN 'missing' THEN rule_key || ' needs a value'
        WHEN 'below_min' THEN checked_number || ' is under the minimum ' || broken_bound
        ELSE checked_number || ' is over the maximum ' || broken_bound END AS error_message,
    row_number() OVER (ORDER BY data_type, ts, user_id, metric_name) <= 5 AS in_preview
FROM ({_REPORT_VALIDATION_RESULTS}) WHERE error_code IS NOT NULL
"""

_COUNTS = """count(ts) AS total_records, count(ts) - count(error_code) AS valid_records,
    count(error_code) AS invalid_records"""

_RATES = """if(total_records = 0, 0, 100 * valid_records / total_records) AS validity_rate,
    100 * count(DISTINCT type_key) / 6 AS data_completeness"""

VALIDATION_TYPE_STATS = f"""
SELECT data_type, {_COUNTS}, 100 * invalid_records / total_records AS error_rate,
    count(DISTINCT metric_name)::INT AS metric_count,
    string_agg(DISTINCT metric_name, ',' ORDER BY metric_name) AS metrics_found
FROM ({_REPORT_VALIDATION_RESULTS}) GROUP BY data_type
"""


def _quality_scores_sql(users: str, results_sql: str) -> str:
    return f"""
    SELECT user_id, {_COUNTS}, {_RATES}
    FROM {users} LEFT JOIN ({results_sql}) USING (user_id) GROUP BY user_id
    """


QUALITY_METRICS = _quality_scores_sql("users", _REPORT_VALIDATION_RESULTS)

QUALITY_REPORT_SUMMARY = f"""
SELECT DATE '2025-05-30' AS start_date, DATE '2025-06-04' AS end_date, {_COUNTS},
    coalesce(string_agg(DISTINCT data_type, ',' ORDER BY data_type), '') AS data_types_found,
    {_RATES}, invalid_records AS error_rows
FROM ({_REPORT_VALIDATION_RESULTS})
"""

_MESSAGE = """CASE place
    WHEN 1 THEN 'Under 95% of the records are valid; look for a pattern in the errors.'
    WHEN 2 THEN 'No records arrived for: ' || subject
    WHEN 3 THEN 'Over 10% of the records are invalid; check the device for: ' || subject
    WHEN 4 THEN 'There are fewer records than days; consider a backfill of: ' || subject
    ELSE 'Nothing needs attention.' END"""


def _recommendations_sql(users: str, results_sql: str) -> str:
    return f"""
    WITH scores AS ({_quality_scores_sql(users, results_sql)}), types AS (
        SELECT user_id, data_type, {_COUNTS} FROM ({results_sql}) GROUP BY user_id, data_type
    ), findings(user_id, place, kind, subject, figure) AS (
        SELECT user_id, 1, 'low_validity', NULL, validity_rate FROM scores WHERE validity_rate < 95
        UNION ALL
        SELECT user_id, 2, 'missing_types', string_agg(data_type, ',' ORDER BY data_type),
            data_completeness
        FROM (SELECT *, unnest({_TYPES_WITH_RULES}) AS data_type FROM scores)
        ANTI JOIN types USING (user_id, data_type) GROUP BY user_id, data_completeness
        UNION ALL
        SELECT user_id, 3, 'high_error_rate', data_type, 100 * invalid_records / total_records
        FROM types WHERE 10 * invalid_records > total_records
        UNION ALL
        SELECT user_id, 4, 'few_records', data_type, total_records
        FROM types WHERE total_records < 6 AND data_type IN {_TYPES_WITH_RULES}
    )
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY place, subject)::INT AS ordinal,
        coalesce(kind, 'all_clear') AS kind, subject, figure, {_MESSAGE} AS message
    FROM {users} LEFT JOIN findings USING (user_id)
    """


QUALITY_RECOMMENDATIONS = _recommendations_sql("users", _REPORT_VALIDATION_RESULTS)

_POOLED_RESULTS = f"SELECT * REPLACE (0 AS user_id) FROM ({_REPORT_VALIDATION_RESULTS})"

OVERALL_RECOMMENDATIONS = f"""
SELECT * EXCLUDE (user_id) FROM ({_recommendations_sql("(SELECT 0 AS user_id)", _POOLED_RESULTS)})
"""

_KEYED_FEED = """(SELECT DISTINCT * FROM observation_feed WHERE user_id IS NOT NULL
    AND ts IS NOT NULL AND data_type IS NOT NULL AND metric_name IS NOT NULL)"""

STREAM_VALIDATION = f"""
SELECT {utc_date()} AS obs_date, data_type, count(*) AS total_records,
    count(*) FILTER (error_code = 'invalid_json') AS invalid_json,
    count(*) FILTER (error_code = 'missing') AS missing_values,
    count(*) FILTER (error_code IN ('below_min', 'above_max')) AS out_of_range,
    100 * count(error_code) / count(*) AS error_rate
FROM ({validation_results_sql(_KEYED_FEED)}) GROUP BY ALL
"""

CHECK_CONSTRAINTS = f"""
WITH checked AS (
    SELECT *, unnest([
        if(user_id IS NULL, 'null_user_id', NULL), if(ts IS NULL, 'null_ts', NULL),
        if(data_type IS NULL, 'null_data_type', NULL),
        if(metric_name IS NULL, 'null_metric_name', NULL),
        if(length(data_type) > 50, 'long_data_type', NULL),
        if(length(metric_name) > 100, 'long_metric_name', NULL),
        if(user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users),
            'unknown_user', NULL),
        if(sharing > 1 AND user_id IS NOT NULL AND ts IS NOT NULL AND data_type IS NOT NULL
            AND metric_name IS NOT NULL, 'duplicate_key', NULL)]) AS violation
    FROM (
        SELECT *, count(*) OVER (PARTITION BY {KEY}) AS sharing
        FROM (SELECT DISTINCT * FROM observation_feed)
    )
)
SELECT feed_id, violation, {KEY}, if(violation = 'duplicate_key', sharing, NULL) AS versions
FROM checked WHERE violation IS NOT NULL
"""

MISSING_DAYS = f"""
WITH covered AS (
    SELECT DISTINCT user_id, data_type, {utc_date()} AS day
    FROM observations WHERE data_type IN {_TYPES_WITH_RULES}
)
SELECT user_id, data_type, earlier.day + 1 AS gap_start, min(later.day) - 1 AS gap_end,
    (min(later.day) - earlier.day - 1)::INT AS gap_days
FROM covered earlier JOIN covered later USING (user_id, data_type)
WHERE later.day > earlier.day
GROUP BY user_id, data_type, earlier.day HAVING gap_days > 0
"""

EXACT_ACTIVE_USERS = f"""
WITH seen AS (
    SELECT {utc_date()} AS obs_date, data_type, user_id, count(*) AS n
    FROM observations GROUP BY ALL
)
SELECT obs_date, data_type, sum(n)::BIGINT AS row_count, count(*) AS daily_users,
    (SELECT count(DISTINCT user_id) FROM seen nearby
     WHERE nearby.data_type = seen.data_type
       AND nearby.obs_date BETWEEN seen.obs_date - 6 AND seen.obs_date) AS weekly_users
FROM seen GROUP BY obs_date, data_type
"""
