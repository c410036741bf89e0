"""DuckDB SQL equivalents of the queries in :mod:`pulselake.queries.payloads`."""

from pulselake.queries.common_sql import (
    TODAY,
    kind,
    single_numeric_member,
    number,
    try_parse_json,
    normalize_json,
    string,
    utc_date,
)

KNOWN_TYPES = """('steps', 'stats', 'heart_rate', 'hrv', 'stress', 'sleep', 'resting_hr',
    'respiration', 'intensity_minutes', 'body_battery', 'spo2', 'max_metrics', 'fitness_age',
    'floors')"""

IS_SHORT_LIST = "json_array_length(doc) <= 250"

READ_PAYLOADS = rf"""
SELECT DISTINCT * FROM payloads
WHERE regexp_full_match(report_date, '2025-06-(0[4-9]|10)') AND data_type IN {KNOWN_TYPES}
  AND NOT regexp_full_match(payload, '\s*null\s*')
"""

PARSED_PAYLOADS = rf"""
SELECT *, {try_parse_json("payload")} AS doc,
    CASE WHEN regexp_full_match(report_date, '\d{{4}}-\d\d-\d\d')
         THEN try_cast(report_date || ' 00:00:00+00' AS TIMESTAMPTZ)
         WHEN regexp_full_match(
             report_date, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|\+\d\d:\d\d)')
         THEN try_cast(report_date AS TIMESTAMPTZ) END AS base_ts
FROM (SELECT DISTINCT * FROM payloads)
"""

SCREEN_PAYLOADS = f"""
SELECT payload_id, user_id, data_type, base_ts,
    CASE WHEN payload IS NULL OR json_type(doc) = 'NULL' THEN 'no_data'
         WHEN base_ts IS NULL THEN 'bad_date'
         WHEN doc IS NULL THEN 'bad_json'
         WHEN data_type NOT IN {KNOWN_TYPES} THEN 'unknown_type'
         WHEN email IS NULL THEN 'unknown_user'
         ELSE 'accepted' END AS outcome,
    CASE WHEN outcome <> 'accepted' THEN NULL
         WHEN json_type(doc) IN ('OBJECT', 'ARRAY') THEN lower(json_type(doc))
         ELSE 'scalar' END AS shape
FROM ({PARSED_PAYLOADS}) LEFT JOIN users USING (user_id)
"""

SHREDDED_ROWS = rf"""
WITH usable AS (
    SELECT * FROM ({PARSED_PAYLOADS}) WHERE base_ts IS NOT NULL AND json_type(doc) <> 'NULL'
), members AS (
    SELECT payload_id, data_type, m.id AS place, m.key, m.value, m.type
    FROM usable, json_each(doc) m WHERE json_type(doc) = 'OBJECT'
), hrv_fields(step, field) AS (
    VALUES (0, 'weeklyAvg'), (1, 'lastNightAvg'), (2, 'lastNight5MinHigh'),
        (3, 'lastNight5MinLow'), (4, 'hrvValue')
), sleep_fields(step, field) AS (
    VALUES (0, 'sleepTimeSeconds'), (1, 'totalSleepTimeSeconds'), (2, 'deepSleepSeconds'),
        (3, 'napTimeSeconds')
), entries AS (
    SELECT payload_id, place, m.key AS series_key, try_cast(e.key AS INT) AS step,
        json_extract(e.value, '$[*]') AS items,
        {number("items[1]")} AS ticks, {string("items[1]")} AS clock
    FROM members m, json_each(m.value) e
    WHERE m.type = 'ARRAY' AND regexp_matches(m.key, 'Values(Array)?$')
      AND json_array_length(e.value) >= 2
), found(payload_id, section, place, step, name, content, own_ts, series_key) AS (
    SELECT payload_id, 1, place, 0, key, json_object(key, value), NULL::TIMESTAMPTZ, NULL::VARCHAR
    FROM members WHERE type NOT IN ('OBJECT', 'ARRAY')
    UNION ALL
    SELECT payload_id, 1, 0, 0, 'value', json_object('value', doc), NULL, NULL
    FROM usable WHERE json_type(doc) NOT IN ('OBJECT', 'ARRAY')
    UNION ALL
    SELECT payload_id, 2, 0, step, field, json_object(field, value -> field), NULL, NULL
    FROM members, hrv_fields
    WHERE data_type = 'hrv' AND key = 'hrvSummary' AND json_type(value -> field) <> 'NULL'
    UNION ALL
    SELECT payload_id, 2, 1, try_cast(e.key AS INT), 'hrvReading_' || e.key,
        json_object('hrvValue', e.value -> 'hrvValue'), NULL, NULL
    FROM members m, json_each(m.value) e
    WHERE data_type = 'hrv' AND m.key = 'hrvReadings' AND m.type = 'ARRAY'
      AND (e.value -> 'hrvValue') IS NOT NULL
    UNION ALL
    SELECT payload_id, 3, place, step, field, json_object(field, value -> field), NULL, NULL
    FROM members, sleep_fields WHERE data_type = 'sleep' AND json_type(value -> field) <> 'NULL'
    UNION ALL
    SELECT payload_id, 4, 0, step, field, json_object(field, value), NULL, NULL
    FROM members JOIN sleep_fields ON key = field
    WHERE data_type = 'sleep' AND type NOT IN ('OBJECT', 'ARRAY', 'NULL')
    UNION ALL
    SELECT payload_id, 5, place, step,
        replace(replace(series_key, 'ValuesArray', ''), 'Values', ''),
        json_object('value', if(len(items) = 2, items[2], to_json(items[2:]))),
        CASE WHEN ticks > 1e12 AND ticks < 253402300800000
             THEN make_timestamptz(try_cast(ticks * 1e3 AS BIGINT))
             WHEN ticks > 1e9 AND ticks < 253402300800
             THEN make_timestamptz(try_cast(ticks * 1e6 AS BIGINT))
             WHEN regexp_matches(clock, '^\d{{4}}-\d\d-\d\d.*:\d\d[.\d]*(Z|[+-]\d\d:?\d\d)$')
             THEN try_cast(clock AS TIMESTAMPTZ)
             WHEN regexp_matches(clock, '^\d{{4}}-\d\d-\d\d')
             THEN make_timestamptz(epoch_us(try_cast(clock AS TIMESTAMP))) END,
        series_key
    FROM entries
    UNION ALL
    SELECT payload_id, 6, 0, 0, 'count', json_object('count', json_array_length(doc)), NULL, NULL
    FROM usable WHERE json_type(doc) = 'ARRAY'
    UNION ALL
    SELECT payload_id, 6, 1, try_cast(e.key AS INT), 'item_' || e.key, e.value, NULL, NULL
    FROM usable, json_each(doc) e WHERE json_type(doc) = 'ARRAY' AND {IS_SHORT_LIST}
)
SELECT payload_id, (row_number() OVER in_order - 1)::INT AS row_no, user_id,
    coalesce(own_ts, make_timestamptz(epoch_us(base_ts) // 1000000 * 1000000
        + (count(*) FILTER (own_ts IS NULL) OVER in_order - 1) % 1000000)) AS ts,
    data_type, data_type || '.' || name AS metric_name, {normalize_json("content")} AS value_json,
    {single_numeric_member("content")} AS reading, fetched_at AS created_at,
    section, series_key, step::INT AS entry_index, own_ts
FROM found JOIN usable USING (payload_id)
WINDOW in_order AS (PARTITION BY payload_id ORDER BY section, place, step)
"""

SHRED_PAYLOADS = f"""
SELECT * EXCLUDE (section, series_key, entry_index, own_ts) FROM ({SHREDDED_ROWS})
"""

_ROW = "payload_id, user_id, ts, metric_name, value_json, reading"

SHRED_SCALARS = f"""
SELECT {_ROW}, {string("json_extract(value_json, '$.*')[1]")} AS reading_text
FROM ({SHREDDED_ROWS}) WHERE section = 1
"""

SHRED_HRV = f"SELECT {_ROW} FROM ({SHREDDED_ROWS}) WHERE section = 2"

SHRED_SLEEP = f"SELECT {_ROW} FROM ({SHREDDED_ROWS}) WHERE section IN (3, 4)"

SHRED_SERIES = f"""
SELECT payload_id, series_key, entry_index, user_id, metric_name, own_ts, value_json, reading
FROM ({SHREDDED_ROWS}) WHERE section = 5
"""

SHRED_LIST = f"SELECT {_ROW} FROM ({SHREDDED_ROWS}) WHERE section = 6"

FLATTEN_PAYLOADS = f"""
WITH RECURSIVE nodes AS (
    SELECT payload_id, data_type, '' AS leaf_path, doc AS node
    FROM ({PARSED_PAYLOADS}) WHERE json_type(doc) IN ('OBJECT', 'ARRAY')
    UNION ALL
    SELECT payload_id, data_type,
        leaf_path || CASE WHEN json_type(node) = 'ARRAY' THEN '[' || child.key || ']'
                          WHEN leaf_path = '' THEN child.key ELSE '.' || child.key END,
        child.value
    FROM nodes, json_each(node) child WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT payload_id, data_type, leaf_path, {kind("node")} AS leaf_kind,
    {number("node")} AS leaf_number,
    if(leaf_kind IN ('string', 'boolean'), node ->> '$', NULL) AS leaf_text
FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
"""

PAYLOAD_SCHEMA_PROFILE = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY data_type) AS of_type
    FROM ({PARSED_PAYLOADS}) WHERE json_type(doc) = 'OBJECT'
)
SELECT data_type, m.key AS member_name, {kind("m.value")} AS member_kind,
    count(*) AS payload_count, count(DISTINCT user_id) AS user_count,
    100 * count(*) / max(of_type) AS share_pct,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM objects, json_each(doc) m
GROUP BY ALL
"""

PAYLOAD_REVISIONS = """
WITH fetches AS (
    SELECT *, row_number() OVER in_order AS place,
        place > 1 AND payload IS DISTINCT FROM lag(payload) OVER in_order AS changed
    FROM (SELECT DISTINCT * FROM payloads WHERE report_date IS NOT NULL)
    WINDOW in_order AS (
        PARTITION BY user_id, report_date, data_type ORDER BY fetched_at, payload_id)
)
SELECT user_id, report_date, data_type, count(*) AS fetch_count,
    count(*) FILTER (changed) AS change_count, min(fetched_at) AS first_fetched_at,
    max(fetched_at) FILTER (changed OR place = 1) AS settled_at,
    arg_max(payload_id, place) AS latest_payload_id
FROM fetches
GROUP BY ALL
"""

FETCH_OUTCOMES = f"""
WITH deciding AS (
    SELECT *, {TODAY} - {utc_date("base_ts")} AS age FROM ({PARSED_PAYLOADS})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, data_type, age ORDER BY fetched_at DESC, payload_id DESC)
), classed AS (
    SELECT user_id, data_type,
        CASE WHEN payload_id IS NULL THEN 'missing' WHEN payload IS NULL THEN 'empty'
             WHEN doc IS NULL THEN 'broken' WHEN {number("doc")} = 0 THEN 'empty'
             WHEN json(doc)::VARCHAR IN ('null', 'false', '""', '[]', '{{}}') THEN 'empty'
             ELSE 'answered' END AS outcome
    FROM (SELECT user_id, unnest([{KNOWN_TYPES[1:-1]}]) AS data_type FROM users)
    CROSS JOIN range(7) dates(age)
    LEFT JOIN deciding USING (user_id, data_type, age)
), counted AS (
    SELECT user_id, data_type, count_if(outcome = 'answered')::INT AS answered_days,
        count_if(outcome = 'empty')::INT AS empty_days,
        count_if(outcome = 'broken')::INT AS broken_days,
        count_if(outcome = 'missing')::INT AS missing_days
    FROM classed GROUP BY ALL
)
SELECT *, CASE WHEN sum(answered_days) OVER account = 0 THEN 'no_data'
               WHEN sum(answered_days) OVER account < 49 THEN 'under_half'
               ELSE 'ok' END AS account_status
FROM counted WINDOW account AS (PARTITION BY user_id)
"""
