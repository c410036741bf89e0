"""DuckDB SQL equivalents of the queries in :mod:`pulselake.queries.loading`."""

from pulselake.queries.common_sql import (
    KEY,
    TODAY,
    single_numeric_member,
    number,
    normalize_json,
    string,
    utc_date,
)
from pulselake.queries.payloads_sql import (
    IS_SHORT_LIST,
    PARSED_PAYLOADS,
    SCREEN_PAYLOADS,
    SHRED_PAYLOADS,
)

_ACCEPTED_PAYLOADS = f"""
SELECT *, {TODAY} - {utc_date("base_ts")} AS age FROM ({SCREEN_PAYLOADS}) WHERE outcome = 'accepted'
"""

_SHRED_WHOLE_LISTS = SHRED_PAYLOADS.replace(IS_SHORT_LIST, "true")


def _observations_after_load_sql(
    payload_ids_sql: str, onto_stored: bool, shredded: str = SHRED_PAYLOADS
) -> str:
    return f"""
    SELECT {KEY}, value_json, {single_numeric_member()} AS reading, created_at, payload_id
    FROM (
        SELECT {KEY}, value_json, created_at, payload_id, row_no FROM ({shredded})
        WHERE payload_id IN (SELECT payload_id FROM ({payload_ids_sql}))
        UNION ALL
        SELECT {KEY}, value_json, created_at, NULL, NULL FROM observations WHERE {onto_stored}
    )
    QUALIFY 1 = row_number() OVER (PARTITION BY {KEY}
        ORDER BY created_at DESC NULLS LAST, payload_id DESC NULLS LAST, row_no DESC)
    """


DUE_PAYLOADS = f"{_ACCEPTED_PAYLOADS} AND age BETWEEN 0 AND 6"

INGEST_PAYLOADS = _observations_after_load_sql(DUE_PAYLOADS, onto_stored=True)

INGEST_WHOLE_LISTS = _observations_after_load_sql(
    DUE_PAYLOADS, onto_stored=True, shredded=_SHRED_WHOLE_LISTS
)

STREAM_INGEST = _observations_after_load_sql(_ACCEPTED_PAYLOADS, onto_stored=False)

_LATEST_PAYLOADS = f"""
SELECT arg_max(payload_id, (fetched_at, payload_id)) AS payload_id
FROM ({_ACCEPTED_PAYLOADS}) JOIN payloads USING (payload_id, user_id, data_type)
GROUP BY user_id, data_type, age
"""

REBUILD_OBSERVATIONS = _observations_after_load_sql(_LATEST_PAYLOADS, onto_stored=False)

TRUNCATED_LISTS = f"""
SELECT DISTINCT payload_id, user_id, data_type, {utc_date("base_ts")} AS metric_date,
    json_array_length(try_cast(payload AS JSON))::INT AS item_count,
    payload_id IN ({_LATEST_PAYLOADS}) AND NOT EXISTS (
        SELECT 1 FROM observations o
        WHERE o.user_id = a.user_id AND o.data_type = a.data_type
          AND {utc_date("o.ts")} = {utc_date("a.base_ts")} AND o.created_at > p.fetched_at
    ) AS is_restored
FROM ({_ACCEPTED_PAYLOADS}) a JOIN payloads p USING (payload_id, user_id, data_type)
WHERE item_count > 250
"""

RESTORED_OBSERVATIONS = _observations_after_load_sql(
    f"FROM ({TRUNCATED_LISTS}) WHERE is_restored",
    onto_stored=True,
    shredded=_SHRED_WHOLE_LISTS,
)

LOAD_BARE_SUMMARIES = f"""
SELECT user_id, base_ts AS ts, data_type, m.key AS metric_name,
    {normalize_json("m.value")} AS value_json, {number("m.value")} AS reading,
    {string("m.value")} AS reading_text, fetched_at AS created_at, payload_id
FROM ({PARSED_PAYLOADS}), json_each(doc) m
WHERE json_type(doc) = 'OBJECT' AND base_ts IS NOT NULL AND report_date NOT LIKE '%T%'
  AND user_id IN (SELECT user_id FROM users)
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, base_ts, data_type, m.key ORDER BY fetched_at DESC, payload_id DESC)
"""

ACCEPTED_FEED = """
SELECT * FROM observation_feed
WHERE user_id IN (SELECT user_id FROM users) AND ts IS NOT NULL
  AND length(data_type) <= 50 AND length(metric_name) <= 100
"""

UPSERT_OBSERVATIONS = f"""
SELECT {KEY}, value_json, created_at
FROM ({ACCEPTED_FEED} UNION ALL BY NAME SELECT * FROM observations)
QUALIFY 1 = row_number() OVER (
    PARTITION BY {KEY} ORDER BY created_at DESC NULLS LAST, feed_id DESC NULLS LAST)
"""

INVENTORIES_DURING_LOAD = f"""
SELECT read_phase, user_id, {utc_date()} AS obs_date, count(*) AS row_count,
    coalesce(sum(length(value_json)), 0)::BIGINT AS value_length,
    max(created_at) AS newest_created_at
FROM (
    SELECT 'loading' AS read_phase, * FROM observations
    UNION ALL BY NAME
    SELECT unnest(['compacting', 'after']) AS read_phase, * FROM ({UPSERT_OBSERVATIONS})
)
GROUP BY ALL
"""

TRACE_OBSERVATIONS = f"""
SELECT {KEY}, value_json, {single_numeric_member()} AS reading, created_at,
    CASE WHEN feed_id IS NOT NULL THEN 'feed' WHEN payload_id IS NOT NULL THEN 'payload'
         ELSE 'original' END AS source,
    coalesce(feed_id, payload_id) AS source_id, report_date, raw_length
FROM ({ACCEPTED_FEED} UNION ALL BY NAME FROM ({INGEST_PAYLOADS}))
LEFT JOIN (SELECT DISTINCT payload_id, report_date, length(payload) AS raw_length FROM payloads)
    USING (payload_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY {KEY} ORDER BY created_at DESC NULLS LAST, feed_id DESC NULLS LAST)
"""

MIGRATE_BARE_ROWS = f"""
WITH bare AS (
    SELECT user_id, ts, data_type, metric_name AS bare_name, try_cast(value_json AS JSON) AS value,
        if(data_type = 'steps' AND metric_name = 'steps', 'count', metric_name) AS member
    FROM observations WHERE NOT starts_with(metric_name, data_type || '.')
)
SELECT user_id, ts, data_type, bare_name, data_type || '.' || member AS metric_name,
    {normalize_json("json_object(member, value)")} AS value_json, {number("value")} AS reading,
    EXISTS (
        SELECT 1 FROM observations o
        WHERE o.user_id = bare.user_id AND o.ts = bare.ts AND o.data_type = bare.data_type
          AND o.metric_name = bare.data_type || '.' || member) AS is_shadowed
FROM bare WHERE value IS NOT NULL
"""

_REQUESTED_PAYLOADS = f"""
SELECT trigger_id, payload_id FROM fetch_triggers JOIN ({_ACCEPTED_PAYLOADS}) USING (user_id)
WHERE status = 'pending' AND age >= 0 AND age < coalesce(days_back, 7)
"""

BACKFILLED_OBSERVATIONS = _observations_after_load_sql(
    _REQUESTED_PAYLOADS, onto_stored=True
)

BACKFILL_REQUESTS = f"""
SELECT trigger_id, t.user_id, if(t.status = 'pending', 'completed', t.status) AS status,
    if(t.status = 'pending', count(DISTINCT payload_id), NULL) AS stored_payloads,
    if(t.status = 'pending', count(row_no), NULL) AS shredded_rows
FROM fetch_triggers t
LEFT JOIN ({_REQUESTED_PAYLOADS}) USING (trigger_id)
LEFT JOIN ({SHRED_PAYLOADS}) USING (payload_id)
GROUP BY trigger_id, t.user_id, t.status
"""
