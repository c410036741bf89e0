"""Tests for payload validation, shredding and normalization against hand-computed results."""

import json
from datetime import timedelta

import pytest

from pulselake.operators import nested_json, payload_audit, screening, shredding
from pulselake.queries.payloads import normalize_payload_keys
from tests.support import (
    at,
    collect_single_record,
    payload,
    make_payloads_df,
    collect_dicts,
    run_duckdb,
    collect_sorted_tuples,
    make_users_df,
)

DAY = "2025-05-18"
HEART_RATES = [[1747555200000, 60], [1747555320, 80], [5, 70], [9]]

# Each case pairs a payload with its expected (time, name, value) rows.
# Integer times are microseconds after midnight.
CASES = {
    "list": (
        ("steps", [{"steps": 100}, None]),
        [
            (0, "count", {"count": 2}),
            (1, "item_0", {"steps": 100}),
            (2, "item_1", None),
        ],
    ),
    "scalars before series": (
        (
            "heart_rate",
            {"heartRateValues": HEART_RATES, "restingHeartRate": 58, "note": None},
        ),
        [
            (0, "restingHeartRate", {"restingHeartRate": 58}),
            (1, "note", {"note": None}),
            ("08:00", "heartRate", {"value": 60}),
            ("08:02", "heartRate", {"value": 80}),
            (2, "heartRate", {"value": 70}),
        ],
    ),
    "long series entry": (
        ("stress", {"extraValuesArray": [[f"{DAY}T09:00:00Z", "ok", 40]]}),
        [("09:00", "extra", {"value": ["ok", 40]})],
    ),
    "hrv": (
        (
            "hrv",
            {
                "hrvReadings": [{}, {"hrvValue": 41}, {"hrvValue": None}],
                "hrvSummary": {"lastNightAvg": 38, "weeklyAvg": 46, "hrvValue": None},
            },
        ),
        [
            (0, "weeklyAvg", {"weeklyAvg": 46}),
            (1, "lastNightAvg", {"lastNightAvg": 38}),
            (2, "hrvReading_1", {"hrvValue": 41}),
            (3, "hrvReading_2", {"hrvValue": None}),
        ],
    ),
    "sleep": (
        ("sleep", {"sleepTimeSeconds": 27000, "night": {"deepSleepSeconds": 5400}}),
        [
            (0, "sleepTimeSeconds", {"sleepTimeSeconds": 27000}),
            (1, "deepSleepSeconds", {"deepSleepSeconds": 5400}),
            (2, "sleepTimeSeconds", {"sleepTimeSeconds": 27000}),
        ],
    ),
    "single value": (("spo2", 97), [(0, "value", {"value": 97})]),
    "empty object": (("spo2", {}), []),
    "json null": (("spo2", "null"), []),
}


@pytest.fixture(scope="module")
def shredded(spark):
    rows = [
        payload(index, *payload_args, day=DAY)
        for index, (payload_args, _) in enumerate(CASES.values())
    ]
    return collect_dicts(
        shredding.shred(
            screening.filter_parseable(make_payloads_df(spark, *rows))
        ).orderBy("row_no")
    )


def make_timestamp(time):
    return (
        at(DAY) + timedelta(microseconds=time)
        if isinstance(time, int)
        else at(f"{DAY}T{time}")
    )


@pytest.mark.parametrize(("index", "case"), list(enumerate(CASES)))
def test_shredding(shredded, index, case):
    (data_type, _), expected = CASES[case]
    assert [
        (row["ts"], row["metric_name"], json.loads(row["value_json"]))
        for row in shredded
        if row["payload_id"] == index
    ] == [
        (make_timestamp(time), f"{data_type}.{name}", value)
        for time, name, value in expected
    ]


def test_list_over_item_limit_emits_only_count_row(spark):
    payloads_df = screening.filter_parseable(
        make_payloads_df(spark, *[payload(n, "steps", [1] * n) for n in (250, 251)])
    )
    truncated_df = shredding.shred(
        payloads_df, shredding.build_sections(shredding.LEGACY_MAX_ITEMS)
    )
    assert collect_sorted_tuples(truncated_df.groupBy("payload_id").count()) == [
        (250, 251),
        (251, 1),
    ]
    assert shredding.shred(payloads_df).count() == 251 + 252


def test_screening_reports_only_first_rejection_reason(spark):
    # The malformed JSON strings are synthetic test data.
    payloads_df = make_payloads_df(
        spark,
        payload(1, "tea", " null ", day="never", user=9),
        payload(2, "tea", "{", day="never", user=9),
        payload(3, "tea", '{"a": 1, "a": 2}', user=9),
        payload(4, "tea", [], user=9),
        payload(5, "steps", [], user=9),
        *[payload(6, "steps", [])] * 2,
    )
    assert collect_sorted_tuples(
        screening.screened(payloads_df, make_users_df(spark, 1)),
        "payload_id",
        "outcome",
        "shape",
    ) == [
        (1, "no_data", None),
        (2, "bad_date", None),
        (3, "bad_json", None),
        (4, "unknown_type", None),
        (5, "unknown_user", None),
        (6, "accepted", "array"),
    ]


def test_flattening_handles_deep_nesting_and_preserves_duplicate_paths(spark):
    document = {"a": {"b": [1, {"c": True}]}, "e": {}, "a.b": ["x"], "": {"n": None}}
    deep_json = "[" * 90 + "7" + "]" * 90
    payloads_df = make_payloads_df(
        spark, payload(1, "stats", document), payload(2, "stats", deep_json)
    )
    assert collect_sorted_tuples(
        nested_json.leaves(payloads_df, "payload", keep=[])
    ) == [
        ("[0]" * 90, "number", 7.0, None),
        ("a.b[0]", "number", 1.0, None),
        ("a.b[0]", "string", None, "x"),
        ("a.b[1].c", "boolean", None, "true"),
        ("n", "null", None, None),
    ]


def test_unpaired_surrogate_does_not_fail_job(spark):
    # The unpaired surrogate is synthetic test data.
    payloads_df = make_payloads_df(
        spark, payload(1, "stats", ["a\ud83d", "😀", "\\ud83d"])
    )
    actual = collect_sorted_tuples(
        nested_json.leaves(payloads_df, "payload", keep=[]), "leaf_path", "leaf_text"
    )
    assert actual == [("[0]", "a?"), ("[1]", "😀"), ("[2]", "\\ud83d")]


def test_key_normalization_keeps_last_duplicate_and_preserves_values(spark):
    document = {
        "avgHRV": {"lostName": 1},
        "avg_hrv": [{"GPSFixCount": "keepMe"}],
        "a5MinHigh": 2,
    }
    payloads_df = make_payloads_df(spark, payload(1, "hrv", document))
    result = collect_single_record(
        nested_json.rename_members(payloads_df, "payload", keep=[])
    )
    expected = {"avg_hrv": [{"gps_fix_count": "keepMe"}], "a5_min_high": 2}
    assert json.loads(result["normalized_json"]) == expected
    assert result["member_names"] == "a5_min_high,avg_hrv,gps_fix_count"
    assert result["member_count"] == 3


def reference_normalize_keys(node):
    if isinstance(node, list):
        return [reference_normalize_keys(item) for item in node]
    if not isinstance(node, dict):
        return node
    normalized = {}
    for key, value in node.items():
        snake_key = key[:1]
        for prev_char, char, next_char in zip(key, key[1:], f"{key[2:]} "):
            starts_word = (
                "a" <= prev_char <= "z"
                or prev_char.isdigit()
                or "a" <= next_char <= "z"
            )
            snake_key += f"_{char}" if "A" <= char <= "Z" and starts_word else char
        normalized[snake_key.lower()] = reference_normalize_keys(value)
    return normalized


def test_key_normalization_matches_reference_implementation(spark, awkward):
    valid_rows = run_duckdb(
        awkward, "SELECT * FROM payloads WHERE json_valid(payload)"
    ).to_pylist()
    actual = collect_dicts(normalize_payload_keys(spark, awkward))
    expected = {
        row["payload_id"]: reference_normalize_keys(json.loads(row["payload"]))
        for row in valid_rows
    }
    assert len(actual) == len(expected)
    assert {
        row["payload_id"]: json.loads(row["normalized_json"]) for row in actual
    } == expected


def test_changes_are_counted_within_and_between_hours(spark):
    fetches = [
        ("a", "01:00"),
        (None, "01:10"),
        (None, "02:00"),
        ("", "03:00"),
        ("", "03:00"),
    ]
    rows = [
        payload(n, "steps", text, fetched=f"{DAY}T{t}")
        for n, (text, t) in enumerate(fetches)
    ]
    summary = collect_single_record(
        payload_audit.summarise_revisions(make_payloads_df(spark, *rows, rows[0]))
    )
    assert (
        summary["fetch_count"],
        summary["change_count"],
        summary["latest_payload_id"],
    ) == (5, 2, 4)
    assert summary["settled_at"] == at(f"{DAY}T03:00")
