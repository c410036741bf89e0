"""Tests for JSON, timestamp and statistics column expressions."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pulselake.functions import json_values, statistics, times
from tests.support import at, frame, collect_dicts


def evaluate_column_function(spark, column_fn, inputs):
    input_df = frame(spark, "place int, text string", enumerate(inputs))
    results = collect_dicts(
        input_df.select("place", column_fn(col("text")).alias("result"))
    )
    return {inputs[row["place"]]: row["result"] for row in results}


def check(spark, column_fn, expected):
    assert evaluate_column_function(spark, column_fn, list(expected)) == expected


def test_parsing_requires_exactly_one_strict_json_value(spark):
    # The malformed inputs are synthetic.
    malformed = [
        "",
        " ",
        "{",
        "[1,]",
        "{'a':1}",
        "NaN",
        "01",
        "1 2",
        "1,2",
        '{"a":1} x',
        "1] [2",
    ]
    expected = {
        **dict.fromkeys([*malformed, '{"a":{"b":1,"b":2}}']),
        " [1, null]\n": "[1,null]",
    }
    check(spark, json_values.compact, {**expected, "null": "null", None: None})


def test_json_string_is_decoded_only_once(spark):
    expected = {
        '"57"': "57",
        '"\\"57\\""': '"57"',
        '"{\\"a\\": 1}"': '{"a":1}',
        '"GOOD"': None,
    }
    check(spark, json_values.decoded, expected)


def parse_strict_json_object(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


JSON_KEYS = st.sampled_from(
    ['"a"', '"ab"', '"a b"', '"a,b"', '"a:b"', '""', '"é"', '"\\u0061"', "a"]
)
JSON_VALUES = st.sampled_from(
    [
        "0",
        "-0",
        "7",
        "07",
        "1.50",
        "1.",
        "1e2",
        '"x"',
        '""',
        '"x}"',
        '"x,y"',
        "null",
        "true",
        "[1]",
    ]
)
JSON_MEMBERS = st.tuples(
    JSON_KEYS, st.sampled_from([":", ": ", " : "]), JSON_VALUES
).map("".join)
FUZZED_JSON_OBJECTS = st.builds(
    lambda members, separator, suffix: "{" + separator.join(members) + suffix,
    st.lists(JSON_MEMBERS, max_size=3),
    st.sampled_from([",", ", ", " "]),
    st.sampled_from(["}", "}", "}\n", ",}", "}}", ""]),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(FUZZED_JSON_OBJECTS, min_size=150, max_size=200))
def test_members_match_reference_parser(spark, texts):
    for text, entries in evaluate_column_function(
        spark, json_values.members, texts
    ).items():
        actual = (
            None
            if entries is None
            else {key: json.loads(value) for key, value in entries}
        )
        assert actual == parse_strict_json_object(text), text


@pytest.mark.parametrize(
    ("convert", "expected"),
    [
        (json_values.number, [-1.5, None, None, None]),
        (json_values.number_or_boolean, [-1.5, None, None, 1.0]),
        (json_values.number_or_text, [-1.5, 12.0, 2.5, None]),
        (json_values.any_number, [-1.5, 12.0, 2.5, 1.0]),
        (json_values.any_count, [-1.5, 12.0, None, 1.0]),
    ],
)
def test_numeric_converters_accept_only_supported_inputs(spark, convert, expected):
    invalid_inputs = [
        '"NaN"',
        '"inf"',
        '"12d"',
        '"0x10"',
        '""',
        "null",
        "[1]",
        "{}",
        None,
    ]
    expected_by_input = dict(zip(["-1.5", '"12"', '"2.5"', "true"], expected))
    check(spark, convert, {**expected_by_input, **dict.fromkeys(invalid_inputs)})


def test_has_content_rejects_falsy_values(spark):
    falsy_cases = dict.fromkeys(
        ["0", "-0.00", "null", "false", '""', "[]", "{}"], False
    )
    check(
        spark,
        json_values.has_content,
        {**falsy_cases, '"0"': True, "0.01": True, "[0]": True},
    )


def test_number_extraction_requires_exactly_one_numeric_member(spark):
    expected = {
        '{"a": 1, "b": "2"}': 1.0,
        '{"a": 1, "b": 2}': None,
        "1": None,
        "[1]": None,
    }
    check(spark, json_values.lone_number, expected)


def test_parses_report_timestamps(spark):
    invalid_inputs = [
        "2025-02-30",
        " 2025-06-01",
        "2025-06-01T06:00:00",
        "2025-06-01T06:00:00-05:00",
    ]
    expected = {
        "2025-06-01": at("2025-06-01"),
        "2025-06-01T07:15:20.25Z": at("2025-06-01T07:15:20.25"),
        "2025-06-01T01:30:00+02:00": at("2025-05-31T23:30"),
        **dict.fromkeys(
            [
                *invalid_inputs,
                "2025-06-01\n",
                "0000-01-01",
                "2025-06-01T25:00:00Z",
                None,
            ]
        ),
    }
    check(spark, times.report_time, expected)


def test_parses_series_timestamps(spark):
    equivalent_inputs = [
        "1747555200000",
        "1747555200",
        '"2025-05-18T08:00"',
        '"2025-05-18 03:00:00-0500"',
    ]
    invalid_inputs = [
        "1000000000",
        "1000000000000",
        "1.0E300",
        '"1747555200"',
        '"soon"',
        "true",
        "null",
    ]
    expected = {
        **dict.fromkeys(equivalent_inputs, at("2025-05-18T08:00")),
        **dict.fromkeys(
            [*invalid_inputs, '"9999-12-31T23:00:00-05:00"', '"2025-13-01"']
        ),
        "1747555200.25": at("2025-05-18T08:00:00.25"),
        '"2025-05-18"': at("2025-05-18"),
    }
    check(spark, times.series_time, expected)


def test_utc_date_handles_pre_epoch_timestamps_and_day_boundaries(spark):
    timestamps = [
        "1969-12-31T23:59:59.999999",
        "2025-06-01T23:59:59.999999",
        "2025-06-02T00:00:00",
    ]
    expected = {f"{text}Z": at(text).date() for text in timestamps}
    check(spark, lambda text: times.utc_date(text.cast("timestamp")), expected)


def test_naive_datetime_is_rejected():
    with pytest.raises(ValueError, match="time zone"):
        times.date_of(at("2025-06-01").replace(tzinfo=None))


def test_p_values_match_published_t_critical_values(spark):
    critical_values = {
        1: 12.706205,
        2: 4.302653,
        3: 3.182446,
        10: 2.228139,
        29: 2.045230,
        89: 1.986979,
    }
    rows = [(t / math.sqrt(t * t + dof), dof + 2) for dof, t in critical_values.items()]
    p_value = statistics.correlation_p_value(col("r"), col("n")).alias("p")
    edge_cases = [(0.0, 5), (-1.0, 3), (0.5, 2)]
    results = collect_dicts(
        frame(spark, "r double, n int", rows + edge_cases).select(p_value)
    )
    assert [row["p"] for row in results] == pytest.approx(
        [0.05] * 6 + [1, 0, None], abs=1e-7
    )
