"""Tests for JSON that overflows a double or exceeds parser limits. All inputs are synthetic."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.functions.json_tokens import MalformedJson, tokenize
from pulselake.operators import (
    daily,
    nested_json,
    payload_audit,
    rollups,
    screening,
    series,
    shredding,
    validation,
)
from pulselake.queries.payloads import flatten_payloads, normalize_payload_keys
from tests.support import (
    observations,
    collect_single_record,
    payload,
    make_payloads_df,
    make_reading,
    collect_sorted_tuples,
)


def parse_strict_json(text):
    return json.loads(text, parse_constant=int)


def test_double_overflow_fails_range_check(spark):
    values = ['{"steps":1e400}', "-1E+400", '{"steps":"Infinity"}', '{"steps":1e003}']
    rows = [
        make_reading("steps.count", value, user=user)
        for user, value in enumerate(values)
    ]
    error_codes = collect_sorted_tuples(
        validation.validate(observations(spark, *rows)), "user_id", "error_code"
    )
    assert [code for _, code in error_codes] == ["above_max", "below_min", None, None]


def test_validation_uses_last_value_of_duplicate_key(spark):
    expected = {
        '{"steps":-1,"steps":7}': (None, 7),
        '{"steps":7, "a":[1,{"b":"x"}], "steps":-1}': ("below_min", -1),
        '{"steps":7,"steps":null}': ("missing", None),
        '{"steps":7,"steps":1e400}': ("above_max", math.inf),
        '{"a":1,"a":2}': (None, 2),
        '{"a":1,"b":1,"a":2}': (None, None),
        json.dumps('{"steps":-1,"steps":7}'): (None, 7),
        '{"a":{"x":1,"x":2},"steps":-1}': ("below_min", -1),
        '{"a":[{"x":"\\"","x":2}],"steps":"-1"}': (None, None),
        ' [{"x":1,"x":2}]': (None, None),
        '[{"x":1,"x":2}],1': ("invalid_json", None),
        '{"a":{"x":1,"x":"\\q"},"steps":1}': ("invalid_json", None),
        '{"steps":1,"steps":2} x': ("invalid_json", None),
        '{"steps":1,"steps":2},{}': ("invalid_json", None),
        '{"steps":1,"steps":NaN}': ("invalid_json", None),
        "{'steps':1,'steps':2}": ("invalid_json", None),
        '{"steps":1,"steps":2': ("invalid_json", None),
    }
    rows = [
        make_reading("steps.count", value, user=user)
        for user, value in enumerate(expected)
    ]
    results = validation.validate(observations(spark, *rows)).collect()
    assert {
        row.value_json: (row.error_code, row.checked_number) for row in results
    } == expected


@pytest.mark.parametrize(
    "figures",
    [
        daily.daily_metrics,
        rollups.hourly_heart_rate,
        series.chart_points,
        series.step_days,
    ],
)
def test_metrics_resolve_duplicate_keys_consistently_with_validation(spark, figures):
    json_by_metric = {
        "heart_rate.heartRate": '{"value":300,"value":61}',
        "heart_rate.restingHeartRate": '{"device":{"id":1,"id":2},"restingHeartRate":"57"}',
        "sleep.hrvStatus": '{"hrvStatus":"HIGH","hrvStatus":"LOW"}',
        "spo2.avgSpo2": '{"avgSpo2":null,"low":91,"avgSpo2":96.5}',
        "steps.item_0": '{"steps":-1,"steps":70}',
        "steps.item_1": '{"steps":5,"steps":null}',
    }
    raw_rows = [make_reading(name, text) for name, text in json_by_metric.items()]
    unique_key_rows = [
        make_reading(name, json.loads(text)) for name, text in json_by_metric.items()
    ]
    expected = collect_sorted_tuples(figures(observations(spark, *unique_key_rows)))
    assert (
        expected
        and collect_sorted_tuples(figures(observations(spark, *raw_rows))) == expected
    )


def test_json_path_uses_last_duplicate_key_at_every_depth(spark):
    raw_json = '{"a":{"b":1},"a":{"b":2,"é":0,"b":{"c":"1","c":"\\"é\\\\"}}}'
    rule = validation.Rule(
        "steps", "steps", json_path="a.b", check=lambda value: (False, value)
    )
    result = collect_single_record(
        validation.validate(
            observations(spark, make_reading("steps.count", raw_json)), [rule]
        )
    )
    assert result["error_message"] == str(json.loads(raw_json)["a"]["b"])


JSON_FRAGMENTS = [
    *"[]{},: ",
    '"a":',
    '"\\u00e9"',
    '"\\x"',
    '"\t"',
    "0",
    "-1.5e3",
    "1.",
    "true",
    "NaN",
    "٣",
]
JSON_DOCUMENTS = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=2), children),
)


@settings(max_examples=1000, deadline=None)
@given(
    JSON_DOCUMENTS.map(json.dumps),
    st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=3),
    st.data(),
)
def test_tokenizer_accepts_same_inputs_as_strict_parser(text, fragments, data):
    start = data.draw(st.integers(0, len(text)))
    text = (
        text[:start] + "".join(fragments) + text[start + data.draw(st.integers(0, 1)) :]
    )
    try:
        parse_strict_json(text)
    except ValueError:
        with pytest.raises(MalformedJson):
            list(tokenize(text))
    else:
        assert list(tokenize(text))


def test_flattening_and_key_normalization_handle_all_valid_documents(spark, tmp_path):
    deep_json = '{"aB":[' * 2500 + "7" + "]}" * 2500
    texts = [
        deep_json,
        '{"a":1,"b":{"x":{"y":1},"x":2}}',
        "9" * 5000,
        deep_json[:-1],
        "[1] 2",
        "",
        None,
    ]
    payloads_df = make_payloads_df(
        spark,
        *[payload(payload_id, "hrv", text) for payload_id, text in enumerate(texts)],
    )
    payloads_df.write.parquet(f"{tmp_path}/payloads.parquet")
    leaves_df = flatten_payloads(spark, str(tmp_path))
    assert collect_sorted_tuples(
        leaves_df, "payload_id", "leaf_path", "leaf_number"
    ) == [
        (0, ".".join(["aB[0]"] * 2500), 7),
        (1, "a", 1),
        (1, "b.x", 2),
        (1, "b.x.y", 1),
    ]
    assert collect_sorted_tuples(normalize_payload_keys(spark, str(tmp_path))) == [
        (0, deep_json.replace("aB", "a_b"), "a_b", 2500),
        (1, '{"a":1,"b":{"x":2}}', "a,b,x", 3),
        (2, "9" * 5000, "", 0),
    ]


def test_double_overflow_remains_json_number(spark):
    payloads_df = make_payloads_df(
        spark, payload(1, "steps", '[{"stepCount":1e400,"b":[-1e400]}]')
    )
    item_json = collect_single_record(
        shredding.shred(screening.filter_parseable(payloads_df)).filter("row_no = 1")
    )["value_json"]
    normalized_json = collect_single_record(
        nested_json.rename_members(payloads_df, "payload", [])
    )["normalized_json"]
    assert parse_strict_json(item_json) == {"stepCount": math.inf, "b": [-math.inf]}
    assert parse_strict_json(normalized_json) == [
        {"step_count": math.inf, "b": [-math.inf]}
    ]


def test_infinity_string_is_preserved_regardless_of_escaping(spark):
    texts = [
        '["Infinity"]',
        '["\\u0049nfinity"]',
        '["-Infinit\\u0079"]',
        '[{"\\u00e9":1e400}]',
    ]
    payloads_df = make_payloads_df(
        spark,
        *[payload(payload_id, "steps", text) for payload_id, text in enumerate(texts)],
    )
    items_df = shredding.shred(screening.filter_parseable(payloads_df)).filter(
        "row_no = 1"
    )
    actual = [
        parse_strict_json(text)
        for _, text in collect_sorted_tuples(items_df, "payload_id", "value_json")
    ]
    assert actual == [json.loads(text)[0] for text in texts]


def test_unparseable_payloads_are_reported_with_reason(spark):
    texts = [
        "[" * 990 + "]" * 990,
        "[" * 1500 + "]" * 1500,
        '{"a":1,"a":2}',
        "[NaN]",
        "{",
        None,
    ]
    payloads_df = make_payloads_df(
        spark,
        *[payload(payload_id, "hrv", text) for payload_id, text in enumerate(texts)],
    )
    assert collect_sorted_tuples(
        payload_audit.find_unparseable_payloads(payloads_df), "payload_id", "reason"
    ) == [
        (1, "beyond_limits"),
        (2, "repeated_member"),
        (3, "malformed"),
        (4, "malformed"),
    ]
