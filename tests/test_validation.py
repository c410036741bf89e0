"""Tests for validation results and recommendations against hand-computed expected values."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from pulselake.functions import json_values
from pulselake.jobs.quality import read_report_part, write_quality_report
from pulselake.operators import quality
from pulselake.operators.validation import Rule, check_error, build_rejection, validate
from pulselake.queries.quality import validate_column_check, validate_custom_check
from pulselake.queries.quality_sql import CUSTOM_CHECK_OUTCOMES
from tests.support import (
    NOW,
    TODAY,
    assert_matches_sql,
    days_ago,
    frame,
    observations,
    collect_single_record,
    get_query_plan,
    make_reading,
    collect_sorted_tuples,
    make_users_df,
)

RESTING_HR_METRIC = "heart_rate.restingHeartRate"


def assert_error_codes(spark, cases, **options):
    rows = [
        make_reading(name, value, user=index)
        for index, (name, value, _) in enumerate(cases)
    ]
    actual = collect_sorted_tuples(
        validate(observations(spark, *rows), **options), "user_id", "error_code"
    )
    assert [(*cases[index][:2], code) for index, code in actual] == cases


def test_default_rules(spark):
    # The truncated JSON strings are synthetic.
    cases = [
        (RESTING_HR_METRIC, {"restingHeartRate": 30}, None),
        (RESTING_HR_METRIC, {"restingHeartRate": 120}, None),
        (RESTING_HR_METRIC, {"restingHeartRate": 29}, "below_min"),
        (RESTING_HR_METRIC, {"restingHeartRate": True}, "below_min"),
        (RESTING_HR_METRIC, '"121"', "above_max"),
        (RESTING_HR_METRIC, {"restingHeartRate": "500"}, None),
        (RESTING_HR_METRIC, {"restingHeartRate": None, "value": 60}, "missing"),
        (RESTING_HR_METRIC, None, "missing"),
        ("heart_rate.heartRate", {"value": 500}, None),
        ("stress.avgStressLevel", {"avgStressLevel": 101}, "above_max"),
        ("steps.item_0", {"a": -1, "b": -2}, None),
        ("fitness_age.fitnessAge", {"fitnessAge": None}, None),
        ("sleep.x", "{broken", "invalid_json"),
        ("sleep.x", '"GOOD"', "invalid_json"),
        ("hrv.x", "{broken", None),
    ]
    assert_error_codes(spark, cases)


def test_rule_precedence_json_paths_types_and_custom_checks(spark):
    rules = [
        Rule("sleep", "Seconds", max_value=10),
        Rule(
            "sleep",
            "deepSeconds",
            max_value=99,
            check=lambda value: (1 / value < 1, "tiny"),
        ),
        Rule("stats", "goal", expected_types=["number"], json_path="a.b"),
    ]
    cases = [
        ("sleep.deepSeconds", 50, None),
        ("sleep.deepSeconds.old", 50, "above_max"),
        ("sleep.deepSeconds", 0.5, "rejected"),
        ("sleep.deepSeconds", 0, "check_error"),
        ("sleep.deepSeconds", "null", "missing"),
        ("stats.goal", {"a": {"b": 1}, "goal": "x"}, None),
        ("stats.goal", {"a": {"b": False}}, "wrong_type"),
        ("stats.goal", {"a": [{"b": 1}]}, "missing"),
        ("stats.goal", "{", "invalid_json"),
    ]
    assert_error_codes(spark, cases, rules=rules)


def test_column_check_applies_after_bounds_and_before_python_check(spark):
    def reject_odd(value):
        return when(json_values.number(value) % 2 == 1, build_rejection("odd"))

    rules = [
        Rule("a", "b", max_value=8, check=lambda value: 1 / 0, column_check=reject_odd),
        Rule(
            "a",
            "c",
            is_required=False,
            column_check=lambda value: check_error("always"),
        ),
    ]
    cases = [
        ("a.b", 9, "above_max"),
        ("a.b", 7, "rejected"),
        ("a.b", 6, "check_error"),
        ("a.c", 7, "check_error"),
        ("a.c", "null", None),
        ("a.d", 7, None),
    ]
    assert_error_codes(spark, cases, rules=rules)


@pytest.mark.parametrize("query", [validate_custom_check, validate_column_check])
def test_heart_rate_check_matches_sql_and_reports_message_for_each_failure(
    spark, awkward, query
):
    result_df = query(spark, awkward)
    assert ("Python" in get_query_plan(result_df)) == (query is validate_custom_check)
    assert_matches_sql(result_df.drop("message"), awkward, CUSTOM_CHECK_OUTCOMES)
    assert result_df.filter(
        col("message").isNull() != (col("outcome") == "valid")
    ).isEmpty()


def test_rate_equal_to_threshold_is_not_flagged(spark):
    def make_rows(user_id, data_type, valid_count, invalid_count):
        return [(user_id, data_type)] * valid_count + [
            (user_id, data_type, "missing")
        ] * invalid_count

    validated_df = frame(
        spark,
        "user_id bigint, data_type string, error_code string",
        [
            *make_rows(1, "sleep", 9, 1),
            *make_rows(1, "steps", 10, 0),
            *make_rows(2, "steps", 1, 1),
        ],
    )
    scores_df = quality.user_scores(
        validated_df, make_users_df(spark, 1, 2, 3), ["sleep", "steps"]
    )
    recommendations_df = quality.build_recommendations(
        scores_df, ["sleep", "steps"], (days_ago(9), TODAY), ["user_id"]
    )
    assert collect_sorted_tuples(recommendations_df.drop("message")) == [
        (1, 1, "all_clear", None, None),
        (2, 1, "low_validity", None, 50),
        (2, 2, "missing_types", "sleep", 50),
        (2, 3, "high_error_rate", "steps", 50),
        (2, 4, "few_records", "steps", 2),
        (3, 1, "low_validity", None, 0),
        (3, 2, "missing_types", "sleep,steps", 0),
    ]


def test_quality_report_includes_all_errors_and_is_replaced_on_rerun(spark, tmp_path):
    above_max_rows = [
        make_reading(RESTING_HR_METRIC, 121, "2025-06-09T00:00:00.000007", user=user_id)
        for user_id in (1, 2)
    ]
    observations_df = observations(spark, *above_max_rows)
    report_dir = str(tmp_path)
    write_quality_report(
        observations_df, days_ago(1), TODAY, report_dir, NOW, user_id=1
    )
    (errors_file,) = Path(report_dir, "edition-00000001", "errors").glob("*.json")
    error = json.loads(errors_file.read_text())
    assert (error["ts"], error["value_json"]) == ("2025-06-09T00:00:00.000007Z", "121")
    assert error["error_message"] == "121.0 is over the maximum 120.0"
    assert (
        collect_single_record(read_report_part(spark, report_dir, "data_type_stats"))[
            "error_rate"
        ]
        == 100
    )
    assert read_report_part(spark, report_dir, "recommendations").count() == 4

    write_quality_report(
        observations_df, date(2020, 1, 1), date(2020, 1, 1), report_dir, NOW
    )
    summary = collect_single_record(read_report_part(spark, report_dir, "summary"))
    assert (summary["total_records"], summary["validity_rate"]) == (0, 0)
    assert (summary["data_types_found"], summary["validation_time"]) == ([], NOW)
    assert read_report_part(spark, report_dir, "errors").isEmpty()
