"""Validate observations against data quality rules.

Rules come either from code, as :class:`Rule` objects, or from a table. In both cases the matching
rule's fields are added to each row and evaluated by the same expressions. Only the first failure
is reported, in the order ``invalid_json``, ``missing``, ``wrong_type``, ``below_min``,
``above_max``, and finally the custom check, which yields ``rejected`` or ``check_error``.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    format_string,
    get,
    lit,
    map_values,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    when,
)

from pulselake.functions import json_values
from pulselake.plans.reuse import with_column_evaluated_once

Check = Callable[[Any], tuple[bool, str | None]]
ColumnCheck = Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """A validation rule for one kind of reading.

    Attributes:
        data_type: The data type the rule applies to.
        rule_key: Matches the rule to a metric name. An exact match on the name's last dotted
            segment takes precedence; otherwise the first rule whose key is a substring applies.
        min_value: Inclusive lower bound for numbers, and for booleans as 0 and 1.
        max_value: Inclusive upper bound, applied like ``min_value``.
        is_required: Whether a null or missing value is an error.
        expected_types: The allowed JSON types, if restricted.
        json_path: Dot-separated path to the value. If unset, the value is an object's
            ``rule_key`` member, falling back to its ``value`` member, then to its only member.
        check: A function that maps the parsed value to ``(is_valid, reason)``. It must depend
            only on the value, since results are cached per batch.
        column_check: A native Spark check, applied before ``check``. It takes the value's JSON
            text, as read by ``json_values``, and returns null for a valid value, otherwise
            :func:`build_rejection` or :func:`check_error`. Spark cannot isolate an exception to
            one row, so the check must use the ``try_`` variants of functions that may fail.
    """

    data_type: str
    rule_key: str
    min_value: float | None = None
    max_value: float | None = None
    is_required: bool = True
    expected_types: list[str] | None = None
    json_path: str | None = None
    check: Check | None = None
    column_check: ColumnCheck | None = None


def build_rejection(reason: Column | str) -> Column:
    """Build the error struct a column check returns for an invalid value."""
    return struct(lit("rejected").alias("code"), lit(reason).alias("message"))


def check_error(reason: Column | str) -> Column:
    """Build the error struct a column check returns for a value it cannot evaluate."""
    return struct(lit("check_error").alias("code"), lit(reason).alias("message"))


# Plausible ranges for the six main daily metrics.
DEFAULT_RULES = (
    Rule("body_battery", "value", 0, 100),
    Rule("heart_rate", "restingHeartRate", 30, 120),
    Rule("stress", "avgStress", 0, 100),
    Rule("sleep", "sleepTimeSeconds", 0, 43200),
    Rule("steps", "steps", 0, 100000),
    Rule("fitness_age", "fitnessAge", 10, 100, is_required=False),
)

MAX_RULE_TABLE_BYTES = 50_000_000

_RULE_FIELD_TYPES = {
    "rule_key": "string",
    "min_value": "double",
    "max_value": "double",
    "is_required": "boolean",
    "expected_types": "array<string>",
    "json_path": "string",
}
_ARROW_ERROR_TYPE = pa.struct({"code": pa.string(), "message": pa.string()})


def get_types_with_rules(rules: Sequence[Rule] = DEFAULT_RULES) -> list[str]:
    """Return the sorted data types that have at least one rule."""
    return sorted({rule.data_type for rule in rules})


def validate(
    observations: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add validation results to each row, without a shuffle. Types without rules are always valid.

    The new columns are ``rule_id`` (the rule's index), ``rule_key``, ``is_valid``,
    ``error_code``, ``error_message``, ``checked_number`` and ``broken_bound``.
    """
    is_ruled = col("data_type").isin(get_types_with_rules(rules))
    has_paths = any(rule.json_path for rule in rules)
    results = _apply_builtin_checks(
        _with_matching_rule(observations, rules), is_ruled, has_paths
    )
    column_check_errors = [
        when(_needs_custom_check([rule_id]), rule.column_check(col("checked")))
        for rule_id, rule in enumerate(rules)
        if rule.column_check
    ]
    if column_check_errors:
        results = _with_check_error(results, coalesce(*column_check_errors))
    checks = {rule_id: rule.check for rule_id, rule in enumerate(rules) if rule.check}
    if checks:
        results = _with_check_error(results, _run_python_checks(checks))
    return _select_output_columns(results, observations.columns)


def validate_by_table(observations: DataFrame, rules: DataFrame) -> DataFrame:
    """Like :func:`validate`, but use a rule table and return only the data types it covers.

    Rules are aggregated into one row per type, so the join never duplicates observations. They
    are size-checked and then broadcast, since a shuffle on so few types would be skewed. Raises
    ``ValueError`` if the rule table exceeds ``MAX_RULE_TABLE_BYTES``.
    """
    size_bytes = rules.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes > MAX_RULE_TABLE_BYTES:
        raise ValueError(
            f"{size_bytes} bytes of rules are too many; validate a few types at a time"
        )
    rules_by_type = rules.groupBy("data_type").agg(
        sort_array(collect_list(struct("rule_id", *_RULE_FIELD_TYPES))).alias("rules")
    )
    suffix_matches = F.filter(
        "rules", lambda rule: rule["rule_key"] == _metric_name_suffix()
    )
    substring_matches = F.filter(
        "rules", lambda rule: col("metric_name").contains(rule["rule_key"])
    )
    rule = coalesce(get(suffix_matches, 0), get(substring_matches, 0))
    matched = observations.join(broadcast(rules_by_type), "data_type").withColumn(
        "rule", rule
    )
    results = _apply_builtin_checks(
        matched.select(*observations.columns, "rule.*"), is_ruled=lit(True)
    )
    return _select_output_columns(results, observations.columns)


def _metric_name_suffix() -> Column:
    return substring_index("metric_name", ".", -1)


def _with_matching_rule(observations: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Match each metric name to a ``rule_id`` once, then look up the rule's fields by that ID."""
    if not rules:
        raise ValueError("validation needs at least one rule")
    rule_counts = Counter(rule.data_type for rule in rules)
    suffix_matches, substring_matches = [], []
    for rule_id, rule in enumerate(rules):
        matches_type = col("data_type") == rule.data_type
        substring_matches.append(
            when(matches_type & col("metric_name").contains(rule.rule_key), rule_id)
        )
        if rule_counts[rule.data_type] > 1:
            suffix_matches.append(
                when(matches_type & (_metric_name_suffix() == rule.rule_key), rule_id)
            )

    def get_rule_field(name: str) -> Column:
        values = [getattr(rule, name) for rule in rules]
        cases = [
            when(col("rule_id") == rule_id, lit(value))
            for rule_id, value in enumerate(values)
            if value is not None
        ]
        return coalesce(*cases, lit(None)).cast(_RULE_FIELD_TYPES[name])

    matched = observations.withColumn(
        "rule_id", coalesce(*suffix_matches, *substring_matches)
    )
    return matched.withColumns(
        {name: get_rule_field(name) for name in _RULE_FIELD_TYPES}
    )


def _with_checked_value(
    matched: DataFrame, is_ruled: Column, has_paths: bool
) -> DataFrame:
    """Add ``is_malformed`` and ``checked``, the JSON text of the non-null value to validate."""
    value_json = col("value_json")
    members = col("members")
    extracted = col("found")
    root_value = json_values.decoded(value_json, repeats=True)
    default_lookup = coalesce(
        members[col("rule_key")],
        members["value"],
        when(size(members) == 1, map_values(members)[0]),
        root_value,
    )
    value = default_lookup
    if has_paths:
        # Well-formed JSON always yields some value here, even if only a JSON null.
        is_json = members.isNotNull() | root_value.isNotNull()
        path_lookup = when(is_json, coalesce(_extract_at_path(members), lit("null")))
        value = when(col("json_path") != "", path_lookup).otherwise(default_lookup)

    parsed_members = json_values.reading_members(unwrap=True)
    parsed = matched.withColumn("members", when(is_ruled, parsed_members))
    return with_column_evaluated_once(
        parsed, "found", when(is_ruled, value)
    ).withColumns(
        {
            "is_malformed": extracted.isNull() & value_json.isNotNull() & is_ruled,
            "checked": when(
                col("rule_id").isNotNull(), json_values.nullify_json_null(extracted)
            ),
        }
    )


def _extract_at_path(members: Column) -> Column:
    segments = split("json_path", r"\.")
    return aggregate(
        F.slice(segments, 2, size(segments)),
        members[segments[0]],
        lambda parent, segment: json_values.members(parent, repeats=True)[segment],
    )


def _apply_builtin_checks(
    matched: DataFrame, is_ruled: Column, has_paths: bool = True
) -> DataFrame:
    checked = col("checked")
    number = col("checked_number")
    min_value = col("min_value")
    max_value = col("max_value")
    json_type = json_values.kind(checked)
    expected_types = col("expected_types")
    error_code = (
        when(col("is_malformed"), "invalid_json")
        .when(checked.isNull(), when(col("is_required"), "missing"))
        .when(
            (size(expected_types) > 0) & ~array_contains(expected_types, json_type),
            "wrong_type",
        )
        .when(number < min_value, "below_min")
        .when(number > max_value, "above_max")
    )
    code = col("error_code")
    violated_bound = when(code == "below_min", min_value).when(
        code == "above_max", max_value
    )
    error_message = (
        when(code == "invalid_json", "The value is not valid JSON")
        .when(code == "missing", format_string("%s needs a value", "rule_key"))
        .when(
            code == "wrong_type",
            format_string("A JSON %s is not allowed here", json_type),
        )
        .when(
            code == "below_min",
            format_string("%s is under the minimum %s", number, min_value),
        )
        .when(
            code == "above_max",
            format_string("%s is over the maximum %s", number, max_value),
        )
    )
    return (
        _with_checked_value(matched, is_ruled, has_paths)
        .withColumn("checked_number", json_values.number_or_boolean(checked))
        .withColumn("error_code", error_code)
        .withColumns({"broken_bound": violated_bound, "error_message": error_message})
    )


def _needs_custom_check(rule_ids: Iterable[int]) -> Column:
    """Return whether a row matches one of ``rule_ids``, has a value and passed earlier checks."""
    has_passed = col("error_code").isNull() & col("checked").isNotNull()
    return has_passed & col("rule_id").isin(*rule_ids)


def _run_python_checks(checks: dict[int, Check]) -> Column:
    def run_check(rule_id: int, value_json: str | None) -> tuple[str, str] | None:
        if value_json is None:
            return None
        try:
            is_valid, reason = checks[rule_id](json.loads(value_json))
        except Exception as error:
            return "check_error", f"The check raised {error!r}"
        return (
            None
            if is_valid
            else ("rejected", str(reason or "The check rejected the value"))
        )

    @arrow_udf("struct<code:string,message:string>")
    def run_checks_udf(rule_ids: pa.Array, values: pa.Array) -> pa.Array:
        errors = map(cache(run_check), rule_ids.to_pylist(), values.to_pylist())
        return pa.array(list(errors), _ARROW_ERROR_TYPE)

    return run_checks_udf("rule_id", when(_needs_custom_check(checks), col("checked")))


def _with_check_error(results: DataFrame, error: Column) -> DataFrame:
    return results.withColumn("objection", error).withColumns(
        {
            "error_code": coalesce("error_code", "objection.code"),
            "error_message": coalesce("error_message", "objection.message"),
        }
    )


def _select_output_columns(
    results: DataFrame, input_columns: Sequence[str]
) -> DataFrame:
    return results.select(
        *input_columns,
        "rule_id",
        "rule_key",
        col("error_code").isNull().alias("is_valid"),
        "error_code",
        "error_message",
        "checked_number",
        "broken_bound",
    )
