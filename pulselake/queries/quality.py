"""Data quality queries: validation results, metrics, recommendations, constraints and coverage."""

from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    format_string,
    lit,
    when,
)

from pulselake.functions import json_values
from pulselake.jobs import quality as quality_jobs
from pulselake.operators import constraints, coverage, quality, scans, validation
from pulselake.plans.reuse import new_scratch_path
from pulselake.queries import DateRange, resolve_as_of, resolve_report_dates
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import (
    FEED_ERROR_COUNTS,
    OBSERVATION_FEED,
    OBSERVATIONS,
    USERS,
    VALIDATION_RULES,
)
from pulselake.streaming.runner import replay_as_stream
from pulselake.streaming.validation import start_feed_validation
from pulselake.vocabulary import OBSERVATION_KEY

_SCORE_COLUMNS = ("total_records", "valid_records", "invalid_records")
_RATE_COLUMNS = ("validity_rate", "data_completeness")


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every observation against the default rules."""
    results = validation.validate(Snapshot(spark, data_dir).observations())
    return results.select(
        *OBSERVATION_KEY, "rule_key", "is_valid", "error_code", "checked_number"
    )


def validate_with_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate observations against the site-specific rule table, for the data types it covers."""
    snapshot = Snapshot(spark, data_dir)
    rules = snapshot.read(VALIDATION_RULES)
    results = validation.validate_by_table(snapshot.observations(), rules)
    return results.select(*OBSERVATION_KEY, "rule_id", "error_code")


def is_plausible_pulse(value: Any) -> tuple[bool, str | None]:
    """Check that a pulse is a whole number in [35, 200]; raise ``TypeError`` if non-numeric."""
    if isinstance(value, bool) or not isinstance(value, int | float):
        raise TypeError(f"a pulse must be a number, not {type(value).__name__}")
    if 35 <= value <= 200 and value % 1 == 0:
        return True, None
    return False, f"{value} is not a whole number from 35 through 200"


def pulse_objection(value: Column) -> Column:
    """Build the column expression equivalent of :func:`is_plausible_pulse`."""
    pulse = json_values.number(value)
    type_message = format_string(
        "A pulse must be a number, not a JSON %s", json_values.kind(value)
    )
    range_message = format_string("%s is not a whole number from 35 through 200", value)
    return when(pulse.isNull(), validation.check_error(type_message)).when(
        ~pulse.between(35, 200) | (pulse % 1 != 0),
        validation.build_rejection(range_message),
    )


def validate_custom_check(
    spark: SparkSession, data_dir: str, check: validation.Check = is_plausible_pulse
) -> DataFrame:
    """Validate every intraday heart rate reading with a custom ``check`` function."""
    rule = validation.Rule("heart_rate", "heartRate", is_required=False, check=check)
    return _validate_with_rule(spark, data_dir, rule)


def validate_column_check(
    spark: SparkSession, data_dir: str, check: validation.ColumnCheck = pulse_objection
) -> DataFrame:
    """Validate like :func:`validate_custom_check`, with a column expression that runs in the JVM."""
    rule = validation.Rule(
        "heart_rate", "heartRate", is_required=False, column_check=check
    )
    return _validate_with_rule(spark, data_dir, rule)


def validation_errors(
    spark: SparkSession, data_dir: str, dates: DateRange | None = None
) -> DataFrame:
    """Return the date range's invalid observations and errors; flag the first five for preview."""
    return quality.errors_with_preview(
        _validate_date_range(spark, data_dir, dates)
    ).select(
        *OBSERVATION_KEY,
        "value_json",
        "error_code",
        "checked_number",
        "broken_bound",
        "error_message",
        "in_preview",
    )


def validation_type_stats(
    spark: SparkSession, data_dir: str, dates: DateRange | None = None
) -> DataFrame:
    """Return valid and invalid record counts, the error rate and metric names per data type."""
    return quality.type_statistics(
        quality.record_counts(_validate_date_range(spark, data_dir, dates))
    )


def quality_metrics(
    spark: SparkSession, data_dir: str, dates: DateRange | None = None
) -> DataFrame:
    """Return validity and completeness metrics for each registered user."""
    return _compute_user_scores(spark, data_dir, dates).select(
        "user_id", *_SCORE_COLUMNS, *_RATE_COLUMNS
    )


def quality_recommendations(
    spark: SparkSession, data_dir: str, dates: DateRange | None = None
) -> DataFrame:
    """Return ordered data quality recommendations for each registered user."""
    dates = dates or resolve_report_dates(spark, data_dir)
    scores = _compute_user_scores(spark, data_dir, dates)
    return quality.build_recommendations(
        scores, validation.get_types_with_rules(), dates, by=["user_id"]
    )


def overall_recommendations(
    spark: SparkSession, data_dir: str, dates: DateRange | None = None
) -> DataFrame:
    """Return recommendations across all users, as they appear in the quality report."""
    dates = dates or resolve_report_dates(spark, data_dir)
    type_stats = validation_type_stats(spark, data_dir, dates)
    types_with_rules = validation.get_types_with_rules()
    return quality.build_recommendations(
        quality.overall_scores(type_stats, types_with_rules), types_with_rules, dates
    )


def write_quality_report(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange | None = None,
    user_id: int | None = None,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the JSON quality report and read back its summary and error count."""
    as_of = as_of or resolve_as_of(spark, data_dir)
    dates = dates or resolve_report_dates(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    observations = Snapshot(spark, data_dir).observations()
    quality_jobs.write_quality_report(observations, *dates, output_dir, as_of, user_id)
    errors = quality_jobs.read_report_part(spark, output_dir, "errors")
    return quality_jobs.read_report_part(spark, output_dir, "summary").select(
        "start_date",
        "end_date",
        *_SCORE_COLUMNS,
        array_join("data_types_found", ",").alias("data_types_found"),
        *_RATE_COLUMNS,
        errors.select(count("*")).scalar().alias("error_rows"),
    )


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed through the validator and return the daily error counts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    feed = replay_as_stream(snapshot.read(OBSERVATION_FEED), OBSERVATION_FEED)
    start_feed_validation(feed, warehouse).awaitTermination()
    counts = warehouse.open(FEED_ERROR_COUNTS)
    return counts.select(*FEED_ERROR_COUNTS.columns).drop("batch_id")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows that violate a not-null, length, user foreign key or unique constraint."""
    snapshot = Snapshot(spark, data_dir)
    return constraints.find_violations(
        snapshot.read(OBSERVATION_FEED), snapshot.read(USERS)
    )


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps per user and validated data type, as candidates for backfill."""
    return coverage.find_gaps(
        Snapshot(spark, data_dir).read(OBSERVATIONS), validation.get_types_with_rules()
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active user counts per data type."""
    return coverage.estimate_active_users(Snapshot(spark, data_dir).read(OBSERVATIONS))


def _validate_with_rule(
    spark: SparkSession, data_dir: str, rule: validation.Rule
) -> DataFrame:
    observations = scans.filter_matching(
        Snapshot(spark, data_dir).observations(), data_type=rule.data_type
    )
    readings = observations.filter(col("metric_name").contains(rule.rule_key))
    return validation.validate(readings, [rule]).select(
        "user_id",
        "ts",
        "metric_name",
        coalesce("error_code", lit("valid")).alias("outcome"),
        col("error_message").alias("message"),
    )


def _validate_date_range(
    spark: SparkSession, data_dir: str, dates: DateRange | None
) -> DataFrame:
    dates = dates or resolve_report_dates(spark, data_dir)
    return validation.validate(
        scans.filter_date_range(Snapshot(spark, data_dir).observations(), *dates)
    )


def _compute_user_scores(
    spark: SparkSession, data_dir: str, dates: DateRange | None
) -> DataFrame:
    users = Snapshot(spark, data_dir).read(USERS)
    return quality.user_scores(
        _validate_date_range(spark, data_dir, dates),
        users,
        validation.get_types_with_rules(),
    )
