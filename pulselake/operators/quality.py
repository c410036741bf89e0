"""Quality metrics, errors and recommendations from validation results; see :mod:`.validation`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pulselake.functions.columns import array_or_empty
from pulselake.functions.statistics import percent
from pulselake.plans.reuse import checkpointed

# Percentage thresholds that trigger a recommendation.
MIN_VALIDITY_RATE = 95
MAX_ERROR_RATE = 10

_RECOMMENDATION_MESSAGES = {
    "low_validity": (
        f"Under {MIN_VALIDITY_RATE}% of the records are valid; look for a pattern in the errors."
    ),
    "missing_types": "No records arrived for:",
    "high_error_rate": f"Over {MAX_ERROR_RATE}% of the records are invalid; check the device for:",
    "few_records": "There are fewer records than days; consider a backfill of:",
    "all_clear": "Nothing needs attention.",
}

PREVIEW_ROWS = 5
_PREVIEW_ORDER = ["data_type", "ts", "user_id", "metric_name"]


def errors_with_preview(validation_results: DataFrame) -> DataFrame:
    """Return all invalid rows, with ``in_preview`` flagging those shown in the summary preview."""
    errors = checkpointed(validation_results.filter(~col("is_valid")))
    preview = (
        errors.select(*_PREVIEW_ORDER).orderBy(*_PREVIEW_ORDER).limit(PREVIEW_ROWS)
    )
    preview_flags = broadcast(preview.withColumn("shown", lit(True)))
    flagged = errors.join(preview_flags, _PREVIEW_ORDER, "left")
    return flagged.select(*errors.columns, col("shown").isNotNull().alias("in_preview"))


def record_counts(validation_results: DataFrame, by: str = "metric_name") -> DataFrame:
    """Count ``total_records`` and ``invalid_records`` per data type and ``by`` column."""
    return validation_results.groupBy("data_type", by).agg(
        count("*").alias("total_records"),
        count("error_code").alias("invalid_records"),
    )


def record_counts_from_errors(observations: DataFrame, errors: DataFrame) -> DataFrame:
    """Compute :func:`record_counts` from raw observations and their known validation errors."""
    join_keys = ["data_type", "metric_name"]
    totals = observations.groupBy(*join_keys).agg(count("*").alias("total_records"))
    invalid = errors.groupBy(*join_keys).agg(count("*").alias("invalid_records"))
    return totals.join(invalid, join_keys, "left").fillna(0, ["invalid_records"])


def type_statistics(counts: DataFrame) -> DataFrame:
    """Aggregate per-metric counts into totals, error rate and metric names per data type."""
    total = F.sum("total_records")
    invalid = F.sum("invalid_records")
    return counts.groupBy("data_type").agg(
        total.alias("total_records"),
        (total - invalid).alias("valid_records"),
        invalid.alias("invalid_records"),
        percent(invalid, total).alias("error_rate"),
        count("*").cast("int").alias("metric_count"),
        array_join(sort_array(collect_list("metric_name")), ",").alias("metrics_found"),
    )


def overall_scores(counts: DataFrame, types_with_rules: Sequence[str]) -> DataFrame:
    """Return one row of validity and completeness from per-type counts, even for empty input."""
    types_found = sort_array(collect_list("data_type")).alias("data_types_found")
    return _with_scores(
        counts.agg(*_totals(types_with_rules), types_found), types_with_rules
    )


def user_scores(
    validation_results: DataFrame, users: DataFrame, types_with_rules: Sequence[str]
) -> DataFrame:
    """Compute validity and completeness per registered user, with zeros for users without rows."""
    totals = (
        record_counts(validation_results, by="user_id")
        .groupBy("user_id")
        .agg(*_totals(types_with_rules))
    )
    return _with_scores(
        users.select("user_id").join(totals, "user_id", "left"), types_with_rules
    )


def build_recommendations(
    scores: DataFrame,
    types_with_rules: Sequence[str],
    date_range: tuple[date, date],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ordered findings per score row over ``date_range``, or one ``all_clear`` if none."""
    day_count = (date_range[1] - date_range[0]).days + 1
    validity = col("validity_rate")
    completeness = col("data_completeness")
    missing_types = array_join(
        array_except(lit(sorted(types_with_rules)), "ruled.data_type"), ","
    )
    overall_findings = array(
        when(
            validity < MIN_VALIDITY_RATE,
            _build_finding("low_validity", figure=validity),
        ),
        when(
            completeness < 100,
            _build_finding("missing_types", missing_types, completeness),
        ),
    )

    def check_error_rate(counts: Column) -> Column:
        rate = percent(counts["invalid_records"], counts["total_records"])
        return when(
            rate > MAX_ERROR_RATE,
            _build_finding("high_error_rate", counts["data_type"], rate),
        )

    def check_record_count(counts: Column) -> Column:
        total = counts["total_records"]
        return when(
            total < day_count, _build_finding("few_records", counts["data_type"], total)
        )

    findings = array_compact(
        concat(
            overall_findings,
            transform("ruled", check_error_rate),
            transform("ruled", check_record_count),
        )
    )
    return (
        scores.select(*by, posexplode_outer(findings).alias("position", "finding"))
        .withColumn("ordinal", coalesce("position", lit(0)) + 1)
        .withColumn("finding", coalesce("finding", _build_finding("all_clear")))
        .select(*by, "ordinal", "finding.*")
    )


def _totals(types_with_rules: Sequence[str]) -> list[Column]:
    """Build count aggregates. ``ruled`` has one entry per type with rules; others have no findings."""
    counts = struct("data_type", "total_records", "invalid_records")
    counts_with_rules = when(col("data_type").isin(*types_with_rules), counts)
    return [
        F.sum("total_records").alias("total_records"),
        F.sum("invalid_records").alias("invalid_records"),
        sort_array(collect_list(counts_with_rules)).alias("ruled"),
    ]


def _with_scores(totals: DataFrame, types_with_rules: Sequence[str]) -> DataFrame:
    valid_count = col("total_records") - col("invalid_records")
    filled = totals.fillna(0, ["total_records", "invalid_records"])
    return filled.withColumn("ruled", array_or_empty(col("ruled"))).withColumns(
        {
            "valid_records": valid_count,
            "validity_rate": percent(valid_count, col("total_records")),
            "data_completeness": percent(size("ruled"), lit(len(types_with_rules))),
        }
    )


def _build_finding(
    kind: str, subject: Column | None = None, figure: Column | None = None
) -> Column:
    subject = lit(subject).cast("string")
    return struct(
        lit(kind).alias("kind"),
        subject.alias("subject"),
        lit(figure).cast("double").alias("figure"),
        concat_ws(" ", lit(_RECOMMENDATION_MESSAGES[kind]), subject).alias("message"),
    )
