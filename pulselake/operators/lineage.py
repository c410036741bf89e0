"""Data lineage: trace readings upstream to their source and downstream to dashboard metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    sequence,
    when,
)

from pulselake.functions.columns import lookup
from pulselake.functions.times import date_of
from pulselake.operators import insights, ranges, scans
from pulselake.operators.screening import ACCEPTED
from pulselake.plans.ordering import keep_first_per_key
from pulselake.vocabulary import (
    FROM_FEED,
    FROM_PAYLOAD,
    PERIOD_KEY,
    RANGE_DAYS,
    MAX_RANGE_DAYS,
)

# Maps each data type to the metric whose average appears on the dashboard.
METRIC_OF_TYPE = {
    "steps": "steps",
    "heart_rate": "resting_hr",
    "resting_hr": "resting_hr",
    "sleep": "sleep_duration",
    "stress": "avg_stress",
    "hrv": "avg_hrv",
}

_METRIC_KEY = [*PERIOD_KEY, "metric_name"]


def with_lineage(observations: DataFrame, loaded_payloads: DataFrame) -> DataFrame:
    """Add each reading's ``source`` and ``source_id``, and its payload's date and text length."""
    kind = col("delivery_kind")
    source = when(kind == FROM_FEED, "feed").when(kind == FROM_PAYLOAD, "payload")
    with_source = observations.withColumns(
        {"source": source.otherwise("original"), "source_id": col("delivery_id")}
    )
    payload_metadata = loaded_payloads.select(
        col("payload_id").alias("source_id"),
        "report_date",
        length("payload").cast("bigint").alias("raw_length"),
    )
    # Most readings may have no payload. Exclude them from the join to avoid skew on the null key.
    has_payload = col("source") == "payload"
    enriched = with_source.filter(has_payload).join(
        payload_metadata.hint("merge"), "source_id", "left"
    )
    return enriched.unionByName(
        with_source.filter(~has_payload), allowMissingColumns=True
    )


def line_outcomes(
    observations: DataFrame,
    loaded: DataFrame,
    rejected: DataFrame,
    malformed_lines: DataFrame,
) -> DataFrame:
    """Return one row per payload or malformed line seen during ingestion, with its ``outcome``.

    ``stored_rows`` counts the observations still attributed to a payload, and ``torn_text`` is the
    raw text of a malformed line. A payload that was rejected but later loaded counts as accepted.
    """
    payload_observations = observations.filter(col("delivery_kind") == FROM_PAYLOAD)
    row_counts = (
        payload_observations.groupBy("delivery_id")
        .count()
        .toDF("payload_id", "stored_rows")
    )
    accepted = loaded.select("payload_id", lit(ACCEPTED).alias("outcome"))
    still_rejected = rejected.select("payload_id", "outcome").join(
        accepted, "payload_id", "left_anti"
    )
    occurrence = explode(sequence(lit(1), "line_count"))
    quarantined = malformed_lines.select(
        lit("torn_line").alias("outcome"), "torn_text", occurrence
    )
    return (
        accepted.join(row_counts, "payload_id", "left")
        .unionByName(still_rejected, allowMissingColumns=True)
        .unionByName(
            quarantined.select("outcome", "torn_text"), allowMissingColumns=True
        )
        .fillna(0, ["stored_rows"])
    )


def diagnose_metrics(
    users: DataFrame,
    observations: DataFrame,
    detailed_metrics: DataFrame,
    user_analytics: DataFrame,
    analytics_jobs: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return per-stage record counts and a diagnosis for each user, range and dashboard average.

    The diagnosis is either ``shown`` or identifies the first stage with no data: ``no_readings``,
    ``unreadable`` (no usable values), ``not_saved`` (no stored daily values) or ``not_in_document``.
    Each stage is reduced to at most fifteen rows per user before the joins.
    """
    metric_name = explode(lit(list(dict.fromkeys(METRIC_OF_TYPE.values())))).alias(
        "metric_name"
    )
    readings = observations.filter(col("data_type").isin(*METRIC_OF_TYPE))
    derived_metrics = ranges.explode_by_range(
        ranges.daily_values(readings, as_of), as_of
    )
    stored_metrics = ranges.stored_by_range(detailed_metrics, date_of(as_of))
    dashboard_metrics = (
        insights.with_members(insights.latest_documents(user_analytics))
        .select(*PERIOD_KEY, "members", metric_name)
        .withColumn(
            "shown_value", insights.get_metric(concat(lit("avg_"), "metric_name"))
        )
    )
    stages = [
        _count_raw_rows(readings, as_of),
        derived_metrics.groupBy(_METRIC_KEY).agg(
            count("*").cast("int").alias("derived_days")
        ),
        stored_metrics.groupBy(_METRIC_KEY).agg(
            count("*").cast("int").alias("stored_days")
        ),
        dashboard_metrics.drop("members"),
    ]
    report = users.select("user_id", explode(lit(list(RANGE_DAYS))).alias("time_range"))
    report = report.select("*", metric_name)
    for stage in stages:
        report = report.join(stage.hint("merge"), _METRIC_KEY, "left")

    diagnosis = (
        when(col("shown_value").isNotNull(), "shown")
        .when(col("raw_rows") == 0, "no_readings")
        .when(col("derived_days") == 0, "unreadable")
        .when(col("stored_days") == 0, "not_saved")
        .otherwise("not_in_document")
    )
    latest_jobs = keep_first_per_key(
        analytics_jobs, ["user_id"], [desc("created_at"), desc("job_id")]
    )
    job_statuses = latest_jobs.select("user_id", col("status").alias("last_job_status"))
    return (
        report.fillna(0, ["raw_rows", "derived_days", "stored_days"])
        .withColumn("diagnosis", diagnosis)
        .join(job_statuses.hint("merge"), "user_id", "left")
    )


def _count_raw_rows(readings: DataFrame, as_of: datetime) -> DataFrame:
    counts = [
        count_if(col("ts") >= as_of - timedelta(days=days)).alias(range_name)
        for range_name, days in RANGE_DAYS.items()
    ]
    return (
        scans.filter_trailing(readings, as_of, MAX_RANGE_DAYS)
        .groupBy(
            "user_id", lookup(METRIC_OF_TYPE, col("data_type")).alias("metric_name")
        )
        .agg(*counts)
        .unpivot(["user_id", "metric_name"], list(RANGE_DAYS), "time_range", "raw_rows")
    )
