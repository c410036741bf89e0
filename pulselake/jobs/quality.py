"""Write validation outputs: the JSON quality report, validated daily metrics and a quarantine."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from pulselake.operators import daily, quality, scans, validation
from pulselake.plans.concurrency import run_concurrently
from pulselake.plans.reuse import checkpointed
from pulselake.sources.editions import get_current_edition_path, new_edition
from pulselake.sources.landing import JSON_WRITE_OPTIONS
from pulselake.sources.tables import QUARANTINE, VALIDATED_DAILY_METRICS
from pulselake.sources.warehouse import Warehouse
from pulselake.vocabulary import OBSERVATION_KEY

# Schema of each part of a quality report. Each part is written as a JSON Lines directory.
REPORT_PARTS = {
    "summary": (
        "start_date date, end_date date, user_id bigint, validation_time timestamp,"
        " total_records bigint, valid_records bigint, invalid_records bigint,"
        " data_types_found array<string>, validity_rate double, data_completeness double"
    ),
    "data_type_stats": (
        "data_type string, total_records bigint, valid_records bigint, invalid_records bigint,"
        " error_rate double, metric_count int, metrics_found string"
    ),
    "errors": QUARANTINE.schema,
    "recommendations": "ordinal int, kind string, subject string, figure double, message string",
}


def write_quality_report(
    observations: DataFrame,
    start_date: date,
    end_date: date,
    report_dir: str,
    now: datetime,
    user_id: int | None = None,
) -> None:
    """Validate a UTC date range, for one user or all, and publish the report in ``report_dir``."""
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before its start on {start_date}"
        )
    filtered = scans.filter_matching(
        scans.filter_date_range(observations, start_date, end_date), user_id=user_id
    )
    types_with_rules = validation.get_types_with_rules()
    errors = checkpointed(_get_invalid_rows(filtered))
    type_stats = checkpointed(
        quality.type_statistics(quality.record_counts_from_errors(filtered, errors))
    )
    scores = quality.overall_scores(type_stats, types_with_rules)
    parameters = {
        "start_date": lit(start_date),
        "end_date": lit(end_date),
        "user_id": lit(user_id).cast("bigint"),
        "validation_time": lit(now),
    }
    parts = {
        "summary": scores.drop("ruled").withColumns(parameters),
        "data_type_stats": type_stats,
        "errors": errors,
        "recommendations": quality.build_recommendations(
            scores, types_with_rules, (start_date, end_date)
        ),
    }
    spark = observations.sparkSession
    with new_edition(spark, report_dir) as edition_path:
        writes = [
            partial(_write_json, df, f"{edition_path}/{name}")
            for name, df in parts.items()
        ]
        run_concurrently(spark, writes)


def read_report_part(spark: SparkSession, report_dir: str, name: str) -> DataFrame:
    """Read one of the :data:`REPORT_PARTS` from the report published in ``report_dir``."""
    path = f"{get_current_edition_path(spark, report_dir)}/{name}"
    return spark.read.json(path, REPORT_PARTS[name], mode="FAILFAST")


def write_validated_daily_metrics(
    observations: DataFrame, output_dir: str
) -> Warehouse:
    """Publish a quarantine table of invalid rows, and daily metrics computed from the valid rows.

    Rows are validated once. The few invalid ones are then anti-joined out of a second scan, which
    is cheaper than materializing a validation result for every row. Returns the published tables.
    """
    spark = observations.sparkSession
    with new_edition(spark, output_dir) as edition_path:
        warehouse = Warehouse(spark, edition_path)
        warehouse.create(QUARANTINE, _get_invalid_rows(observations))
        invalid = scans.with_obs_date(warehouse.read(QUARANTINE))
        valid = observations.join(invalid, list(OBSERVATION_KEY), "left_anti")
        rejected_counts = invalid.groupBy(
            "user_id", col("obs_date").alias("metric_date")
        ).agg(count("*").alias("rejected_rows"))
        metrics = daily.daily_metrics(valid).join(
            rejected_counts, ["user_id", "metric_date"], "left"
        )
        warehouse.create(VALIDATED_DAILY_METRICS, metrics.fillna(0, ["rejected_rows"]))
    return warehouse


def _get_invalid_rows(observations: DataFrame) -> DataFrame:
    return (
        validation.validate(observations)
        .filter(~col("is_valid"))
        .select(*QUARANTINE.columns)
    )


def _write_json(rows: DataFrame, path: str) -> None:
    rows.hint("rebalance").write.options(
        **JSON_WRITE_OPTIONS, ignoreNullFields=False
    ).json(path)
