"""Load the two dimension tables: users and the metric catalog."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, length, lit, struct

from pulselake.jobs import torn_lines
from pulselake.plans.ordering import with_surrogate_ids
from pulselake.sources.tables import METRIC_CATALOG, USERS
from pulselake.sources.warehouse import Warehouse

MAX_EMAIL_LENGTH = 255

# The standard catalog entries: name, display name, description, unit, data type and chart type.
STANDARD_METRICS = (
    ("avg_steps", "Steps", "Mean steps per day", "steps", "integer", "line"),
    (
        "avg_heart_rate",
        "Heart rate",
        "Mean of the daily heart rates",
        "bpm",
        "float",
        "line",
    ),
    (
        "avg_stress",
        "Stress",
        "Mean of the daily stress levels",
        "score",
        "float",
        "line",
    ),
    ("avg_hrv", "HRV", "Mean nightly heart-rate variability", "ms", "float", "line"),
    (
        "avg_rhr",
        "Resting heart rate",
        "Mean heart rate at rest",
        "bpm",
        "float",
        "line",
    ),
    (
        "avg_sleep_duration",
        "Sleep",
        "Mean time asleep per night",
        "hours",
        "float",
        "bar",
    ),
    (
        "avg_body_battery",
        "Body battery",
        "Mean energy reserve",
        "score",
        "float",
        "line",
    ),
    ("avg_spo2", "Blood oxygen", "Mean oxygen saturation", "%", "float", "line"),
    (
        "total_active_time",
        "Active time",
        "Time spent moving",
        "minutes",
        "integer",
        "bar",
    ),
    (
        "recovery_score",
        "Recovery",
        "How well rested, from 0 to 100",
        "score",
        "float",
        "gauge",
    ),
    (
        "training_load",
        "Training load",
        "Weighted minutes per week",
        "score",
        "float",
        "line",
    ),
    (
        "fitness_trend",
        "Fitness trend",
        "Change in heart fitness",
        "score",
        "float",
        "line",
    ),
)


def register_users(warehouse: Warehouse, signups: DataFrame, now: datetime) -> None:
    """Register each new email within the length limit. Emails are not normalized."""
    users = warehouse.open(USERS)
    well_formed = torn_lines.quarantine_malformed_lines(warehouse, signups)
    emails = (
        well_formed.select("email")
        .filter(length("email") <= MAX_EMAIL_LENGTH)
        .distinct()
    )
    new_users = with_surrogate_ids(
        emails.join(users, "email", "left_anti"), "email", "user_id", users
    )
    warehouse.append(USERS, new_users.withColumn("created_at", lit(now)))


def seed_metric_catalog(warehouse: Warehouse) -> None:
    """Insert any missing standard metrics into the catalog, preserving manual edits."""
    entries = array(*[struct(*map(lit, entry)) for entry in STANDARD_METRICS])
    standard_metrics = warehouse.spark.tvf.inline(entries).toDF(*METRIC_CATALOG.columns)
    warehouse.insert_missing(METRIC_CATALOG, standard_metrics)
