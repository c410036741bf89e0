"""Predict the device's nightly heart rate variability (HRV) status from the overnight reading.

HRV baselines vary between users, so the feature is the ratio of the night's reading to the user's
median. The classifier is a Parzen window over that ratio: each labelled night adds a weighted vote
for its status, and the weight decays with distance from its bin. Training is a single aggregation
that produces a few hundred counts, regardless of the number of users.
"""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    percentile,
    try_divide,
    when,
)

from pulselake.functions import json_values
from pulselake.functions.columns import clamp, lookup
from pulselake.operators.daily import collapse_daily
from pulselake.plans.reuse import checkpointed
from pulselake.vocabulary import HRV_STATUS_CODES

_READING_NAME = "sleep.avgOvernightHrv"
_STATUS_NAME = "sleep.hrvStatus"

# Bin ratios from 0 to 2 with a bin width of 0.02.
_MAX_RATIO = 2.0
_BINS_PER_UNIT = 50
_BIN_COUNT = int(_MAX_RATIO * _BINS_PER_UNIT) + 1

# Factor applied to a vote's weight for each bin of distance.
_VOTE_DECAY = 0.4
_DEFAULT_STATUS = "BALANCED"


def classify_nights(observations: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled nights before ``cutoff`` and predict every night on or after it."""
    features_df = checkpointed(build_nightly_features(observations))
    is_training = col("obs_date") < cutoff
    status_by_bin = lit(fit(features_df.filter(is_training)))
    return features_df.filter(~is_training).select(
        "user_id",
        "obs_date",
        "overnight_hrv",
        "actual_status",
        status_by_bin[col("bin")].alias("predicted_status"),
    )


def build_nightly_features(observations: DataFrame) -> DataFrame:
    """Return each night's reading, ratio ``bin`` and device status (null if missing or unknown)."""
    metric_name = col("metric_name")
    hrv_df = observations.filter(
        (col("data_type") == "sleep") & metric_name.isin(_READING_NAME, _STATUS_NAME)
    )
    reading = json_values.number(col("members")["avgOvernightHrv"])
    status = lookup(
        {f'"{name}"': name for name in HRV_STATUS_CODES}, col("members")["hrvStatus"]
    )
    median = percentile("overnight_hrv", 0.5).over(Window.partitionBy("user_id"))
    ratio = clamp(
        coalesce(try_divide("overnight_hrv", median), lit(1.0)), 0.0, _MAX_RATIO
    )
    return (
        collapse_daily(hrv_df)
        .withColumn("members", json_values.reading_members())
        .groupBy("user_id", col("metric_date").alias("obs_date"))
        .agg(
            F.max(when(metric_name == _READING_NAME, reading)).alias("overnight_hrv"),
            F.max(when(metric_name == _STATUS_NAME, status)).alias("actual_status"),
        )
        .filter(col("overnight_hrv").isNotNull())
        .withColumn("bin", floor(ratio * _BINS_PER_UNIT).cast("int"))
    )


def fit(training_nights: DataFrame) -> list[str]:
    """Fit the classifier and return the predicted status for each bin."""
    labelled_df = training_nights.filter(col("actual_status").isNotNull())
    counts = sorted(labelled_df.groupBy("bin", "actual_status").count().collect())

    def predict_status(target_bin: int) -> str:
        votes = Counter({_DEFAULT_STATUS: 0.0})
        for source_bin, status, count in counts:
            votes[status] += count * _VOTE_DECAY ** abs(source_bin - target_bin)
        return max(votes, key=votes.get)

    return [predict_status(target_bin) for target_bin in range(_BIN_COUNT)]
