"""Segment users into health profiles by mean steps, resting heart rate and sleep duration."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
)

from pulselake.operators.ranges import pivot_metrics
from pulselake.plans.reuse import checkpointed

PROFILE_METRICS = ("steps", "resting_hr", "sleep_duration")
_FEATURES = tuple(f"avg_{metric}" for metric in PROFILE_METRICS)

_MIN_PARTITIONS = 4
_USERS_PER_PARTITION = 500_000
_DECIMALS = 9


def segment_users(metrics_df: DataFrame, k: int = 4) -> DataFrame:
    """Cluster users on their standardised means with k-means.

    Segments are numbered from 1 by ascending steps; ``distance`` is a user's Euclidean distance
    to their segment's centroid, in standard deviations.
    """
    profiles = checkpointed(
        pivot_metrics(metrics_df, ["user_id"], PROFILE_METRICS)
        .dropna()
        .toDF("user_id", *_FEATURES)
    )
    stats = profiles.agg(
        count("*").alias("users"),
        *[array(avg(name), stddev_pop(name)).alias(name) for name in _FEATURES],
    ).first()
    if stats["users"] == 0 or all(_is_constant(*stats[name]) for name in _FEATURES):
        return profiles.withColumns({"segment": lit(1), "distance": lit(0.0)})

    z_scores = array(*[_standardise(name, *stats[name]) for name in _FEATURES])
    features_df = profiles.withColumns(
        {"point": z_scores, "features": array_to_vector(z_scores)}
    )

    # K-means samples initial centroids per partition, so the layout must be deterministic.
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(stats["users"] / _USERS_PER_PARTITION)
    )
    training_df = features_df.repartition(
        num_partitions, "user_id"
    ).sortWithinPartitions("user_id")
    model = KMeans(k=k, seed=1, initSteps=k, maxIter=100, tol=1e-3).fit(training_df)
    predictions = model.transform(features_df)

    dims = range(len(_FEATURES))
    centroid = struct(
        array(*[avg(col("point")[i]) for i in dims]).alias("at"), "prediction"
    )
    centroids = (
        predictions.groupBy("prediction")
        .agg(centroid.alias("centre"))
        .agg(sort_array(collect_list("centre")).alias("centres"))
        .select(posexplode("centres").alias("position", "centre"))
        .select((col("position") + 1).alias("segment"), "centre.*")
    )
    distance = sqrt(sum((col("point")[i] - col("at")[i]) ** 2 for i in dims))
    labelled_df = predictions.join(broadcast(centroids), "prediction")
    return labelled_df.select(
        "user_id", *_FEATURES, "segment", distance.alias("distance")
    )


def _is_constant(mean: float, stddev: float) -> bool:
    return stddev <= abs(mean) * 1e-12


def _standardise(name: str, mean: float, stddev: float) -> Column:
    """Return the z-score, rounded so that floating-point error cannot affect the clustering."""
    if _is_constant(mean, stddev):
        return lit(0.0)
    return F.round((col(name) - mean) / stddev, _DECIMALS)
