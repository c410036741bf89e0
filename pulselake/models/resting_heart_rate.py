"""Linear regression, pooled across users, of resting heart rate deviations from baseline."""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, lit, when

from pulselake.operators.ranges import pivot_metrics

TARGET = "resting_hr"
PREDICTORS = ("sleep_duration", "avg_stress", "steps")

_RANK_TOLERANCE = 1e-10


def build_daily_features(metrics_df: DataFrame, cutoff: date) -> DataFrame:
    """Return days with no missing inputs, adding per-user baselines from before ``cutoff``."""
    metrics = (TARGET, *PREDICTORS)
    daily_df = pivot_metrics(metrics_df, ["user_id", "metric_date"], metrics).dropna()
    user_window = Window.partitionBy("user_id")

    def compute_baseline(metric: str) -> Column:
        training_value = when(col("is_training"), col(metric))
        low = F.min(training_value).over(user_window)
        high = F.max(training_value).over(user_window)
        # Averaging a constant can add floating-point error, which the model would treat as signal.
        return when(low == high, low).otherwise(avg(training_value).over(user_window))

    return (
        daily_df.withColumn("is_training", col("metric_date") < cutoff)
        .withColumns(
            {f"usual_{metric}": compute_baseline(metric) for metric in metrics}
        )
        .withColumn(
            "training_days", count_if("is_training").over(user_window).cast("int")
        )
        .filter(col("training_days") > 0)
    )


def fit(features_df: DataFrame) -> dict[str, float]:
    """Fit least-squares coefficients on training days, collecting only 12 sums to the driver."""
    agg_exprs = [
        coalesce(F.sum(_centred(row) * _centred(column)), lit(0.0))
        for row in PREDICTORS
        for column in (*PREDICTORS, TARGET)
    ]
    sums = np.array(features_df.filter("is_training").agg(*agg_exprs).first()).reshape(
        len(PREDICTORS), -1
    )
    coefficients = _solve_min_norm(sums[:, :-1], sums[:, -1])
    return dict(zip(PREDICTORS, coefficients.tolist(), strict=True))


def predict(features_df: DataFrame, coefficients: Mapping[str, float]) -> DataFrame:
    """Return actual and predicted resting heart rate for days after the training period."""
    deviation = sum(
        _centred(metric) * weight for metric, weight in coefficients.items()
    )
    predicted = (col(f"usual_{TARGET}") + deviation).alias("predicted_hr")
    holdout_df = features_df.filter(~col("is_training"))
    return holdout_df.select(
        "user_id", "metric_date", "training_days", TARGET, predicted
    )


def save_coefficients(
    spark: SparkSession, coefficients: Mapping[str, float], path: str
) -> None:
    """Write the coefficients as a single JSON object to a new directory."""
    columns = [lit(weight).alias(metric) for metric, weight in coefficients.items()]
    spark.range(1, numPartitions=1).select(*columns).write.json(path)


def load(spark: SparkSession, path: str) -> dict[str, float]:
    """Read coefficients written by :func:`save_coefficients`."""
    schema = ", ".join(f"{metric} double" for metric in PREDICTORS)
    return spark.read.json(path, schema).first().asDict()


def _centred(metric: str) -> Column:
    return col(metric) - col(f"usual_{metric}")


def _solve_min_norm(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve the normal equations, returning the minimum-norm solution if they are rank-deficient.

    Rank is determined after scaling, since steps vary a million times more than hours of sleep.
    """
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    solution_basis = eigenvectors[:, is_nonzero] / scale[:, None]
    null_basis, _ = np.linalg.qr(eigenvectors[:, ~is_nonzero] / scale[:, None])
    solution = solution_basis @ (solution_basis.T @ moments / eigenvalues[is_nonzero])
    return solution - null_basis @ (null_basis.T @ solution)
