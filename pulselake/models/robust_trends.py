"""Linear trends that are robust to outliers, such as faulty readings or days of illness."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    datediff,
    lit,
    size,
    sort_array,
    struct,
)

from pulselake.functions.statistics import ZERO_TOLERANCE
from pulselake.operators.ranges import filter_trailing_days
from pulselake.vocabulary import MAX_RANGE_DAYS

# Huber's tuning constant: 95 percent as efficient as least squares under normal noise.
HUBER_CONSTANT = 1.345

MAX_ITERATIONS = 500

_TOLERANCE = 1e-9
_FIT_COLUMNS = {
    "threshold": "double",
    "intercept": "double",
    "slope": "double",
    "huber_loss": "double",
    "has_converged": "boolean",
}


def huber_trends(
    metrics_df: DataFrame,
    end_date: date,
    days: int = MAX_RANGE_DAYS,
    min_days: int = 10,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a Huber regression over calendar days for each user and metric.

    The loss is quadratic up to ``threshold``, which is derived from the least-squares residuals,
    and linear beyond it. Day 0 is ``days`` before ``end_date``, so each series is collected into
    one row of at most ``days + 1`` points. If a fit does not converge within ``max_iterations``,
    ``has_converged`` is false and the best fit so far is returned.
    """

    @arrow_udf(", ".join(f"{column} {dtype}" for column, dtype in _FIT_COLUMNS.items()))
    def fit(series: pa.Array) -> pa.Array:
        x, y = (field.to_numpy() for field in series.flatten().flatten())
        results = fit_huber_lines(
            x, y, series.value_lengths().to_numpy(), max_iterations
        )
        return pa.StructArray.from_arrays(results, list(_FIT_COLUMNS))

    day_index = datediff("metric_date", lit(end_date - timedelta(days=days))).cast(
        "double"
    )
    group_keys = ("user_id", "metric_name")
    return (
        filter_trailing_days(metrics_df, end_date, days)
        .groupBy(*group_keys)
        .agg(
            sort_array(collect_list(struct(day_index, "metric_value"))).alias("points")
        )
        .filter(size("points") >= min_days)
        .select(
            *group_keys, size("points").alias("day_count"), fit("points").alias("line")
        )
        .select(*group_keys, "day_count", "line.*")
    )


def fit_huber_lines(
    x: np.ndarray,
    y: np.ndarray,
    lengths: np.ndarray,
    max_iterations: int = MAX_ITERATIONS,
) -> list[np.ndarray]:
    """Fit all series in a batch using vectorised iteratively reweighted least squares (IRLS).

    ``x`` and ``y`` hold the concatenated series. Returns the threshold, intercept, slope, loss
    and convergence flag for each series.
    """
    series_idx = np.repeat(np.arange(len(lengths)), lengths)

    def group_sum(values: np.ndarray) -> np.ndarray:
        return np.bincount(series_idx, values, len(lengths))

    def fit_weighted_line(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x_mean = group_sum(w * x) / group_sum(w)
        y_mean = group_sum(w * y) / group_sum(w)
        dx = x - x_mean[series_idx]
        slope = group_sum(w * dx * (y - y_mean[series_idx])) / group_sum(w * dx * dx)
        return y_mean - slope * x_mean, slope

    def compute_abs_residuals(intercept: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.abs(y - intercept[series_idx] - slope[series_idx] * x)

    weights = np.ones_like(x)
    params = fit_weighted_line(weights)
    threshold = HUBER_CONSTANT * np.sqrt(
        group_sum(compute_abs_residuals(*params) ** 2) / lengths
    )
    threshold[threshold < ZERO_TOLERANCE] = 0
    delta = threshold[series_idx]
    for iteration in range(max_iterations + 1):
        residuals = compute_abs_residuals(*params)
        new_weights = np.divide(
            delta,
            residuals,
            out=np.ones_like(x),
            where=(residuals > delta) & (delta > 0),
        )
        # Freeze the weights of converged series so results do not depend on the rest of the batch.
        not_converged = group_sum(np.abs(new_weights - weights)) > _TOLERANCE
        if iteration == max_iterations or not not_converged.any():
            break
        weights = np.where(not_converged[series_idx], new_weights, weights)
        params = fit_weighted_line(weights)
    clipped = np.minimum(residuals, delta)
    return [
        threshold,
        *params,
        group_sum(clipped * (residuals - clipped / 2)),
        ~not_converged,
    ]
