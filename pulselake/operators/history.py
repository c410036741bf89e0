"""Rolling means and anomaly detection over each user's daily metrics.

Each window partition holds one row per date for one user and metric, which bounds its size.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col, count, stddev_samp, try_divide, unix_date

from pulselake.functions.statistics import exceeds
from pulselake.vocabulary import RANGE_DAYS, SUMMARISED_METRICS


def rolling_means(daily_metrics: DataFrame) -> DataFrame:
    """Compute trailing week, month and quarter means for each recorded day."""
    rolling_columns = []
    for range_name, days in RANGE_DAYS.items():
        window = _calendar_window(-days, 0)
        rolling_columns.append(
            count("*").over(window).cast("int").alias(f"{range_name}_days")
        )
        rolling_columns.append(
            avg("metric_value").over(window).alias(f"{range_name}_avg")
        )
    return daily_metrics.filter(col("metric_name").isin(*SUMMARISED_METRICS)).select(
        "user_id", "metric_name", col("metric_date").alias("end_date"), *rolling_columns
    )


def detect_anomalies(
    daily_metrics: DataFrame,
    baseline_days: int = 30,
    min_days: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return values more than ``z_threshold`` standard deviations from the preceding days' mean."""
    baseline_window = _calendar_window(-baseline_days, -1)
    value = col("metric_value")
    with_baseline = daily_metrics.select(
        "user_id",
        "metric_name",
        "metric_date",
        "metric_value",
        count("*").over(baseline_window).cast("int").alias("baseline_days"),
        avg(value).over(baseline_window).alias("baseline_avg"),
        stddev_samp(value).over(baseline_window).alias("baseline_stddev"),
    )
    # A window of equal values has a standard deviation of exactly zero, so the z-score is null.
    z_score = try_divide(value - col("baseline_avg"), col("baseline_stddev"))
    return with_baseline.withColumn("z_score", z_score).filter(
        (col("baseline_days") >= min_days) & exceeds(col("z_score"), z_threshold)
    )


def _calendar_window(start_offset: int, end_offset: int) -> WindowSpec:
    window = Window.partitionBy("user_id", "metric_name").orderBy(
        unix_date("metric_date")
    )
    return window.rangeBetween(start_offset, end_offset)
