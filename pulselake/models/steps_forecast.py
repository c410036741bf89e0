"""Forecast daily steps from each user's recent level and weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from pulselake.functions.columns import clamp

# Half-life of the exponential decay that weights each day in a user's level.
HALF_LIFE_DAYS = 28

# Prior weight, in days, that shrinks a user's weekday and weekend levels to their overall level.
PRIOR_DAYS = 4


def forecast_steps(
    metrics_df: DataFrame, as_of_date: date, horizon_days: int = 7, min_days: int = 14
) -> DataFrame:
    """Forecast steps for the days after ``as_of_date`` and join actuals where available.

    Each prediction is the population's day-of-week factor times the user's weekday or weekend
    level. Data after ``as_of_date`` is not used for predictions.
    """
    steps = metrics_df.filter(col("metric_name") == "steps")
    history = steps.filter(col("metric_date") <= as_of_date)
    factors = _weekday_factors(history)

    metric_date = col("metric_date")
    value = col("metric_value")
    factor = coalesce("factor", lit(1.0))
    is_weekend = weekday(metric_date) >= 5
    weight = F.pow(0.5, datediff(lit(as_of_date), metric_date) / HALF_LIFE_DAYS)
    prior = coalesce(
        try_divide(F.sum(weight * value), F.sum(weight * factor)), avg(value)
    )

    def estimate_level(condition: Column) -> Column:
        masked_weight = when(condition, weight).otherwise(0.0)
        total_weight = F.sum(masked_weight * factor) + PRIOR_DAYS
        return (F.sum(masked_weight * value) + PRIOR_DAYS * prior) / total_weight

    def with_weekday_factor(df: DataFrame) -> DataFrame:
        return df.withColumn("weekday", weekday(metric_date)).join(
            factors, "weekday", "left"
        )

    horizon_df = (
        with_weekday_factor(history)
        .groupBy("user_id")
        .agg(
            count("*").alias("days"),
            avg(value).alias("history_avg"),
            estimate_level(is_weekend).alias("weekend_level"),
            estimate_level(~is_weekend).alias("weekday_level"),
        )
        .filter(col("days") >= min_days)
        .withColumn("days_ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("metric_date", date_add(lit(as_of_date), "days_ahead"))
    )
    user_level = when(is_weekend, col("weekend_level")).otherwise(col("weekday_level"))
    return (
        with_weekday_factor(horizon_df)
        .join(
            steps.filter(metric_date > as_of_date), ["user_id", "metric_date"], "left"
        )
        .select(
            "user_id",
            metric_date.alias("forecast_date"),
            "history_avg",
            value.alias("actual_steps"),
            greatest(user_level * factor, lit(0.0)).alias("predicted_steps"),
        )
    )


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Return mean steps per day of the week relative to the overall mean (at most seven rows)."""
    overall_mean = history.select(avg("metric_value")).scalar()
    weekday_means = history.groupBy(weekday("metric_date").alias("weekday")).agg(
        avg("metric_value").alias("mean")
    )
    factor = clamp(try_divide(col("mean"), overall_mean), 0.1, 10.0)
    return broadcast(weekday_means.select("weekday", factor.alias("factor")))
