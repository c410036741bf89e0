"""Tests for fitted models against brute-force solutions and holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from pulselake.models import resting_heart_rate
from pulselake.models.hrv_status import classify_nights
from pulselake.models.robust_trends import huber_trends
from pulselake.models.segments import segment_users
from pulselake.models.steps_forecast import forecast_steps
from pulselake.operators.ranges import finite_values
from pulselake.queries import models
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import DETAILED_METRICS
from pulselake.vocabulary import HRV_STATUS_CODES
from tests.support import (
    TODAY,
    assert_same_table,
    make_daily_metrics_df,
    days_ago,
    frame,
    observations,
    collect_single_record,
    make_reading,
    collect_dicts,
    make_series_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def values(spark, awkward):
    return finite_values(Snapshot(spark, awkward).read(DETAILED_METRICS))


@pytest.fixture(scope="module")
def table(values) -> pd.DataFrame:
    return values.toPandas()


def test_huber_fits_converge_to_zero_gradient(spark, awkward, table):
    quarter_pdf = table[table["metric_date"].between(days_ago(90), TODAY)]
    grouped = quarter_pdf.groupby(["user_id", "metric_name"])
    series_by_key = {
        key: series_pdf for key, series_pdf in grouped if len(series_pdf) >= 10
    }
    fits = collect_dicts(models.robust_metric_trends(spark, awkward))
    assert len(fits) == len(series_by_key)
    for fit in fits:
        series_pdf = series_by_key[fit["user_id"], fit["metric_name"]]
        x = np.array([(day - days_ago(90)).days for day in series_pdf["metric_date"]])
        y = series_pdf["metric_value"].to_numpy()
        delta = 1.345 * np.std(y - np.polyval(np.polyfit(x, y, 1), x))
        residuals = y - fit["intercept"] - fit["slope"] * x
        loss = np.where(
            abs(residuals) <= delta,
            residuals**2 / 2,
            delta * (abs(residuals) - delta / 2),
        ).sum()
        assert (fit["threshold"], fit["huber_loss"]) == pytest.approx(
            (delta, loss), abs=1e-6
        )
        # Huber loss is convex, so a zero gradient implies a global minimum.
        clipped = residuals.clip(-delta, delta)
        assert (clipped.mean(), (clipped * x).mean()) == pytest.approx(
            (0, 0), abs=1e-6 * max(delta, 1)
        )


def test_huber_fit_reports_non_convergence_at_iteration_limit(spark):
    rows = [
        (1, "steps", days_ago(age), 900.0 if age == 2 else 1.0 * age)
        for age in range(20)
    ]
    rows += [(1, "avg_hr", days_ago(age), 60.0) for age in range(20)]
    series_df = spark.createDataFrame(
        rows, ["user_id", "metric_name", "metric_date", "metric_value"]
    )
    for iterations, has_converged in ((1, False), (500, True)):
        trends_df = huber_trends(series_df, TODAY, max_iterations=iterations)
        actual = dict(trends_df.select("metric_name", "has_converged").collect())
        assert actual == {"avg_hr": True, "steps": has_converged}


def test_segments_are_compact_ordered_and_independent_of_partitioning(
    spark, awkward, values
):
    result = models.user_segments(spark, awkward).toArrow()
    assert_same_table(segment_users(values.repartition(7)).toArrow(), result)
    users_pdf = result.to_pandas()
    features = users_pdf[["avg_steps", "avg_resting_hr", "avg_sleep_duration"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(users_pdf["segment"]).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    quartiles = pd.qcut(
        users_pdf["avg_resting_hr"].rank(method="first"), 4, labels=False
    )
    baseline_squared_errors = (
        (scaled - scaled.groupby(quartiles).transform("mean")) ** 2
    ).to_numpy()

    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids["avg_steps"].is_monotonic_increasing
    )
    assert np.allclose(
        users_pdf["distance"], distances[users_pdf.index, users_pdf["segment"] - 1]
    )
    assert (distances.argmin(axis=1) + 1 == users_pdf["segment"]).mean() >= 0.98
    assert (users_pdf["distance"] ** 2).sum() < baseline_squared_errors.sum()


@pytest.mark.parametrize("steps", [[], [5], [1] * 40 + [2, 3, 900]], ids=len)
def test_distinct_profiles_get_separate_segments_up_to_cluster_count(spark, steps):
    profiles = [
        make_series_rows(user_id, steps=[count], resting_hr=[60], sleep_duration=[7.1])
        for user_id, count in enumerate(steps)
    ]
    segments_df = segment_users(frame(spark, DETAILED_METRICS, sum(profiles, [])))
    expected = list(enumerate(sorted(set(steps)), start=1))
    assert (
        collect_sorted_tuples(segments_df.select("segment", "avg_steps").distinct())
        == expected
    )


def test_heart_rate_model_matches_direct_least_squares_fit(
    spark, awkward, table, tmp_path
):
    columns = [*resting_heart_rate.PREDICTORS, "resting_hr"]
    wide_pdf = table.set_index(["user_id", "metric_date", "metric_name"])[
        "metric_value"
    ].unstack()
    daily_pdf = wide_pdf[columns].dropna()
    is_training = daily_pdf.index.get_level_values("metric_date") < date(2025, 5, 27)
    user_means = (
        daily_pdf[is_training]
        .groupby("user_id")
        .mean()
        .reindex(daily_pdf.index, level="user_id")
    )
    centred = (daily_pdf - user_means).to_numpy()
    weights = np.linalg.lstsq(centred[is_training, :3], centred[is_training, 3])[0]
    expected = (user_means["resting_hr"] + centred[:, :3] @ weights)[
        ~is_training
    ].dropna()

    path = str(tmp_path / "model")
    result_rows = collect_dicts(
        models.resting_hr_model(spark, awkward, model_path=path)
    )
    predicted = {
        (row["user_id"], row["metric_date"]): row["predicted_hr"] for row in result_rows
    }
    assert predicted == pytest.approx(expected.to_dict())
    assert list(resting_heart_rate.load(spark, path).values()) == pytest.approx(weights)


def test_rank_deficient_fit_returns_minimum_norm_coefficients(spark):
    metrics_df = make_daily_metrics_df(
        spark,
        resting_hr=[60, 65, 75, 0],
        sleep_duration=[0.1] * 4,
        avg_stress=[1, 2, 4, 9],
        steps=[2, 4, 8, 9],
    )
    coefficients = resting_heart_rate.fit(
        resting_heart_rate.build_daily_features(metrics_df, TODAY)
    )
    assert coefficients == pytest.approx(
        {"sleep_duration": 0, "avg_stress": 1, "steps": 2}
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, awkward, values):
    result = models.steps_forecast(spark, awkward).toArrow()
    forecast_pdf = result.to_pandas()
    labelled_pdf = forecast_pdf.dropna()
    errors = (
        labelled_pdf[["predicted_steps", "history_avg"]]
        .sub(labelled_pdf["actual_steps"], axis=0)
        .abs()
    )
    assert (
        set(forecast_pdf.groupby("user_id").size()) == {7}
        and (forecast_pdf["predicted_steps"] >= 0).all()
    )
    assert len(errors) >= 100
    assert errors["predicted_steps"].mean() < 0.9 * errors["history_avg"].mean()

    history_only_df = forecast_steps(
        values.where(col("metric_date") <= days_ago(7)), days_ago(7)
    )
    assert_same_table(
        history_only_df.drop("actual_steps").toArrow(),
        result.drop_columns("actual_steps"),
    )


def test_classifier_beats_majority_baseline_without_label_leakage(spark, awkward):
    result = models.hrv_status_classifier(spark, awkward).toArrow()
    labelled_pdf = result.to_pandas().dropna()
    accuracy = (
        labelled_pdf["predicted_status"] == labelled_pdf["actual_status"]
    ).mean()
    assert set(result["predicted_status"].to_pylist()) <= set(HRV_STATUS_CODES)
    assert len(labelled_pdf) >= 200
    assert (
        accuracy
        > labelled_pdf["actual_status"].value_counts(normalize=True).max() + 0.1
    )

    cutoff = days_ago(21)
    is_holdout_label = (col("metric_name") == "sleep.hrvStatus") & (
        col("obs_date") >= cutoff
    )
    unlabelled_df = classify_nights(
        Snapshot(spark, awkward).observations().where(~is_holdout_label), cutoff
    )
    assert_same_table(
        unlabelled_df.drop("actual_status").toArrow(),
        result.drop_columns("actual_status"),
    )


def test_classifier_predicts_status_without_training_data(spark):
    reading = make_reading("sleep.avgOvernightHrv", {"avgOvernightHrv": 0})
    result = collect_single_record(
        classify_nights(observations(spark, reading), days_ago(5))
    )
    assert (result["actual_status"], result["predicted_status"]) == (None, "BALANCED")
