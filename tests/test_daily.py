"""Tests for daily metrics against hand-computed expected values."""

import pytest

from pulselake.operators import daily, ranges
from pulselake.vocabulary import DAILY_METRICS
from tests.support import (
    NOW,
    days_ago,
    observations,
    collect_single_record,
    make_reading,
    collect_dicts,
    collect_sorted_tuples,
)

EIGHT, NINE, TEN = (f"2025-06-09T{hour:02}:00" for hour in (8, 9, 10))
ZERO_STEP_READINGS = [(f"steps.item_{index}", {"steps": 0}) for index in range(96)]

# Each case holds the readings for one user-day and all the expected non-null metrics.
CASES = {
    "only the first reading of a series counts": (
        [
            ("heart_rate.heartRate", {"value": 80}, NINE),
            ("heart_rate.heartRate", {"value": 60}, EIGHT),
        ],
        {"avg_hr": 60},
    ),
    "even if it is null": (
        [
            ("heart_rate.heartRate", None, EIGHT),
            ("heart_rate.heartRate", {"value": 80}, NINE),
        ],
        {},
    ),
    "the count row is taken at face value": (
        [("steps.count", {"count": 96}), *ZERO_STEP_READINGS],
        {"steps": 96},
    ),
    "intervals are cut before summing": (
        [
            (f"steps.item_{index}", {"steps": n})
            for index, n in enumerate([9.9, "3", "2.5"])
        ],
        {"steps": 12},
    ),
    "a bare total is ignored": ([("steps", 8000)], {"steps": 0}),
    "unless it is inside a string": ([("steps", '"8000.7"')], {"steps": 8000}),
    "the dedicated resting source wins": (
        [("heart_rate.x", {"restingHeartRate": 58}), ("resting_hr.x", {"value": 55})],
        {"resting_hr": 55},
    ),
    "the name that finished first wins": (
        [
            ("sleep.a", {"sleepTimeSeconds": 3600}, EIGHT),
            ("sleep.b", {"totalSleepTimeSeconds": 7200}, NINE),
            ("sleep.a", {"sleepTimeSeconds": 1}, TEN),
        ],
        {"sleep_duration": 2},
    ),
    "a row feeds one metric": (
        [("sleep.x", {"sleepTimeSeconds": 27000, "deepSleepSeconds": 5400})],
        {"sleep_duration": 7.5},
    ),
    "negative stress counts": (
        [
            ("stress.avgStressLevel", {"avgStressLevel": 31}),
            ("stress.stress", {"value": -1}),
        ],
        {"avg_stress": 15},
    ),
    "zero falls through": (
        [("stress.x", {"avgStressLevel": 0, "overallStressLevel": 20})],
        {"avg_stress": 20},
    ),
    "a word does not": (
        [("stress.x", {"avgStressLevel": "n/a", "overallStressLevel": 20})],
        {},
    ),
    "a list gives several samples or none": (
        [
            ("heart_rate.a", {"heartRateValues": [60, None, 0, "70"]}),
            ("heart_rate.b", {"heartRateValues": [200, "n/a"]}),
            ("heart_rate.c", {"avgHeartRate": 80}),
        ],
        {"avg_hr": 70},
    ),
    "last night is the main variability figure": (
        [
            ("hrv.a", {"weeklyAvg": 46}),
            ("hrv.b", {"lastNightAvg": 38}),
            ("hrv.c", {"avgHRV": 9}),
        ],
        {"avg_hrv": 38, "hrv_weekly_avg": 46, "hrv_last_night_avg": 38},
    ),
}


@pytest.fixture(scope="module")
def metrics_by_user(spark):
    cases = enumerate(CASES.values())
    rows = [
        make_reading(*row, user=user)
        for user, (readings, _) in cases
        for row in readings
    ]
    return {
        metrics["user_id"]: metrics
        for metrics in collect_dicts(daily.daily_metrics(observations(spark, *rows)))
    }


@pytest.mark.parametrize(("user", "case"), list(enumerate(CASES)))
def test_daily_metrics(metrics_by_user, user, case):
    metrics = metrics_by_user[user]
    assert {
        name: metrics[name] for name in DAILY_METRICS if metrics[name] is not None
    } == CASES[case][1]


def test_intraday_means_use_every_reading(spark):
    readings, _ = CASES["only the first reading of a series counts"]
    metrics = collect_single_record(
        daily.intraday_means(
            observations(spark, *[make_reading(*row) for row in readings])
        )
    )
    assert (metrics["avg_hr"], metrics["hr_samples"], metrics["stress_samples"]) == (
        70,
        2,
        0,
    )


def test_range_excludes_first_day_readings_before_start_time(spark):
    ts_by_rate = {
        50: "2025-06-03T11:59:59.999999",
        60: "2025-06-03T12:00",
        70: "2025-06-10T12:00:01",
    }
    rows = [
        make_reading("heart_rate.heartRate", {"value": rate}, ts)
        for rate, ts in ts_by_rate.items()
    ]
    daily_df = ranges.daily_values(observations(spark, *rows), NOW)
    assert collect_sorted_tuples(
        ranges.explode_by_range(daily_df, NOW),
        "time_range",
        "metric_date",
        "metric_value",
    ) == [
        ("month", days_ago(7), 50),
        ("quarter", days_ago(7), 50),
        ("week", days_ago(7), 60),
    ]
    assert collect_sorted_tuples(
        ranges.widest_range_values(daily_df), "metric_value"
    ) == [(50,)]
