"""A sample snapshot extended with rows that cover edge-case values and boundaries for every field.

All rows here, including the malformed JSON, are synthetic test data.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pulselake.sources import tables
from tests.support import NOW, at, days_ago, make_series_rows

EDGE_CASE_USER_IDS = (900_001, 900_002, 900_003, 900_004)
UNKNOWN_USER_ID = 900_099
_FIRST_ID = 50_000_000

_EDGE_CASE_VALUES = (
    *(0, 0.0, -3, 2.75, -2.75, 500_000, None, True, False),
    *("0", "41", "-7", "6.5", "", "n/a", "NaN", "12d", "LOW", "low", "a,b", 'x":1'),
    *([], {}, [60, None, 0, "70"], [60, "n/a"], [0], {"value": 5}, {"peak": 120}),
)
_JSON_FIELDS_BY_TYPE = {
    "steps": ("count", "steps", "value"),
    "heart_rate": (
        "restingHeartRate",
        "value",
        "avgHeartRate",
        "heartRateValues",
        "heartRate",
    ),
    "resting_hr": ("value", "restingHeartRate"),
    "sleep": (
        *("sleepTimeSeconds", "totalSleepTimeSeconds", "deepSleepSeconds"),
        *("hrvStatus", "avgOvernightHrv", "bodyBatteryChange"),
    ),
    "stress": (
        "avgStressLevel",
        "overallStressLevel",
        "value",
        "stressLevel",
        "avgStress",
    ),
    "hrv": (
        *("weeklyAvg", "lastNightAvg", "lastNight5MinHigh", "lastNight5MinLow"),
        *("hrvValue", "avgHRV", "avg_hrv", "value"),
    ),
    "body_battery": ("bodyBatteryValue", "value", "summary"),
    "spo2": ("avgSpo2", "value"),
    "fitness_age": ("fitnessAge", "value"),
    "respiration": ("value", "count", "steps", "avgStressLevel", "hrvStatus", "Höhe.m"),
    "Steps ": ("steps",),
}
_SERIES_NAMES = {"steps": "item_7", "heart_rate": "heartRate", "stress": "stress"}
_RAW_JSON_TEXTS = (
    None,
    "",
    " ",
    "null",
    "57",
    '"57"',
    '"57.9"',
    '"GOOD"',
    '{"a',
    '{"value": 5} x',
)

_MICROSECOND = timedelta(microseconds=1)
_BOUNDARY_TIMESTAMPS = [NOW - timedelta(days=days) for days in (0, 7, 30, 31, 90)] + [
    at("2025-06-10T11:00")
]
_TIMESTAMPS = [
    *(
        boundary + offset
        for boundary in _BOUNDARY_TIMESTAMPS
        for offset in (-_MICROSECOND, 0 * _MICROSECOND, _MICROSECOND)
    ),
    *(
        at(f"2025-06-0{day}") + hour * timedelta(hours=1)
        for day in range(1, 10)
        for hour in (0, 9)
    ),
    *(
        at("2025-05-18"),
        at("2025-05-19"),
        at("2025-05-30") - _MICROSECOND,
        at("2025-05-30"),
    ),
]


def write_edge_case_snapshot(sample_dir: Path, output_dir: Path) -> None:
    rng = random.Random(7)
    observations = list(
        {
            row[:4]: row for row in (_generate_observation(rng) for _ in range(6000))
        }.values()
    )
    extra_rows_by_table = {
        tables.OBSERVATIONS: observations,
        tables.OBSERVATION_FEED: _generate_feed_rows(rng, observations),
        tables.PAYLOADS: _generate_payload_rows(rng),
        tables.DETAILED_METRICS: _generate_daily_metric_rows(),
        tables.USER_ANALYTICS: _generate_analytics_rows(),
        tables.USERS: [
            (user_id, f"awkward{user_id}@example.com") for user_id in EDGE_CASE_USER_IDS
        ],
        tables.FETCH_TRIGGERS: [
            (_FIRST_ID + index, user_id, None, "pending", days_back)
            for index, (user_id, days_back) in enumerate(
                [
                    (user_id, days)
                    for user_id in (*EDGE_CASE_USER_IDS[:3], UNKNOWN_USER_ID, None)
                    for days in (0, 2, None)
                ]
            )
        ],
        tables.ANALYTICS_JOBS: [
            (_FIRST_ID + user_id, user_id, "pending")
            for user_id in (*EDGE_CASE_USER_IDS, UNKNOWN_USER_ID)
        ],
        tables.VALIDATION_RULES: [
            (
                1000,
                "body_battery",
                "summary",
                0.0,
                100.0,
                True,
                ["number"],
                "summary.peak",
            ),
            (1001, "respiration", "count", None, 2.0, False, ["boolean", "object"], ""),
        ],
        tables.SIGNUPS: [],
        tables.METRIC_CATALOG: [],
    }
    for table, rows in extra_rows_by_table.items():
        sample_table = pq.read_table(sample_dir / f"{table.name}.parquet")
        extra_records = [dict(zip(sample_table.column_names, row)) for row in rows]
        combined_table = pa.concat_tables(
            [sample_table, pa.Table.from_pylist(extra_records, sample_table.schema)]
        )
        pq.write_table(combined_table, output_dir / f"{table.name}.parquet")


def _generate_value(rng: random.Random) -> object:
    return rng.choice(_EDGE_CASE_VALUES) if rng.random() < 0.6 else rng.randint(1, 130)


def _generate_observation(rng: random.Random) -> tuple:
    data_type, fields = rng.choice(list(_JSON_FIELDS_BY_TYPE.items()))
    sampled_fields = rng.sample(fields, rng.randint(1, min(3, len(fields))))
    suffix = rng.choice(
        [sampled_fields[0], sampled_fields[0], _SERIES_NAMES.get(data_type, "item_0")]
    )
    metric_name = f"{data_type}.{suffix}" if rng.random() < 0.8 else suffix
    text = json.dumps({field: _generate_value(rng) for field in sampled_fields})
    json_variants = [
        text,
        text,
        text,
        f" {text}\n",
        json.dumps(text),
        rng.choice(_RAW_JSON_TEXTS),
    ]
    created_at = rng.choice([None, at("2025-06-09"), at("2025-06-10")])
    return (
        rng.choice(EDGE_CASE_USER_IDS),
        rng.choice(_TIMESTAMPS),
        data_type,
        metric_name,
        rng.choice(json_variants),
        created_at,
    )


def _generate_feed_rows(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    rows = []
    for feed_id in range(_FIRST_ID, _FIRST_ID + 2500):
        row = list(_generate_observation(rng))
        if rng.random() < 0.5:
            row[:4] = rng.choice(observations[:400])[:4]
        if rng.random() < 0.1:
            overrides = [
                (0, UNKNOWN_USER_ID),
                (2, "é" * 50),
                (2, "é" * 51),
                (3, "n" * 101),
            ]
            column_index, value = rng.choice(
                [*overrides, *((index, None) for index in range(4))]
            )
            row[column_index] = value
        rows.append((feed_id, *row))
    return rng.sample(rows, len(rows)) + rng.sample(rows, 200)


def _generate_payload_text(rng: random.Random) -> str | None:
    def sample_fields(*names: str) -> dict:
        return {
            name: _generate_value(rng)
            for name in rng.sample(names, rng.randint(0, len(names)))
        }

    epoch_values = (
        1749456000000,
        1749456000,
        1749456000.5,
        10**9,
        10**12,
        10**15,
        -5,
        None,
        True,
    )
    timestamp_strings = (
        "2025-06-09T08:00:00Z",
        "2025-06-09T03:00:00-05:00",
        "2025-06-09T08:00:00",
        "soon",
    )
    entries = [
        [
            rng.choice([*epoch_values, *timestamp_strings]),
            *(_generate_value(rng) for _ in range(rng.choice([0, 1, 1, 2]))),
        ]
        for _ in range(6)
    ]
    duration_fields = (
        "sleepTimeSeconds",
        "totalSleepTimeSeconds",
        "deepSleepSeconds",
        "napTimeSeconds",
    )
    fields = {
        **sample_fields(
            "zeta", "Alpha é", "a.b", "hrvSummary", "plainValues", *duration_fields
        ),
        "heartRateValues": [*entries, None, 7, "[1, 2]", []],
        "xValuesValuesArray": entries[:2],
        "hrvReadings": [
            sample_fields("hrvValue", "minute"),
            5,
            None,
            sample_fields("hrvValue"),
        ],
        "zNight": sample_fields(*duration_fields),
        "aNap": {
            **sample_fields(*duration_fields),
            "deeper": sample_fields(*duration_fields),
        },
    }
    fields.setdefault(
        "hrvSummary", sample_fields("weeklyAvg", "lastNightAvg", "hrvValue", "status")
    )
    document = dict(rng.sample(list(fields.items()), rng.randint(0, len(fields))))
    list_payloads = [
        [_generate_value(rng) for _ in range(length)]
        for length in (0, 3, rng.choice([250, 251]))
    ]
    if rng.random() < 0.15:
        return rng.choice([*_RAW_JSON_TEXTS, " null\n", "true", "1 2", "[1] 2]"])
    return json.dumps(document if rng.random() < 0.8 else rng.choice(list_payloads))


def _generate_payload_rows(rng: random.Random) -> list[tuple]:
    dates = (
        *(
            "2025-06-03",
            "2025-06-04",
            "2025-06-08",
            "2025-06-09",
            "2025-06-10",
            "2025-06-11",
        )
        * 3,
        *(
            "2025-06-04T01:30:00+02:00",
            "2025-06-09T07:15:20.999999Z",
            "2025-06-09T06:00:00-05:00",
        ),
        *("2025-06-09T06:00:00", "2025-02-30", "2025-6-9", "2025-06-09\n", "", None),
    )
    rows = [
        (
            payload_id,
            rng.choice([*EDGE_CASE_USER_IDS, UNKNOWN_USER_ID]),
            rng.choice(dates),
            rng.choice(["hrv", "sleep", "heart_rate", "steps", "HRV"]),
            _generate_payload_text(rng),
            at("2025-06-09")
            + rng.choice([0, 0, 1, 61, 62, 1440]) * timedelta(minutes=1),
        )
        for payload_id in range(_FIRST_ID, _FIRST_ID + 700)
    ]
    return rng.sample(rows, len(rows)) + rng.sample(rows, 50)


def _generate_daily_metric_rows() -> list[tuple]:
    return [
        *make_series_rows(
            EDGE_CASE_USER_IDS[0],
            steps=[0, 10, 20, 30, 40, 50, 60, 70, 80, 9000],
            sleep_duration=[0.1] * 9 + [0.3],
            deep_sleep=[0.1] * 10,
            resting_hr=[60, math.nan, 62, math.inf, 61, -math.inf, 65, None, 61, 60],
            avg_hrv=[40, None, None, None, 45, None, None, None, None, None],
            Zeta=[None, 1, 5, 2, None, None, None, None, None, 4],
        ),
        *make_series_rows(EDGE_CASE_USER_IDS[1], steps=[5, 6, 7]),
        *make_series_rows(
            EDGE_CASE_USER_IDS[2], sleep_duration=[0, 0], deep_sleep=[1, 2], steps=[6]
        ),
        *make_series_rows(
            EDGE_CASE_USER_IDS[3],
            days_ago(89),
            avg_stress=[-1, -2, -4, 1e9],
            steps=[6, 1, 2, 3],
        ),
        *make_series_rows(EDGE_CASE_USER_IDS[3], days_ago(-1), avg_stress=[-1, -2, -4]),
    ]


def _generate_analytics_rows() -> list[tuple]:
    edge_case_document = {
        "avg_steps": -1234567.9,
        "min_steps": -0.5,
        "max_steps": "12",
        "avg_resting_hr": 1234.25,
        "avg_avg_hrv": 0.35,
        "avg_sleep_duration": True,
        "a_pct_change_pct_change": None,
        "b_PCT_CHANGE": 1,
        "flat_trend": {"slope": 0, "p_value": 0.05, "significant": True},
        "_trend": {"slope": 1e-9, "p_value": 0, "r_squared": None},
        "text_trend": {"slope": "1", "p_value": 0.01},
        "list_trend": [1],
        "correlations": {
            "steps": {"Zeta": -0.5, "avg_hr": "0.4", "only_inner": None},
            "Zeta": 3,
            "avg_hr": {"steps": 0.9, "Zeta": 0.5},
            "é": {"steps": 0, "avg_hr": -2},
        },
    }
    json_texts = [
        json.dumps(edge_case_document),
        "[1]",
        '"{}"',
        "{",
        '{"correlations": [{"a": 1}]}',
        "null",
    ]
    return [
        (
            user_id,
            analytics_type,
            time_range,
            days_ago(9),
            days_ago(age_days),
            json_texts[(index + age_days) % 6],
            saved_at,
        )
        for index, user_id in enumerate(EDGE_CASE_USER_IDS)
        for time_range in ("week", "year")
        for analytics_type, age_days, saved_at in (
            ("biometric", 1, None),
            ("biometric", 0, NOW),
            ("Coach", 0, NOW),
        )
    ]
