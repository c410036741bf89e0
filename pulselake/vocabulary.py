"""Names and constants shared by device payloads, stored tables and reports."""

# The types of daily document that a device sends.
DATA_TYPES = (
    "steps",
    "stats",
    "heart_rate",
    "hrv",
    "stress",
    "sleep",
    "resting_hr",
    "respiration",
    "intensity_minutes",
    "body_battery",
    "spo2",
    "max_metrics",
    "fitness_age",
    "floors",
)

# Daily metrics aggregated to a mean, minimum and maximum per period.
SUMMARISED_METRICS = (
    "steps",
    "resting_hr",
    "avg_hr",
    "sleep_duration",
    "deep_sleep",
    "avg_stress",
    "avg_hrv",
    "avg_body_battery",
    "avg_spo2",
)

# Detailed heart-rate variability (HRV) metrics, for which only trends and correlations are computed.
HRV_DETAIL_METRICS = (
    "hrv_weekly_avg",
    "hrv_last_night_avg",
    "hrv_5min_high",
    "hrv_5min_low",
    "hrv_readings_avg",
)

DAILY_METRICS = SUMMARISED_METRICS + HRV_DETAIL_METRICS

# Lookback of each reporting range, in days before its end.
RANGE_DAYS = {"week": 7, "month": 30, "quarter": 90}
MAX_RANGE_DAYS = max(RANGE_DAYS.values())

# Maps the device's nightly HRV statuses to their positions on a chart axis.
HRV_STATUS_CODES = {"POOR": 1, "LOW": 2, "UNBALANCED": 3, "BALANCED": 4, "HIGH": 5}

# Metric names under which a day's step list is stored.
STEP_COUNT_NAME = "steps.count"
STEP_INTERVAL_PREFIX = "steps.item_"

# States of an analytics job or a fetch request.
PENDING = "pending"
PROCESSING = "processing"
COMPLETED = "completed"
FAILED = "failed"

# Delivery kinds of a reading. The higher value breaks ties between equally recent versions.
FROM_PAYLOAD = 1
FROM_FEED = 2

OBSERVATION_KEY = ("user_id", "ts", "data_type", "metric_name")
PERIOD_KEY = ("user_id", "time_range")
