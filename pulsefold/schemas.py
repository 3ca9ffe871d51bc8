"""Explicit schemas of the stored tables (DDL strings)."""

READINGS = (
    "user_id bigint, timestamp timestamp, data_type string, metric_name string, "
    "value string, raw_data string, created_at timestamp"
)
PAYLOADS = "user_id bigint, date string, data_type string, payload string, fetched_at timestamp"
USERS = "id bigint, email string, created_at timestamp"
DETAILED_METRICS = "user_id bigint, date date, metric_name string, metric_value double, created_at timestamp"
USER_ANALYTICS = (
    "user_id bigint, analytics_type string, time_range string, start_date date, end_date date, "
    "metrics string, created_at timestamp"
)
METRIC_CATALOG = (
    "metric_name string, display_name string, description string, unit string, "
    "data_type string, visualization_type string"
)
VALIDATION_RULES = (
    "data_type string, rule_key string, min_value double, max_value double, required boolean, "
    "expected_types array<string>, jsonb_path string"
)

TABLES = {
    "readings": READINGS,
    "payloads": PAYLOADS,
    "payload_archive": PAYLOADS,
    "users": USERS,
    "detailed_metrics": DETAILED_METRICS,
    "user_analytics": USER_ANALYTICS,
    "metric_catalog": METRIC_CATALOG,
    "validation_rules": VALIDATION_RULES,
}

#: The fourteen kinds of data that devices deliver.
DATA_TYPES = [
    "steps", "stats", "heart_rate", "hrv", "stress", "sleep", "resting_hr", "respiration",
    "intensity_minutes", "body_battery", "spo2", "max_metrics", "fitness_age", "floors",
]

READING_KEY = ["user_id", "timestamp", "data_type", "metric_name"]
DAILY_KEY = ["user_id", "date", "metric_name"]
DOCUMENT_KEY = ["user_id", "analytics_type", "time_range", "start_date", "end_date"]
