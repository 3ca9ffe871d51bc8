"""Accounts, the metric catalogue and the fetch-coverage grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The fourteen vendor data types fetched per account and day.
DATA_TYPES = [
    "steps", "stats", "heart_rate", "hrv", "stress", "sleep", "resting_hr", "respiration",
    "intensity_minutes", "body_battery", "spo2", "max_metrics", "fitness_age", "floors",
]

#: Default metric catalogue: name, display name, description, unit, data type, chart type.
DEFAULT_CATALOG = [
    ("avg_steps", "Steps per day", "Mean of the daily step totals in the period", "steps", "integer", "line"),
    ("avg_heart_rate", "Mean heart rate", "Mean of the daily heart-rate averages", "bpm", "float", "line"),
    ("avg_stress", "Stress", "Mean of the daily stress averages, 0 to 100", "score", "float", "line"),
    ("avg_hrv", "HRV", "Mean of the daily heart-rate-variability figures", "ms", "float", "line"),
    ("avg_rhr", "Resting pulse", "Mean of the daily resting heart rates", "bpm", "float", "line"),
    ("avg_sleep_duration", "Sleep per night", "Mean hours asleep per night", "hours", "float", "bar"),
    ("avg_body_battery", "Energy level", "Mean of the daily body-battery averages, 0 to 100", "score", "float", "line"),
    ("avg_spo2", "Oxygen saturation", "Mean of the daily SpO2 averages", "%", "float", "line"),
    ("total_active_time", "Active minutes", "Minutes of activity summed over the period", "minutes", "integer", "bar"),
    ("recovery_score", "Recovery", "How far sleep, stress and HRV are back to normal", "score", "float", "gauge"),
    ("training_load", "Load", "Strain of recent training", "score", "float", "line"),
    ("fitness_trend", "Fitness over time", "Direction in which fitness figures move", "score", "float", "line"),
]

CATALOG_SCHEMA = (
    "metric_name string, display_name string, description string, unit string, data_type string, visualization_type string"
)


def seed_metric_catalog(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """Add missing default entries; existing entries stay exactly as stored."""
    defaults = spark.createDataFrame(DEFAULT_CATALOG, CATALOG_SCHEMA)
    missing = defaults.join(catalog.select("metric_name"), "metric_name", "left_anti")
    return catalog.unionByName(missing)


def register_users(users: DataFrame, requested: DataFrame, run_at) -> DataFrame:
    """The users table with the requested emails that it lacks.

    Emails match exactly as stored.  New ids start above the largest stored
    id and come from ``monotonically_increasing_id``, so numbering is
    distributed (no single-task ordering) and unique, though not dense.
    ``requested`` has a string column ``email``; nulls are ignored.
    """
    req = requested.filter(F.col("email").isNotNull()).select("email").distinct()
    new = req.join(users.select("email"), "email", "left_anti")
    top = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top"))
    added = new.crossJoin(F.broadcast(top)).select(
        (F.col("top") + F.lit(1) + F.monotonically_increasing_id()).cast("bigint").alias("id"), "email",
        F.lit(str(run_at)).cast("timestamp").alias("created_at"),
    )
    return users.select("id", "email", "created_at").unionByName(added)


def account_ids(users: DataFrame, requested: DataFrame) -> DataFrame:
    """The id of every distinct requested email (the smallest if several accounts hold it)."""
    held = users.groupBy("email").agg(F.min("id").alias("id"))
    return requested.filter(F.col("email").isNotNull()).select("email").distinct().join(held, "email")


def payload_coverage(users: DataFrame, payloads: DataFrame, as_of, days_back: int = 7) -> DataFrame:
    """Per account, day and data type: whether (and how often) a payload landed.

    The grid is accounts x the last ``days_back`` days x 14 types; the day and
    type lists are fixed-size literals, so the grid is a narrow ``explode``
    per account rather than a join.
    """
    end = dt.date.fromisoformat(str(as_of)[:10])
    days = [end - dt.timedelta(days=i) for i in range(days_back - 1, -1, -1)]
    cells = F.array(*[F.struct(F.lit(d).alias("date"), F.lit(t).alias("data_type")) for d in days for t in DATA_TYPES])
    grid = users.select(F.col("id").alias("user_id"), F.explode(cells).alias("c")).select(
        "user_id", "c.date", "c.data_type")
    p = payloads.filter(F.col("payload").isNotNull() & F.col("data_type").isin(*DATA_TYPES)).select(
        "user_id", "data_type", F.try_to_date(F.substring("date", 1, 10), "yyyy-MM-dd").alias("date"),
        F.substring("date", 1, 10).rlike(r"^\d{4}-\d{2}-\d{2}$").alias("ok"),
    ).filter(F.col("ok") & F.col("date").between(F.lit(days[0]), F.lit(end)))
    counts = p.groupBy("user_id", "date", "data_type").agg(F.count(F.lit(1)).alias("payload_count"))
    out = grid.join(counts, ["user_id", "date", "data_type"], "left")
    pc = F.coalesce(F.col("payload_count"), F.lit(0)).cast("bigint")
    return out.select("user_id", "date", "data_type", (pc > 0).alias("has_payload"), pc.alias("payload_count"))
