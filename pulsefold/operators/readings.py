"""The readings store: current versions, scans, period windows, first-of-day.

The store is an entity-attribute-value time series keyed by
(user_id, timestamp, data_type, metric_name).  Rows may land several times;
the *current* reading of a key is its most recently stored version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.schemas import READING_KEY

#: Analysis periods: name and look-back in days.
PERIODS = [("week", 7), ("month", 30), ("quarter", 90)]


def version_rank(with_raw: bool = True) -> Column:
    """Ordering of the versions of one key: newest ``created_at`` first, then the
    greatest value text (a null value lowest), then raw data for determinism."""
    fields = [
        F.col("created_at").alias("c"),
        F.col("value").isNotNull().alias("vn"),
        F.col("value").alias("v"),
    ]
    if with_raw:
        fields += [F.col("raw_data").isNotNull().alias("rn"), F.col("raw_data").alias("r")]
    return F.struct(*fields)


def current_readings(readings: DataFrame, with_raw: bool = True, dated: bool = False) -> DataFrame:
    """One row per reading key: the version with the latest ``created_at``.

    Rows are dealt out by user and UTC date before they are grouped: versions are few,
    so sorting them to combine some before the shuffle costs more than it saves, and a
    task's memory would grow with the files it reads.  A hot account spreads by its
    dates.  ``dated`` keeps the column ``date``; what is then grouped by user and
    date needs no other shuffle.  ``with_raw=False`` leaves the (possibly large)
    ``raw_data`` column out of the scan and the shuffle.
    """
    best = F.max(version_rank(with_raw)).alias("best")
    cols = [*READING_KEY, F.col("best.v").alias("value")]
    if with_raw:
        cols.append(F.col("best.r").alias("raw_data"))
    cols.append(F.col("best.c").alias("created_at"))
    dealt = readings.withColumn("date", F.to_date("timestamp")).repartition("user_id", "date")
    return dealt.groupBy("date", *READING_KEY).agg(best).select(*cols, *(["date"] if dated else []))


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")


def minus_days(as_of, days: int) -> Column:
    return _ts(as_of) - F.make_dt_interval(F.lit(days))


def date_bounds_filter(start_date, end_date) -> Column:
    """Timestamp predicate for UTC calendar dates [start, end].

    Stated on the raw timestamp column (not on ``to_date(timestamp)``) so the
    Parquet reader can push it down and skip row groups.
    """
    lo = _date(start_date).cast("timestamp")
    hi = F.date_add(_date(end_date), 1).cast("timestamp")
    return (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)


def scan_user_window(readings: DataFrame, as_of, days_back: int = 30, user_id=None, current: bool = True) -> DataFrame:
    """Readings of each user with ``as_of - days_back <= timestamp <= as_of``."""
    cond = (F.col("timestamp") >= minus_days(as_of, days_back)) & (F.col("timestamp") <= _ts(as_of))
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    rows = readings.filter(cond)
    if current:
        rows = current_readings(rows, with_raw=False)
    return rows.select("user_id", F.to_date("timestamp").alias("date"), "data_type", "metric_name", "value")


def scan_recent(readings: DataFrame, as_of, days_back: int = 30, data_type: str | None = None, current: bool = True) -> DataFrame:
    """Readings with ``timestamp >= as_of - days_back`` (no upper bound)."""
    cond = F.col("timestamp") >= minus_days(as_of, days_back)
    if data_type is not None:
        cond = cond & (F.col("data_type") == F.lit(data_type))
    rows = readings.filter(cond)
    if current:
        rows = current_readings(rows, with_raw=False)
    return rows.select("user_id", "timestamp", F.to_date("timestamp").alias("date"), "data_type", "metric_name", "value")


def scan_date_range(readings: DataFrame, start_date, end_date, user_id=None, current: bool = True) -> DataFrame:
    """Readings whose UTC calendar date lies in [start_date, end_date]."""
    cond = date_bounds_filter(start_date, end_date)
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    rows = readings.filter(cond)
    if current:
        rows = current_readings(rows, with_raw=False)
    return rows.select("user_id", "timestamp", "data_type", "metric_name", "value")


def reading_count(readings: DataFrame) -> DataFrame:
    """Rows as landed and distinct reading keys, in one row (one shuffle)."""
    per_key = readings.groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("stored_rows"),
        F.count(F.lit(1)).alias("current_rows"),
    )


def period_windows(readings: DataFrame, as_of, periods=PERIODS) -> DataFrame:
    """Assign each reading to every analysis window that holds it.

    The windows are a fixed, tiny list, so the assignment is a narrow
    ``explode`` of the matching windows per row: no join, no shuffle.
    """
    as_of_c = _ts(as_of)
    widest = max(days for _, days in periods)
    windows = F.array(*[
        F.struct(F.lit(name).alias("time_range"), minus_days(as_of, days).alias("lo")) for name, days in periods
    ])
    rows = readings.filter((F.col("timestamp") >= minus_days(as_of, widest)) & (F.col("timestamp") <= as_of_c))
    return (
        rows.withColumn("w", F.explode(F.filter(windows, lambda w: F.col("timestamp") >= w["lo"])))
        .select(
            "user_id",
            F.col("w.time_range").alias("time_range"),
            F.to_date(F.col("w.lo")).alias("start_date"),
            F.to_date(as_of_c).alias("end_date"),
            *[c for c in readings.columns if c != "user_id"],
        )
    )


def first_reading_per_day(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Earliest reading per (keys, user, UTC date, data type, metric name).

    ``value`` is that earliest row's value even when null; ``last_ts`` is
    the latest timestamp of the group, which decides precedence between
    metric names in the daily metrics.  Rows that have their ``date``
    already are taken as they were dealt out (see ``current_readings``).
    """
    keys = list(keys or [])
    dated = rows if "date" in rows.columns else rows.withColumn("date", F.to_date("timestamp"))
    return (
        dated.groupBy(*keys, "user_id", "date", "data_type", "metric_name")
        .agg(
            F.min_by(F.struct(F.col("value").alias("v")), "timestamp")["v"].alias("value"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )
