"""Analytics plans: readings -> windowed daily metrics -> period documents.

One plan covers every user and all three periods.  When the analysis time
is a UTC midnight (the usual schedule), the three windows share their days
exactly, so daily metrics are computed once over the widest window and the
daily rows are then fanned out to the windows that hold them (a fixed
fan-out of at most three).  Any other analysis time cuts the first day of
each window differently, and the readings are fanned out instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.operators import daily as D
from pulsefold.operators import periods as P
from pulsefold.operators import readings as R

WINDOW_KEYS = ["time_range"]


def to_datetime(as_of) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    text = str(as_of).replace("T", " ").replace("Z", "")
    return dt.datetime.fromisoformat(text)


def window_table(as_of, periods=R.PERIODS) -> Column:
    """Array of (time_range, start_date, end_date, lo) structs for ``explode``."""
    as_of_dt = to_datetime(as_of)
    return F.array(*[
        F.struct(
            F.lit(name).alias("time_range"),
            F.lit((as_of_dt - dt.timedelta(days=days)).date()).alias("start_date"),
            F.lit(as_of_dt.date()).alias("end_date"),
            R._ts(as_of_dt - dt.timedelta(days=days)).alias("lo"),
        )
        for name, days in periods
    ])


def windowed_rows(readings: DataFrame, as_of, periods=R.PERIODS, current: bool = True) -> DataFrame:
    """Current readings in the widest window ``[as_of - N days, as_of]``, with their UTC date."""
    as_of_dt = to_datetime(as_of)
    widest = max(days for _, days in periods)
    lo = as_of_dt - dt.timedelta(days=widest)
    rows = readings.filter((F.col("timestamp") >= R._ts(lo)) & (F.col("timestamp") <= R._ts(as_of_dt)))
    return R.current_readings(rows, with_raw=False, dated=True) if current else rows.withColumn("date", F.to_date("timestamp"))


class PeriodDays:
    """Daily metrics and reading presence per (time_range, user)."""

    def __init__(self, daily: DataFrame, presence: DataFrame):
        self.daily = daily
        self.presence = presence


def period_days(readings: DataFrame, as_of, periods=R.PERIODS, current: bool = True, intraday: str = "first") -> PeriodDays:
    """Daily metrics of every window, keyed by ``time_range, user_id, date``."""
    as_of_dt = to_datetime(as_of)
    rows = windowed_rows(readings, as_of_dt, periods, current)
    windows = window_table(as_of_dt, periods)
    # A user has readings in a window if their last one up to as_of lies in it: a scan of two columns tells.
    last = windowed_rows(readings, as_of_dt, periods, current=False).groupBy("user_id").agg(F.max("timestamp").alias("last"))
    presence = last.select(F.explode(F.filter(windows, lambda w: F.col("last") >= w["lo"])).alias("w"), "user_id").select("w.time_range", "user_id")
    midnight = as_of_dt.time() == dt.time(0)
    if midnight:
        # Windows share whole days: compute once, fan the daily rows out.
        if intraday == "first":
            day_rows = R.first_reading_per_day(rows)
            daily = D.daily_metrics_from_rows(day_rows, [], "last_ts")
        else:
            daily = D.daily_metrics_from_rows(rows, [], "timestamp")
        fan = F.explode(F.filter(windows, lambda w: F.col("date") >= w["start_date"])).alias("w")
        daily_w = daily.select(fan, "*").select("w.time_range", *daily.columns)
    else:
        fan = F.explode(F.filter(windows, lambda w: F.col("timestamp") >= w["lo"])).alias("w")
        rows_w = rows.select(fan, "*").select("w.time_range", *rows.columns)
        if intraday == "first":
            day_rows = R.first_reading_per_day(rows_w, WINDOW_KEYS)
            daily_w = D.daily_metrics_from_rows(day_rows, WINDOW_KEYS, "last_ts")
        else:
            daily_w = D.daily_metrics_from_rows(rows_w, WINDOW_KEYS, "timestamp")
    return PeriodDays(daily_w, presence)


def window_dates(df: DataFrame, as_of, periods=R.PERIODS) -> DataFrame:
    """Attach ``start_date`` and ``end_date`` of each row's ``time_range``."""
    as_of_dt = to_datetime(as_of)
    starts = F.create_map(*[x for name, days in periods for x in (F.lit(name), F.lit((as_of_dt - dt.timedelta(days=days)).date()))])
    return df.withColumn("start_date", starts[F.col("time_range")]).withColumn("end_date", F.lit(as_of_dt.date()))


def user_analytics_documents(readings: DataFrame, as_of, periods=R.PERIODS, current: bool = True) -> DataFrame:
    """The analytics document of every user and period."""
    return documents_of(period_days(readings, as_of, periods, current), as_of, periods)


def documents_of(pdays: PeriodDays, as_of, periods=R.PERIODS) -> DataFrame:
    """Documents from daily metrics that are known already."""
    docs = P.analytics_documents(pdays.presence, pdays.daily, WINDOW_KEYS)
    docs = window_dates(docs, as_of, periods)
    return docs.select(
        "user_id", F.lit("biometric").alias("analytics_type"), "time_range", "start_date", "end_date", "metrics"
    )


def period_stats(readings: DataFrame, as_of, periods=R.PERIODS, current: bool = True) -> tuple[DataFrame, DataFrame]:
    """(daily frame, per-metric statistics) for every window.

    The daily frame is checkpointed (shared folder) because statistics and
    correlations both read it.
    """
    from pulsefold.session import shared_dir

    pdays = period_days(readings, as_of, periods, current)
    shared_dir(readings.sparkSession)
    daily = pdays.daily.checkpoint(eager=True)
    return daily, P.metric_stats(daily, WINDOW_KEYS)


def daily_metrics_long(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Daily metrics as ``user_id, date, metric_name, metric_value`` (nulls dropped)."""
    return P.unpivot_daily(daily, keys).withColumnRenamed("metric", "metric_name").withColumnRenamed("value", "metric_value")


def incoming_daily_metrics(readings: DataFrame, as_of, periods=R.PERIODS, current: bool = True) -> DataFrame:
    """Daily metrics of one analytics run, long form, widest period winning.

    For a (user, date, metric) present in several windows, the value of the
    longest window is stored, as the longest window is written last.
    """
    return stored_daily_metrics(period_days(readings, as_of, periods, current).daily, periods)


def stored_daily_metrics(daily: DataFrame, periods=R.PERIODS) -> DataFrame:
    """One value per user, date and metric from the daily metrics of all windows: the longest window's."""
    rank = F.create_map(*[x for name, days in periods for x in (F.lit(name), F.lit(days))])
    long = daily_metrics_long(daily, WINDOW_KEYS).withColumn("rank", rank[F.col("time_range")])
    return long.groupBy("user_id", "date", "metric_name").agg(
        F.max_by("metric_value", "rank").alias("metric_value")
    )
