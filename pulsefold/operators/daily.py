"""Daily metrics per user and UTC date.

Fourteen metrics come from eight data types.  Each reading contributes
through the *first truthy key* of a per-type precedence list (no
fall-through when that key's value is not numeric).  All fourteen metrics
are computed in one ``groupBy(user_id, date)`` with conditional aggregates,
so there is a single shuffle and no join between metric families.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions import jsonv as J
from pulsefold.operators.readings import first_reading_per_day

#: Data types that feed the daily metrics.
DAILY_TYPES = ["steps", "heart_rate", "resting_hr", "sleep", "stress", "hrv", "body_battery", "spo2"]

#: The fourteen daily metric columns, in document order.
DAILY_METRICS = [
    "steps", "resting_hr", "avg_hr", "sleep_duration", "deep_sleep", "avg_stress",
    "hrv_weekly_avg", "hrv_last_night_avg", "hrv_5min_high", "hrv_5min_low",
    "hrv_readings_avg", "avg_hrv", "avg_body_battery", "avg_spo2",
]

# Key precedence per data type: the first truthy key decides how a row counts.
HEART_RATE_KEYS = ["restingHeartRate", "value", "avgHeartRate", "heartRateValues"]
RESTING_HR_KEYS = ["value", "restingHeartRate"]
SLEEP_KEYS = ["sleepTimeSeconds", "totalSleepTimeSeconds", "deepSleepSeconds"]
STRESS_KEYS = ["avgStressLevel", "overallStressLevel", "value"]
HRV_KEYS = ["weeklyAvg", "lastNightAvg", "lastNight5MinHigh", "lastNight5MinLow", "hrvValue", "avgHRV", "value"]
BODY_BATTERY_KEYS = ["bodyBatteryValue", "value"]
SPO2_KEYS = ["avgSpo2", "value"]


def _list_contribution(v: Column) -> tuple[Column, Column]:
    """(sum, count) of a heart-rate value list: truthy elements only; one
    unreadable element drops the whole row.  A non-list counts as itself."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    nums = F.transform(F.filter(arr, lambda e: J.truthy(e)), lambda e: J.number(e))
    ok = F.forall(nums, lambda n: n.isNotNull())
    lsum = F.aggregate(nums, F.lit(0.0), lambda acc, n: acc + n)
    scalar = J.number(v)
    s = F.when(arr.isNotNull(), F.when(ok, lsum)).otherwise(scalar)
    n = F.when(arr.isNotNull(), F.when(ok, F.size(nums))).otherwise(F.when(scalar.isNotNull(), F.lit(1)))
    return s, n.cast("bigint")


#: Keys read per data type (the value ``value`` only counts for some names).
TYPE_KEYS = {
    "steps": ["count", "steps"],
    "heart_rate": HEART_RATE_KEYS,
    "resting_hr": RESTING_HR_KEYS,
    "sleep": SLEEP_KEYS,
    "stress": STRESS_KEYS,
    "hrv": HRV_KEYS,
    "body_battery": BODY_BATTERY_KEYS,
    "spo2": SPO2_KEYS,
}
PREFIX_GUARDED = {"heart_rate", "stress", "hrv", "body_battery", "spo2"}


def _row_features(rows: DataFrame, order_col: str, types: list[str]) -> DataFrame:
    """Per-row contributions of every metric family (narrow, no shuffle).

    Built as a chain of projections so each parsed value is computed once and then
    referenced by name.  A row only tries the keys of its own data type, and reads the
    number of the one that counts.  Checking all keys of all types in columns of their own makes
    code too long for the JVM to compile.
    """
    base = [c for c in rows.columns if c != "value"]
    dtype = F.col("data_type")
    name = F.col("metric_name")
    parsed = rows.select(*base, J.parse_value("value").alias("v"))
    parsed = parsed.select(*base, J.fields("v").alias("obj"))

    tried = F.lit(None).cast("array<string>")
    for kind in types:
        if kind != "steps":
            keys = F.array(*map(F.lit, TYPE_KEYS[kind]))
            if kind in PREFIX_GUARDED:
                keys = F.when(name.startswith(kind), keys).otherwise(F.array(*(F.lit(k) for k in TYPE_KEYS[kind] if k != "value")))
            tried = F.when(dtype == kind, keys).otherwise(tried)
    steps_key = F.when(name == "steps.count", "count").when(name.startswith("steps.item_"), "steps")
    chosen = parsed.select(
        *base, "obj", F.get(F.filter(tried, lambda k: J.truthy(F.col("obj")[k])), 0).alias("key"),
        F.when(dtype == "steps", F.col("obj")[steps_key]).alias("v_steps"),
    )
    found = chosen.select(*base, "key", "v_steps", F.col("obj")[F.col("key")].alias("v"))
    picked = found.select(
        *base, "v_steps", F.when(F.col("key") == "heartRateValues", F.col("v")).alias("hr_list"), J.number("v").alias("n"),
        *(F.when(dtype == kind, F.col("key")).alias(c) for kind, c in (("heart_rate", "c_hr"), ("sleep", "c_sleep"), ("hrv", "c_hrv"))),
    )
    number_of = lambda kind: F.when(dtype == kind, F.col("n"))
    steps = F.when(F.col("v_steps").isNotNull(), F.when(J.truthy("v_steps"), J.integer("v_steps")).otherwise(F.lit(0).cast("bigint")))
    picked = picked.select(
        *base, "hr_list", "c_hr", "c_sleep", "c_hrv", steps.alias("n_steps"), number_of("heart_rate").alias("n_hr"), number_of("resting_hr").alias("f_rr"),
        (number_of("sleep") / F.lit(3600.0)).alias("n_sleep"), number_of("stress").alias("f_stress"), number_of("hrv").alias("n_hrv"),
        number_of("body_battery").alias("f_bb"), number_of("spo2").alias("f_spo2"),
    )
    step_count = F.when(name == "steps.count", F.col("n_steps"))
    step_item = F.when(name.startswith("steps.item_"), F.col("n_steps"))
    list_sum, list_n = _list_contribution(F.col("hr_list"))
    single_hr = F.col("c_hr").isin("value", "avgHeartRate")

    def hrv_is(key):
        return F.when(F.col("c_hrv") == key, F.col("n_hrv"))

    return picked.select(
        *base,
        step_count.alias("f_step_count"),
        step_item.alias("f_step_item"),
        F.when(F.col("c_hr") == "restingHeartRate", F.col("n_hr")).alias("f_hr_rest"),
        F.when(single_hr, F.col("n_hr")).when(F.col("c_hr") == "heartRateValues", list_sum).alias("f_hr_sum"),
        F.when(single_hr & F.col("n_hr").isNotNull(), F.lit(1).cast("bigint"))
        .when(F.col("c_hr") == "heartRateValues", list_n).alias("f_hr_n"),
        "f_rr",
        F.when(F.col("c_sleep").isin("sleepTimeSeconds", "totalSleepTimeSeconds"), F.col("n_sleep")).alias("f_sleep"),
        F.when(F.col("c_sleep") == "deepSleepSeconds", F.col("n_sleep")).alias("f_deep"),
        "f_stress",
        hrv_is("weeklyAvg").alias("f_hrv_weekly"),
        hrv_is("lastNightAvg").alias("f_hrv_last"),
        hrv_is("lastNight5MinHigh").alias("f_hrv_high"),
        hrv_is("lastNight5MinLow").alias("f_hrv_low"),
        hrv_is("hrvValue").alias("f_hrv_reading"),
        F.when(F.col("c_hrv").isin("avgHRV", "value"), F.col("n_hrv")).alias("f_hrv_legacy"),
        "f_bb",
        "f_spo2",
        F.col(order_col).alias("f_order"),
    )


def _earliest(value_col: str) -> Column:
    """Value of the qualifying row with the smallest precedence order."""
    return F.min_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col("f_order")))


def daily_metrics_from_rows(rows: DataFrame, keys: list[str] | None = None, order_col: str = "last_ts", all_days: bool = False, types: list[str] = DAILY_TYPES) -> DataFrame:
    """The fourteen daily metrics from per-day reading rows.

    ``rows`` holds ``user_id, date, data_type, metric_name, value`` and the
    precedence column ``order_col`` (``last_ts`` for first-of-day rows,
    ``timestamp`` when every sample counts).  ``keys`` are extra grouping
    columns such as the analysis window.  With ``all_days``, days that only have readings
    of other types are there too, without any metric.  ``types`` limits the work to
    metrics that come from some data types only.
    """
    keys = list(keys or [])
    feeds = F.col("data_type").isin(*types)
    rows = rows.withColumn("value", F.when(feeds, F.col("value"))) if all_days else rows.filter(feeds)
    feats = _row_features(rows, order_col, types)
    has_steps = F.count_if(F.col("data_type") == "steps") > 0
    hr_n = F.sum("f_hr_n")
    agg = feats.groupBy(*keys, "user_id", "date").agg(
        F.when(
            has_steps,
            F.greatest(F.coalesce(F.max("f_step_count"), F.lit(0)), F.coalesce(F.sum("f_step_item"), F.lit(0)), F.lit(0)),
        ).cast("bigint").alias("steps"),
        F.coalesce(_earliest("f_rr"), _earliest("f_hr_rest")).alias("resting_hr"),
        F.when(hr_n > 0, F.sum("f_hr_sum") / hr_n).alias("avg_hr"),
        _earliest("f_sleep").alias("sleep_duration"),
        _earliest("f_deep").alias("deep_sleep"),
        F.avg("f_stress").alias("avg_stress"),
        _earliest("f_hrv_weekly").alias("hrv_weekly_avg"),
        _earliest("f_hrv_last").alias("hrv_last_night_avg"),
        _earliest("f_hrv_high").alias("hrv_5min_high"),
        _earliest("f_hrv_low").alias("hrv_5min_low"),
        F.avg("f_hrv_reading").alias("hrv_readings_avg"),
        F.avg("f_hrv_legacy").alias("hrv_legacy_avg"),
        F.avg("f_bb").alias("avg_body_battery"),
        F.avg("f_spo2").alias("avg_spo2"),
    )
    avg_hrv = F.coalesce("hrv_last_night_avg", "hrv_weekly_avg", "hrv_readings_avg", "hrv_legacy_avg")
    return agg.select(*keys, "user_id", "date", *[c for c in DAILY_METRICS if c != "avg_hrv"],
                      "hrv_legacy_avg", avg_hrv.alias("avg_hrv"))


def daily_metrics_wide(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Project the daily frame to the fourteen metric columns in order."""
    keys = list(keys or [])
    return daily.select(*keys, "user_id", "date", *DAILY_METRICS)


def respiration_daily(readings: DataFrame) -> DataFrame:
    """Breaths per minute while awake and asleep, per user and day.

    The day's first reading of each of the two averages counts.  Its number stands
    under the metric's own key, or under ``value`` where a reading was corrected.
    """
    keys = {"waking": "avgWakingRespirationValue", "sleeping": "avgSleepRespirationValue"}
    rows = readings.where(F.col("data_type") == "respiration").where(F.col("metric_name").isin(*(f"respiration.{k}" for k in keys.values())))
    first = first_reading_per_day(rows).select("user_id", "date", "metric_name", J.parse_value(F.col("value")).alias("v"))

    def figure(key: str) -> Column:
        chosen = F.when(J.truthy(J.get("v", key)), J.number(J.get("v", key))).when(J.truthy(J.get("v", "value")), J.number(J.get("v", "value")))
        return F.max(F.when(F.col("metric_name") == f"respiration.{key}", chosen))

    days = first.groupBy("user_id", "date").agg(*(figure(key).alias(name) for name, key in keys.items()))
    return days.where("waking is not null or sleeping is not null")


def daily_metrics_flat(flat_rows: DataFrame) -> DataFrame:
    """Daily metrics from readings in the flat layout: bare names with bare values, all at midnight.

    ``flat_rows`` is from ``shred_flat``; the row fetched last counts.  A value that is no
    object is read as if it stood under the reading's name.  Of several names that set
    the same metric, the first in string order does.  A number named ``steps`` counts like
    the stored number of step intervals.
    """
    key = ["user_id", "timestamp", "data_type", "metric_name"]
    newest = flat_rows.groupBy(*key).agg(F.max(F.struct("fetched_at", "value")).alias("row")).select(*key, "row.value", F.try_parse_json("row.value").alias("v"))
    is_count = (F.col("data_type") == "steps") & (F.col("metric_name") == "steps") & J.kind("v").isin("int", "float")
    named = F.to_json(F.create_map(F.when(is_count, F.lit("count")).otherwise(F.col("metric_name")), F.col("v")))
    rows = newest.select(
        "user_id", F.to_date("timestamp").alias("date"), "data_type", F.when(is_count, F.lit("steps.count")).otherwise(F.col("metric_name")).alias("metric_name"),
        F.when(J.is_object("v"), F.col("value")).otherwise(named).alias("value"), F.col("metric_name").alias("name"),
    )
    return daily_metrics_wide(daily_metrics_from_rows(rows, [], "name"))
