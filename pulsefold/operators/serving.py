"""Chart-ready series and dashboard tables.

Series come from readings decoded in *chart* mode: objects keep their keys
in document order, and anything else is wrapped as ``{"value": v}``.  Each
series is a narrow projection (map ``explode`` with per-key rules) and only
the step series and the pivot aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions import jsonv as J

#: Numeric codes of the overnight HRV status (any other value is 3).
HRV_STATUS_CODES = {"POOR": 1, "LOW": 2, "UNBALANCED": 3, "BALANCED": 4, "HIGH": 5}

#: Data types with their own series rules; every other type is generic.
SPECIAL_TYPES = ["steps", "heart_rate", "resting_hr", "sleep", "stress", "hrv"]

#: Name fragments hidden from the HRV metric picker (case-insensitive).
HRV_HIDDEN = ["userprofilepk", "userid", "id", "timestamp", "gmt", "local"]

POINT_COLUMNS = ["user_id", "date", "metric_name", "value"]


def chart_object(value: Column) -> Column:
    """Chart-mode decode: ``map<string,variant>`` in document key order."""
    v0 = F.try_parse_json(value)
    s0 = F.schema_of_variant(v0)
    inner = F.try_variant_get(v0, "$", "string")
    v1 = F.try_parse_json(inner)
    s1 = F.schema_of_variant(v1)

    def wrap(x):
        return F.create_map(F.lit("value"), x)

    return (
        F.when(value.isNull(), wrap(F.lit(None).cast("variant")))
        .when(v0.isNull(), wrap(value.cast("variant")))
        .when(s0.startswith("OBJECT"), F.from_json(value, "map<string,variant>"))
        .when(s0 == "STRING", F.when(v1.isNull(), wrap(inner.cast("variant")))
              .when(s1.startswith("OBJECT"), F.from_json(inner, "map<string,variant>"))
              .otherwise(wrap(v1)))
        .otherwise(wrap(v0))
    )


def decode_values(rows: DataFrame, mode: str = "analytics") -> DataFrame:
    """Stored values as JSON objects, in analytics or chart mode."""
    keys = ["user_id", "timestamp", "data_type", "metric_name"]
    if mode == "chart":
        decoded = F.to_json(chart_object(F.col("value")))
    else:
        v = J.parse_value(F.col("value"))
        decoded = F.when(J.is_object(v), F.to_json(v))
    return rows.select(*keys, decoded.alias("decoded"))


def _decoded(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.to_date("timestamp").alias("date"), chart_object(F.col("value")).alias("obj"))


def _point(name: Column, value: Column) -> Column:
    return F.struct(name.alias("metric_name"), value.alias("value"))


def _points(df: DataFrame, arr: Column) -> DataFrame:
    return df.select("user_id", "date", "timestamp", F.explode(arr).alias("p")).select(
        "user_id", "date", "timestamp", "p.metric_name", "p.value"
    )


def steps_series(rows: DataFrame, with_ts: bool = False) -> DataFrame:
    """Daily steps: the greater of the stored count and the summed intervals."""
    d = _decoded(rows.filter(F.col("data_type") == "steps"))
    name = F.col("metric_name")
    cnt = F.when((name == "steps.count"), J.number(F.col("obj")["count"]))
    itv = F.when(name.startswith("steps.item_"), J.number(F.col("obj")["steps"]))
    d = d.select("user_id", "date", "timestamp", cnt.alias("c"), itv.alias("i")).filter(
        F.col("c").isNotNull() | F.col("i").isNotNull()
    )
    g = d.groupBy("user_id", "date").agg(F.max("c").alias("c"), F.sum("i").alias("i"), F.min("timestamp").alias("timestamp"))
    out = g.select("user_id", "date", "timestamp", F.lit("steps").alias("metric_name"), F.greatest("c", "i").alias("value"))
    return out if with_ts else out.select(*POINT_COLUMNS)


def resting_hr_series(rows: DataFrame, with_ts: bool = False) -> DataFrame:
    d = _decoded(rows.filter(F.col("metric_name") == "heart_rate.restingHeartRate"))
    out = d.select("user_id", "date", "timestamp", F.lit("restingHeartRate").alias("metric_name"),
                   J.number(F.col("obj")["restingHeartRate"]).alias("value")).filter(F.col("value").isNotNull())
    return out if with_ts else out.select(*POINT_COLUMNS)


def _ordered_points(d: DataFrame, rename: dict[str, str], convert=None) -> DataFrame:
    """Points from a row's keys in document order; the first non-number stops the row."""
    names = F.create_map(*[x for k, v in rename.items() for x in (F.lit(k), F.lit(v))])
    relevant = F.filter(F.map_entries(F.col("obj")), lambda e: names[e["key"]].isNotNull())

    def to_point(e):
        num = convert(e) if convert else J.number(e["value"])
        return _point(names[e["key"]], num)

    pts = F.transform(relevant, to_point)
    stop = F.array_position(F.transform(pts, lambda p: p["value"].isNull()), True)
    kept = F.when(stop > 0, F.slice(pts, 1, (stop - 1).cast("int"))).otherwise(pts)
    return _points(d, F.coalesce(F.when(F.size(pts) > 0, kept), F.array().cast(pts_type())))


def pts_type() -> str:
    return "array<struct<metric_name:string,value:double>>"


def sleep_series(rows: DataFrame, hours: bool = False, with_ts: bool = False) -> DataFrame:
    d = _decoded(rows.filter(F.col("data_type") == "sleep"))
    rename = {"sleepTimeSeconds": "sleepTimeSeconds", "totalSleepTimeSeconds": "sleepTimeSeconds",
              "avgOvernightHrv": "avgOvernightHrv", "bodyBatteryChange": "bodyBatteryChange", "hrvStatus": "hrvStatus"}
    codes = F.create_map(*[x for k, v in HRV_STATUS_CODES.items() for x in (F.lit(k), F.lit(float(v)))])

    def convert(e):
        num = J.number(e["value"])
        if hours:
            num = F.when(e["key"].isin("sleepTimeSeconds", "totalSleepTimeSeconds"), num / 3600.0).otherwise(num)
        status = F.coalesce(codes[F.try_variant_get(e["value"], "$", "string")], F.lit(3.0))
        return F.when(e["key"] == "hrvStatus", status).otherwise(num)

    out = _ordered_points(d, rename, convert)
    return out if with_ts else out.select(*POINT_COLUMNS)


def stress_series(rows: DataFrame, with_ts: bool = False) -> DataFrame:
    d = _decoded(rows.filter(F.col("data_type") == "stress"))
    obj = F.col("obj")
    chosen = F.when(F.map_contains_key(obj, "overallStressLevel"), obj["overallStressLevel"]).when(
        F.map_contains_key(obj, "avgStressLevel"), obj["avgStressLevel"])
    out = d.select("user_id", "date", "timestamp", F.lit("stress_level").alias("metric_name"),
                   J.number(chosen).alias("value")).filter(F.col("value").isNotNull())
    return out if with_ts else out.select(*POINT_COLUMNS)


def hrv_series(rows: DataFrame, with_ts: bool = False) -> DataFrame:
    d = _decoded(rows.filter(F.col("data_type") == "hrv"))
    rename = {"weeklyAvg": "weeklyAvg", "lastNightAvg": "lastNightAvg", "lastNight5MinHigh": "lastNight5MinHigh",
              "lastNight5MinLow": "lastNight5MinLow", "hrvValue": "hrvReading", "avgHRV": "avgHRV", "avg_hrv": "avgHRV"}
    out = _ordered_points(d, rename)
    return out if with_ts else out.select(*POINT_COLUMNS)


def numeric_series(rows: DataFrame, with_ts: bool = False, exclude=SPECIAL_TYPES) -> DataFrame:
    d = _decoded(rows.filter(~F.col("data_type").isin(*exclude)) if exclude else rows)
    pts = F.transform(F.map_entries(F.col("obj")), lambda e: _point(
        F.concat(F.col("metric_name"), F.lit("."), e["key"]),
        F.when(F.schema_of_variant(e["value"]).isin("STRING", "BOOLEAN") | ~F.schema_of_variant(e["value"]).rlike("^(OBJECT|ARRAY|VOID)"),
               J.number(e["value"])),
    ))
    out = _points(d, F.filter(pts, lambda p: p["value"].isNotNull()))
    return out if with_ts else out.select(*POINT_COLUMNS)


def metric_series(rows: DataFrame, data_type: str, with_ts: bool = False) -> DataFrame:
    """Dispatch to the series of a data type; bare numbers keep their row's name."""
    v = J.parse_value(F.col("value"))
    kind = J.kind(v)
    bare = rows.filter(kind.isin("int", "float")).select(
        "user_id", F.to_date("timestamp").alias("date"), "timestamp", "metric_name", J.number(v).alias("value"))
    objects = rows.filter(~kind.isin("int", "float") | kind.isNull())
    if data_type == "steps":
        s = steps_series(objects, True)
    elif data_type == "heart_rate":
        s = resting_hr_series(objects, True)
    elif data_type == "sleep":
        s = sleep_series(objects, False, True)
    elif data_type == "stress":
        s = stress_series(objects, True)
    elif data_type == "hrv":
        s = hrv_series(objects, True)
    else:
        s = numeric_series(objects, True, exclude=None)
    out = s.unionByName(bare)
    return out if with_ts else out.select(*POINT_COLUMNS)


def partial_days(rows: DataFrame, min_intervals: int = 80) -> DataFrame:
    """Days with some, but fewer than ``min_intervals``, step intervals."""
    s = rows.filter((F.col("data_type") == "steps") & F.col("metric_name").startswith("steps.item_"))
    g = s.groupBy("user_id", F.to_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("intervals"))
    return g.filter((F.col("intervals") >= 1) & (F.col("intervals") < min_intervals))


def steps_with_status(rows: DataFrame, min_intervals: int = 80) -> DataFrame:
    s = steps_series(rows)
    p = partial_days(rows, min_intervals).select("user_id", "date", F.lit(True).alias("partial"))
    return s.join(p, ["user_id", "date"], "left").select(
        "user_id", "date", F.col("value").alias("steps"),
        F.when(F.col("partial"), F.lit("Partial Data")).otherwise(F.lit("Complete Data")).alias("status"),
    )


def available_metrics(series_with_ts: DataFrame, data_type: str) -> DataFrame:
    """Chartable names per user in first-seen order; the first three are defaults."""
    s = series_with_ts
    if data_type == "hrv":
        s = s.filter(~F.lower(F.col("metric_name")).rlike("|".join(HRV_HIDDEN)))
    g = s.groupBy("user_id", "metric_name").agg(F.min("timestamp").alias("first_seen"))
    pos = F.row_number().over(Window.partitionBy("user_id").orderBy("first_seen", "metric_name")).cast("int")
    return g.select("user_id", "metric_name", pos.alias("position")).withColumn("is_default", F.col("position") <= 3)


def metric_pivot(series: DataFrame, chosen: DataFrame | list[str]) -> DataFrame:
    """Long form of the date-by-metric chart grid: mean per user, date and metric."""
    s = series.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    if isinstance(chosen, list):
        s = s.filter(F.col("metric_name").isin(*chosen))
    else:
        s = s.join(chosen.select("user_id", "metric_name"), ["user_id", "metric_name"], "left_semi")
    return s.groupBy("user_id", "date", "metric_name").agg(F.avg("value").alias("mean_value"))


def latest_analytics(docs: DataFrame, time_range: str = "week") -> DataFrame:
    """Newest stored document per user for one period type."""
    cols = ["user_id", "analytics_type", "time_range", "start_date", "end_date", "metrics", "created_at"]
    d = docs.filter(F.col("time_range") == time_range)
    best = d.groupBy("user_id").agg(F.max_by(F.struct(*cols), "created_at").alias("b"))
    return best.select(*[F.col("b." + c).alias(c) for c in cols])


def _doc_number(doc: Column, key: str) -> Column:
    v = J.get(doc, key)
    return F.when(J.kind(v).isin("int", "float"), J.number(v))


def overview_kpis(latest: DataFrame) -> DataFrame:
    doc = F.try_parse_json("metrics")
    d = latest.select("user_id", doc.alias("doc"))
    return d.select(
        "user_id",
        *[_doc_number(F.col("doc"), k).cast("bigint").alias(k) for k in ["avg_steps", "min_steps", "max_steps"]],
        *[_doc_number(F.col("doc"), k).alias(k) for k in
          ["total_active_time", "avg_resting_hr", "avg_avg_hrv", "avg_sleep_duration", "avg_avg_stress"]],
    )


def _doc_entries(latest: DataFrame) -> DataFrame:
    return latest.select("user_id", F.explode(F.from_json("metrics", "map<string,variant>")).alias("key", "v"))


def top_correlations(latest: DataFrame, k: int = 5) -> DataFrame:
    """The k strongest pairs of each user's correlation object."""
    corr = latest.select("user_id", F.try_variant_get(F.try_parse_json("metrics"), "$.correlations",
                                                       "map<string,map<string,variant>>").alias("c"))
    corr = corr.filter(F.col("c").isNotNull())
    keys = corr.select("user_id", "c", F.explode(F.map_keys("c")).alias("metric1"))
    pairs = keys.select("user_id", "c", "metric1", F.explode(F.map_keys("c")).alias("metric2")).filter(
        F.col("metric1") < F.col("metric2"))
    pairs = pairs.select("user_id", "metric1", "metric2",
                         J.number(F.col("c")[F.col("metric2")][F.col("metric1")]).alias("correlation"))
    w = Window.partitionBy("user_id").orderBy(F.abs("correlation").desc_nulls_last(), "metric1", "metric2")
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "user_id", "rank", "metric1", "metric2", "correlation")


def pct_change_table(latest: DataFrame) -> DataFrame:
    e = _doc_entries(latest).filter(F.col("key").endswith("_pct_change"))
    return e.select("user_id", F.regexp_replace("key", "_pct_change$", "").alias("metric"),
                    F.when(J.kind(F.col("v")).isin("int", "float"), J.number(F.col("v"))).alias("change"))


def trend_table(latest: DataFrame) -> DataFrame:
    e = _doc_entries(latest).filter(F.col("key").endswith("_trend"))
    slope, p, r2 = J.get(F.col("v"), "slope"), J.get(F.col("v"), "p_value"), J.get(F.col("v"), "r_squared")

    def num(x):
        return F.when(J.kind(x).isin("int", "float"), J.number(x))

    e = e.select("user_id", F.regexp_replace("key", "_trend$", "").alias("metric"),
                 num(slope).alias("slope"), num(p).alias("p_value"), num(r2).alias("r2"))
    e = e.filter(F.col("slope").isNotNull() & F.col("p_value").isNotNull())
    return e.select(
        "user_id", "metric",
        F.when(F.col("slope") > 0, F.lit("Increasing")).otherwise(F.lit("Decreasing")).alias("direction"),
        F.when(F.col("p_value") < 0.05, F.lit("Significant")).otherwise(F.lit("Not Significant")).alias("significance"),
        "p_value", F.coalesce("r2", F.lit(0.0)).alias("r_squared"),
    )
