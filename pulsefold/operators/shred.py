"""Shredding vendor deliveries (JSON payloads) into reading rows.

One delivery (user, requested date, data type, fetch time, payload) becomes
many readings.  Repeated deliveries are dropped first, which takes the only
shuffle.  Then every delivery is turned into an array of rows with higher-order
functions on its parsed document, the array is de-duplicated in place, and one
``explode`` emits the rows.  The cost is linear in the payload bytes, and a busy
account's deliveries spread over all tasks like any other.

Rows without a time of their own (summaries, list items) get the delivery's
base time with the microsecond field set to a running ordinal, in branch
order: top-level scalars, HRV summary, HRV readings, sleep fields, series
samples without a usable time; lists use 0 for the count and i + 1 for item i.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsefold.functions import jsonv as J

DELIVERY = ["user_id", "date", "data_type", "fetched_at"]

HRV_SUMMARY_FIELDS = ["weeklyAvg", "lastNightAvg", "lastNight5MinHigh", "lastNight5MinLow", "hrvValue"]
SLEEP_FIELDS = ["sleepTimeSeconds", "totalSleepTimeSeconds", "deepSleepSeconds", "napTimeSeconds"]
MAX_LIST_ITEMS = 250

BRANCHES = ["scalar", "hrv_summary", "hrv_reading", "sleep", "series", "list", "value"]


def base_time(date: Column) -> Column:
    """Base time of a delivery from its requested date text.

    A date with a ``T`` and a ``+`` or ``Z`` is an ISO-8601 instant; anything
    else must be ``YYYY-MM-DD`` and means midnight UTC.  Null when unusable.
    """
    iso = date.contains("T") & (date.contains("+") | date.contains("Z"))
    plain = F.when(date.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(date, F.lit("yyyy-MM-dd")))
    return F.when(iso, F.regexp_replace(date, "Z", "+00:00").try_cast("timestamp")).otherwise(plain)


def base_timestamps(payloads: DataFrame) -> DataFrame:
    """Each distinct delivery with its base time and whether it is usable."""
    d = payloads.dropDuplicates(DELIVERY).select(*DELIVERY, base_time(F.col("date")).alias("base_time"))
    return d.withColumn("usable", F.col("base_time").isNotNull())


def _is_container(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return F.coalesce(s.startswith("OBJECT") | s.startswith("ARRAY"), F.lit(False))


def _wrap(key: Column, v: Column) -> Column:
    """JSON text ``{key: v}`` with v copied as is (JSON null stays null)."""
    return F.to_json(F.create_map(key, v))


def _row(branch: str, metric: Column, value: Column, own_ts: Column | None = None) -> Column:
    return F.struct(
        F.lit(branch).alias("branch"),
        metric.alias("metric_name"),
        value.alias("value"),
        (own_ts if own_ts is not None else F.lit(None).cast("timestamp")).alias("own_ts"),
    )


def _sample_time(e0: Column) -> Column:
    """Own time of a series sample: epoch ms, epoch s or ISO-8601 text."""
    s = F.schema_of_variant(e0)
    x = F.try_variant_get(e0, "$", "double")
    is_num = s.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    text = F.try_variant_get(e0, "$", "string")
    from_num = F.when(x > 1e12, F.timestamp_micros(F.round(x * 1000.0).cast("bigint"))).when(
        x > 1e9, F.timestamp_micros(F.round(x * 1000000.0).cast("bigint"))
    )
    from_text = F.regexp_replace(text, "Z", "+00:00").try_cast("timestamp")
    dated = text.rlike(r"^\s*\d{4}-\d{2}-\d{2}")  # a clock time alone would get today's date
    return F.when(is_num, from_num).when((s == "STRING") & dated, from_text)


def delivery_rows(payloads: DataFrame, max_items: int = MAX_LIST_ITEMS) -> DataFrame:
    """Per usable delivery: an array of shredded rows (before explode).

    Returns the delivery columns plus ``raw_data``, ``base_time`` and
    ``rows``: array<struct<branch, metric_name, value, own_ts, rel, after_fixed, seq>>.
    """
    dtype = F.col("data_type")
    src = payloads.filter(F.col("payload").isNotNull()).dropDuplicates(DELIVERY)
    src = src.select(*DELIVERY, "payload", base_time(F.col("date")).alias("base_time"),
                     F.try_parse_json("payload").alias("doc"))
    src = src.filter(F.col("base_time").isNotNull() & F.col("doc").isNotNull())
    src = src.select(
        *DELIVERY, "payload", "base_time", "doc",
        F.schema_of_variant("doc").alias("kind"),
        F.from_json("payload", "map<string,variant>").alias("m"),
    )
    prefix = F.concat(dtype, F.lit("."))
    empty = F.array().cast("array<struct<branch:string,metric_name:string,value:string,own_ts:timestamp>>")
    # Each branch is guarded at its leaves (null input gives an empty branch),
    # keeping the expression free of large nested conditionals.
    entries = F.map_entries(F.col("m"))

    def nz(arr: Column) -> Column:
        return F.coalesce(arr, empty)

    scalars = nz(F.transform(
        F.filter(entries, lambda e: ~_is_container(e["value"])),
        lambda e: _row("scalar", F.concat(prefix, e["key"]), _wrap(e["key"], e["value"])),
    ))
    hs = F.col("hs")
    hrv_summary = F.filter(
        F.array(*[
            F.when(J.get(hs, f).isNotNull() & ~F.is_variant_null(J.get(hs, f)),
                   _row("hrv_summary", F.lit("hrv." + f), _wrap(F.lit(f), J.get(hs, f))))
            for f in HRV_SUMMARY_FIELDS
        ]),
        lambda r: r.isNotNull(),
    )
    hrv_readings = nz(F.filter(
        F.transform(F.col("hrv_list"), lambda el, i: F.when(
            J.get(el, "hrvValue").isNotNull(),
            _row("hrv_reading", F.concat(F.lit("hrv.hrvReading_"), i.cast("string")), _wrap(F.lit("hrvValue"), J.get(el, "hrvValue"))),
        )),
        lambda r: r.isNotNull(),
    ))

    def sleep_fields(obj: Column, require_scalar: bool) -> Column:
        cells = []
        for f in SLEEP_FIELDS:
            val = J.get(obj, f)
            ok = val.isNotNull() & ~F.is_variant_null(val)
            if require_scalar:
                ok = ok & ~_is_container(val)
            cells.append(F.when(ok, _row("sleep", F.lit("sleep." + f), _wrap(F.lit(f), val))))
        return F.filter(F.array(*cells), lambda r: r.isNotNull())

    sleep_entries = F.filter(F.map_entries(F.col("sleep_m")), lambda e: J.is_object(e["value"]))
    sleep = nz(F.concat(F.flatten(F.transform(sleep_entries, lambda e: sleep_fields(e["value"], False))),
                        sleep_fields(F.col("sleep_doc"), True)))

    series_entries = F.filter(
        entries,
        lambda e: (e["key"].endswith("Values") | e["key"].endswith("ValuesArray"))
        & F.coalesce(F.schema_of_variant(e["value"]).startswith("ARRAY"), F.lit(False)),
    )

    def samples(e):
        name = F.concat(prefix, F.replace(F.replace(e["key"], F.lit("ValuesArray"), F.lit("")), F.lit("Values"), F.lit("")))
        items = F.try_variant_get(e["value"], "$", "array<variant>")
        lists = F.filter(F.transform(items, lambda x: F.try_variant_get(x, "$", "array<variant>")),
                         lambda a: a.isNotNull() & (F.size(a) >= 2))
        return F.transform(lists, lambda a: _row(
            "series", name,
            F.to_json(F.create_map(F.lit("value"), F.when(F.size(a) == 2, a[1]).otherwise(F.to_variant_object(F.slice(a, 2, F.size(a) - 1))))),
            _sample_time(a[0]),
        ))

    series = nz(F.flatten(F.transform(series_entries, samples)))

    arr = F.col("arr")
    count_row = F.transform(F.when(arr.isNotNull(), F.array(F.size(arr))), lambda n: _row(
        "list", F.concat(prefix, F.lit("count")), F.to_json(F.create_map(F.lit("count"), n.cast("variant")))))
    item_rows = F.transform(F.col("items"), lambda it, i: _row(
        "list", F.concat(prefix, F.lit("item_"), i.cast("string")), F.to_json(it)))
    list_rows = F.concat(nz(count_row), nz(item_rows))
    scalar_payload = nz(F.transform(F.col("bare"), lambda b: _row("value", F.concat(prefix, F.lit("value")),
                                                               F.to_json(F.create_map(F.lit("value"), b)))))
    kind = F.col("kind")
    is_obj = kind.startswith("OBJECT")
    is_arr = kind.startswith("ARRAY")
    is_scalar = ~is_obj & ~is_arr & (kind != "VOID")
    inputs = src.select(
        *DELIVERY, "base_time",
        F.when(is_obj | is_arr, F.col("payload")).alias("raw_data"),
        "m",
        F.when((dtype == "hrv") & J.is_object(F.col("m")["hrvSummary"]), F.col("m")["hrvSummary"]).alias("hs"),
        F.when(dtype == "hrv", F.filter(F.try_variant_get(F.col("m")["hrvReadings"], "$", "array<variant>"),
                                        lambda el: J.is_object(el))).alias("hrv_list"),
        F.when(dtype == "sleep", F.col("m")).alias("sleep_m"),
        F.when((dtype == "sleep") & is_obj, F.col("doc")).alias("sleep_doc"),
        F.try_variant_get("doc", "$", "array<variant>").alias("arr"),
        F.when(F.size(F.try_variant_get("doc", "$", "array<variant>")) <= max_items,
               F.try_variant_get("doc", "$", "array<variant>")).alias("items"),
        F.when(is_scalar, F.array(F.col("doc"))).alias("bare"),
    )
    staged = inputs.select(
        *DELIVERY, "base_time", "raw_data",
        F.concat(scalars, F.coalesce(hrv_summary, empty), hrv_readings, sleep, list_rows, scalar_payload).alias("fixed"),
        series.alias("series"),
    )
    # Number the rows: positions give the ordinals of rows without a time;
    # series samples without a usable time continue after the fixed rows.
    # Lambdas only read their own element, so each array is walked once.

    def numbered(r, i, after_fixed, seq_base, own):
        return F.struct(
            r["branch"].alias("branch"), r["metric_name"].alias("metric_name"), r["value"].alias("value"),
            (r["own_ts"] if own else F.lit(None).cast("timestamp")).alias("own_ts"),
            i.cast("bigint").alias("rel"), F.lit(after_fixed).alias("after_fixed"),
            (F.lit(seq_base).cast("bigint") + i.cast("bigint")).alias("seq"),
        )

    series_seq = 1 << 40
    listed = staged.select(
        *DELIVERY, "base_time", "raw_data", F.size("fixed").cast("bigint").alias("n_fixed"),
        F.concat(
            F.transform("fixed", lambda r, i: numbered(r, i, False, 0, False)),
            F.transform("series", lambda r, i: F.when(r["own_ts"].isNotNull(), numbered(r, i, False, series_seq, True))),
        ).alias("rows"),
        F.transform(F.filter(F.transform(F.when(F.exists("series", lambda r: r["own_ts"].isNull()), F.col("series")),
                                         lambda r, i: F.struct(r.alias("r"), i.alias("i"))),
                             lambda x: x["r"]["own_ts"].isNull()),
                    lambda x, j: numbered(x["r"], j, True, 0, False).withField("seq", F.lit(series_seq) + x["i"].cast("bigint"))
                    ).alias("untimed"),
    )
    return listed.select(
        *DELIVERY, "base_time", "raw_data", "n_fixed",
        F.when(F.col("untimed").isNull(), F.col("rows")).otherwise(F.filter(F.concat("rows", "untimed"), lambda r: r.isNotNull())).alias("rows"),
    )


def shred_payloads(payloads: DataFrame, max_items: int = MAX_LIST_ITEMS, with_branch: bool = False, raw: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """All reading rows of every usable delivery.

    ``raw`` makes what all rows of a delivery carry as ``raw_data`` from its text, once per delivery.

    A repeated (timestamp, metric_name) within one delivery keeps the later row: the
    delivery's rows go into a map in their order, where the last entry of a key wins.
    """
    d = delivery_rows(payloads, max_items)
    micro0 = F.unix_micros(F.date_trunc("second", F.col("base_time")))

    def entry(r):
        ordinal = r["rel"] + F.when(r["after_fixed"], F.col("n_fixed")).otherwise(F.lit(0).cast("bigint"))
        ts = F.coalesce(F.unix_micros(r["own_ts"]), F.col("micro0") + ordinal % F.lit(1000000))
        row = F.struct(ts.alias("micros"), r["metric_name"].alias("metric_name"), r["value"].alias("value"), r["branch"].alias("branch"))
        return F.struct(F.concat(ts.cast("string"), F.lit(" "), r["metric_name"]).alias("key"), row.alias("row"))

    in_order = F.array_sort("rows", lambda x, y: F.signum(x["seq"] - y["seq"]).cast("int"))
    ordered = F.when(F.exists("rows", lambda r: r["after_fixed"]), in_order).otherwise(F.col("rows"))
    d = d.select(*DELIVERY, "raw_data", "n_fixed", micro0.alias("micro0"), ordered.alias("rows"))
    d = d.select(*DELIVERY, raw(F.col("raw_data")).alias("raw_data"), F.map_from_entries(F.transform("rows", entry)).alias("rows"))
    out = d.select(*DELIVERY, "raw_data", F.explode(F.map_values("rows")).alias("r")).select(
        *DELIVERY, F.timestamp_micros("r.micros").alias("timestamp"), "r.metric_name", "r.value", "raw_data", "r.branch"
    )
    return out if with_branch else out.drop("branch")


#: Deliveries that can hold rows of a branch: their data type, and how their text begins.
BRANCH_SOURCES = {
    "scalar": (None, r"^\s*\{"), "hrv_summary": ("hrv", r"^\s*\{"), "hrv_reading": ("hrv", r"^\s*\{"), "sleep": ("sleep", r"^\s*\{"),
    "series": (None, r"^\s*\{"), "list": (None, r"^\s*\["), "value": (None, r"^\s*[^\s\[{]"),
}


def shred_branch(payloads: DataFrame, branch: str, max_items: int = MAX_LIST_ITEMS) -> DataFrame:
    """Rows of one branch of the shred, with the timestamps of the full shred; other deliveries aren't parsed."""
    data_type, begins = BRANCH_SOURCES[branch]
    source = payloads.where(F.col("payload").rlike(begins))
    source = source if data_type is None else source.where(F.col("data_type") == data_type)
    return shred_payloads(source, max_items, with_branch=True).filter(F.col("branch") == branch).drop("branch")


def shred_flat(payloads: DataFrame) -> DataFrame:
    """Flat layout: one row per top-level key, bare name and JSON value, at midnight."""
    src = payloads.filter(F.col("payload").isNotNull()).dropDuplicates(DELIVERY).select(
        *DELIVERY, base_time(F.col("date")).alias("base_time"), F.from_json("payload", "map<string,variant>").alias("m")
    ).filter(F.col("base_time").isNotNull() & F.col("m").isNotNull())
    return src.select(*DELIVERY, F.date_trunc("day", "base_time").alias("timestamp"), F.explode("m").alias("metric_name", "v")).select(
        *DELIVERY, "timestamp", "metric_name", F.to_json("v").alias("value")
    )


def delivery_texts(payloads: DataFrame) -> DataFrame:
    """The texts that readings of usable deliveries carry as ``raw_data``, each with where it came from."""
    usable = payloads.where(base_time(F.col("date")).isNotNull() & _is_container(F.try_parse_json("payload")))
    return usable.select("user_id", "data_type", F.col("fetched_at").alias("created_at"), F.col("payload").alias("raw_data"))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Deliveries that cannot be shredded, with the reason (quarantine)."""
    src = payloads.filter(F.col("payload").isNotNull()).dropDuplicates(DELIVERY)
    bt = base_time(F.col("date"))
    reason = F.when(bt.isNull(), F.lit("unusable date")).when(F.try_parse_json("payload").isNull(), F.lit("invalid JSON"))
    return src.select(*DELIVERY, "payload", reason.alias("reason")).filter(F.col("reason").isNotNull())


def sleep_stages(payloads: DataFrame) -> DataFrame:
    """Hours of light, REM, awake and deep sleep per user and night.

    Of a night's deliveries only the newest usable one counts; older ones fill no
    gaps.  A stage is read from the nested summary, else from the top level.
    """
    fields = {"light_sleep": "lightSleepSeconds", "rem_sleep": "remSleepSeconds", "awake": "awakeSleepSeconds", "deep_sleep": "deepSleepSeconds"}
    found = payloads.where(F.col("data_type") == "sleep").select("user_id", F.to_date(base_time(F.col("date"))).alias("date"), "fetched_at", "payload", F.try_parse_json("payload").alias("doc"))
    usable = found.where(F.col("date").isNotNull() & F.schema_of_variant("doc").startswith("OBJECT"))

    def hours(field: str) -> Column:
        at = lambda path: F.try_variant_get("doc", path, "variant")
        held = lambda v: v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(True))
        number = lambda v: F.when(F.schema_of_variant(v).rlike("^(BIGINT|DOUBLE|DECIMAL|FLOAT|INT|SMALLINT|TINYINT)"), F.try_variant_get(v, "$", "double"))
        nested, top = at(f"$.dailySleepDTO.{field}"), at(f"$.{field}")
        return F.when(held(nested), number(nested)).otherwise(number(top)) / 3600

    stages = usable.select("user_id", "date", F.struct("fetched_at", "payload", *(hours(f).alias(c) for c, f in fields.items())).alias("night"))
    newest = stages.groupBy("user_id", "date").agg(F.max("night").alias("night")).select("user_id", "date", *(f"night.{c}" for c in fields))
    return newest.where(F.coalesce(*fields).isNotNull())
