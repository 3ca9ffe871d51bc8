"""Jobs over a folder of stored tables.

Each job takes a Spark session and the folder that holds the tables
(``<root>/<table>.parquet``) and returns its result as a DataFrame.  Jobs
whose purpose is to store something (compacted readings, upserted metrics,
analytics documents, reports) write to a fresh folder under the session's
shared folder and return the table read back from there.

Defaults follow the stored data's span: analyses run as of
2026-09-29 00:00 UTC and validation covers 2026-06-01 to 2026-09-28.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.operators import daily as D
from pulsefold.operators import periods as P
from pulsefold.operators import readings as R
from pulsefold.operators import timeseries as TS
from pulsefold.operators import validation as V
from pulsefold.plans import analytics as A
from pulsefold.sources.tables import read_table

AS_OF = "2026-09-29 00:00:00"
VALIDATION_START = "2026-06-01"
VALIDATION_END = "2026-09-28"


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def _current(spark: SparkSession, root: str, with_raw: bool = False) -> DataFrame:
    return R.current_readings(_readings(spark, root), with_raw=with_raw)


# ----- scans ---------------------------------------------------------------

def scan_user_window(spark, root, as_of=AS_OF, days_back=30, user_id=None):
    """Each user's readings in an analytics look-back window, with their UTC date."""
    return R.scan_user_window(_readings(spark, root), as_of, days_back, user_id)


def scan_recent(spark, root, as_of=AS_OF, days_back=30, data_type=None):
    """Readings newer than a look-back bound, optionally of one data type."""
    return R.scan_recent(_readings(spark, root), as_of, days_back, data_type)


def scan_date_range(spark, root, start=VALIDATION_START, end=VALIDATION_END, user_id=None):
    """Readings of an inclusive range of calendar dates, optionally for one user."""
    return R.scan_date_range(_readings(spark, root), start, end, user_id)


def reading_count(spark, root):
    """Rows of the readings table as landed and as distinct reading keys."""
    return R.reading_count(_readings(spark, root))


def period_windows(spark, root, as_of=AS_OF):
    """Readings assigned to the week, month and quarter windows ending at ``as_of``."""
    r = A.windowed_rows(_readings(spark, root), as_of)
    return R.period_windows(r, as_of).select(
        "user_id", "time_range", "start_date", "end_date", "timestamp", "data_type", "metric_name", "value"
    )


def first_reading_per_day(spark, root):
    """Earliest current reading per user, day, data type and metric name."""
    return R.first_reading_per_day(_current(spark, root)).select(
        "user_id", "date", "data_type", "metric_name", "value", "first_ts", "last_ts"
    )


# ----- daily metrics -------------------------------------------------------

def _daily(spark, root, intraday="first", types=D.DAILY_TYPES):
    """Daily metrics from readings of some data types; no others are read."""
    cur = R.current_readings(_readings(spark, root).where(F.col("data_type").isin(*types)), with_raw=False, dated=True)
    if intraday == "first":
        return D.daily_metrics_from_rows(R.first_reading_per_day(cur), [], "last_ts", types=types)
    return D.daily_metrics_from_rows(cur, [], "timestamp", types=types)


def daily_metrics(spark, root):
    """All fourteen daily metrics per user and day in one wide row."""
    return D.daily_metrics_wide(_daily(spark, root))


def daily_metrics_all_samples(spark, root):
    """Daily metrics from every sample of the day instead of the first of each series."""
    return D.daily_metrics_wide(_daily(spark, root, "all"))


def daily_metrics_flat(spark, root, table="payloads"):
    """Daily metrics from flat-layout readings, as the flat shredder makes them from the deliveries in ``table``."""
    from pulsefold.operators.shred import shred_flat as flat

    return D.daily_metrics_flat(flat(read_table(spark, root, table)))


def daily_metrics_flat_layout(spark, root):
    """The same for the archived deliveries of the whole span."""
    return daily_metrics_flat(spark, root, "payload_archive")


def _daily_column(spark, root, types, cols, not_null):
    d = _daily(spark, root, types=types)
    return d.filter(not_null).select("user_id", "date", *cols)


def daily_steps(spark, root):
    """Daily step total: the greater of the stored interval count and the interval sum."""
    return _daily_column(spark, root, ["steps"], ["steps"], F.col("steps").isNotNull())


def daily_avg_hr(spark, root):
    """Daily average heart rate from each series' first sample of the day."""
    return _daily_column(spark, root, ["heart_rate"], ["avg_hr"], F.col("avg_hr").isNotNull())


def daily_resting_hr(spark, root):
    """Daily resting heart rate, dedicated resting readings overriding summaries."""
    return _daily_column(spark, root, ["heart_rate", "resting_hr"], ["resting_hr"], F.col("resting_hr").isNotNull())


def daily_sleep(spark, root):
    """Nightly sleep duration and deep sleep in hours."""
    return _daily_column(spark, root, ["sleep"], ["sleep_duration", "deep_sleep"],
                         F.col("sleep_duration").isNotNull() | F.col("deep_sleep").isNotNull())


def daily_stress(spark, root):
    """Daily average stress, pooling summaries with the first stress sample."""
    return _daily_column(spark, root, ["stress"], ["avg_stress"], F.col("avg_stress").isNotNull())


def daily_hrv(spark, root):
    """Daily HRV figures: weekly and nightly averages, extremes, readings mean, legacy mean."""
    cols = ["hrv_weekly_avg", "hrv_last_night_avg", "hrv_5min_high", "hrv_5min_low", "hrv_readings_avg", "hrv_legacy_avg"]
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
    return _daily_column(spark, root, ["hrv"], cols, cond)


def daily_primary_hrv(spark, root):
    """One headline HRV figure per user and day by a fixed order of preference."""
    return _daily_column(spark, root, ["hrv"], ["avg_hrv"], F.col("avg_hrv").isNotNull())


def daily_body_battery(spark, root):
    """Daily average energy level (body battery)."""
    return _daily_column(spark, root, ["body_battery"], ["avg_body_battery"], F.col("avg_body_battery").isNotNull())


def daily_spo2(spark, root):
    """Daily average blood-oxygen saturation."""
    return _daily_column(spark, root, ["spo2"], ["avg_spo2"], F.col("avg_spo2").isNotNull())


# ----- period statistics ---------------------------------------------------

def _stats(spark, root, as_of):
    daily, stats = A.period_stats(_readings(spark, root), as_of)
    return daily, stats


def period_summary(spark, root, as_of=AS_OF):
    """Mean, minimum and maximum of the main daily metrics per user and period."""
    _, stats = _stats(spark, root, as_of)
    out = A.window_dates(P.period_summary(stats, A.WINDOW_KEYS), as_of)
    return out.select("user_id", "time_range", "start_date", "end_date", "metric", "avg_value", "min_value", "max_value")


def deep_sleep_ratio(spark, root, as_of=AS_OF):
    """Share of sleep spent in deep sleep per user and period (ratio of means)."""
    _, stats = _stats(spark, root, as_of)
    return P.deep_sleep_ratio(stats, A.WINDOW_KEYS).select("user_id", "time_range", "ratio")


def metric_trends(spark, root, as_of=AS_OF):
    """Linear trend of each daily metric per user and period with its significance."""
    _, stats = _stats(spark, root, as_of)
    return P.metric_trends(stats, A.WINDOW_KEYS).select(
        "user_id", "time_range", "metric", "n", "slope", "r_squared", "p_value", "significant"
    )


def metric_pct_change(spark, root, as_of=AS_OF):
    """Percent change of each daily metric from the first to the last observed day."""
    _, stats = _stats(spark, root, as_of)
    return P.metric_pct_change(stats, A.WINDOW_KEYS).select("user_id", "time_range", "metric", "pct_change")


def correlation_matrix(spark, root, as_of=AS_OF):
    """Pearson correlation between every pair of daily metrics per user and period."""
    daily, stats = _stats(spark, root, as_of)
    return P.correlation_matrix(daily, stats, A.WINDOW_KEYS).select(
        "user_id", "time_range", "metric1", "metric2", "correlation"
    )


def important_correlations(spark, root, as_of=AS_OF):
    """Notable metric pairs per user and period, graded moderate or strong."""
    daily, stats = _stats(spark, root, as_of)
    m = P.correlation_matrix(daily, stats, A.WINDOW_KEYS)
    return P.important_correlations(m, A.WINDOW_KEYS).select(
        "user_id", "time_range", "metric1", "metric2", "correlation", "strength"
    )


def user_analytics_documents(spark, root, as_of=AS_OF):
    """The analytics document of every user and period as one JSON object."""
    return A.user_analytics_documents(_readings(spark, root), as_of)


# ----- time-series queries -------------------------------------------------

def heart_rate_hourly(spark, root):
    """Hourly heart-rate rollup per user over all time."""
    return TS.heart_rate_hourly(_current(spark, root))


def hourly_heart_rate(spark, root, day="2026-09-20", user_id=None):
    """Mean heart rate per hour of one day."""
    r = _readings(spark, root)
    lo = F.lit(str(day)).cast("date").cast("timestamp")
    r = r.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < lo + F.expr("INTERVAL 1 DAY")))
    return TS.hourly_heart_rate(R.current_readings(r, with_raw=False), day, user_id)


def recent_step_counts(spark, root, as_of=AS_OF, days=7):
    """Stored step-count readings of the last week per user."""
    r = _readings(spark, root).filter(F.col("timestamp") >= R.minus_days(as_of, days))
    return TS.recent_step_counts(R.current_readings(r, with_raw=False), as_of, days)


def daily_max_stress(spark, root, as_of=AS_OF, days=30):
    """Highest stress sample per user and day over the last month."""
    r = _readings(spark, root).filter(F.col("timestamp") >= R.minus_days(as_of, days))
    return TS.daily_max_stress(R.current_readings(r, with_raw=False), as_of, days)


def daily_avg_resting_hr(spark, root, as_of=AS_OF, days=90):
    """Average stored resting heart rate per user and day over the last quarter."""
    r = _readings(spark, root).filter(F.col("timestamp") >= R.minus_days(as_of, days))
    return TS.daily_avg_resting_hr(R.current_readings(r, with_raw=False), as_of, days)


def sleep_resting_hr_correlation(spark, root, as_of=AS_OF, days=30):
    """Correlation between nightly sleep hours and resting heart rate per user."""
    r = _readings(spark, root).filter(F.col("timestamp") >= R.minus_days(as_of, days))
    return TS.sleep_resting_hr_correlation(R.current_readings(r, with_raw=False), as_of, days)


# ----- validation ----------------------------------------------------------

def _rules(spark, root):
    return read_table(spark, root, "validation_rules")


def _range_rows(spark, root, start, end, user_id=None):
    return R.scan_date_range(_readings(spark, root), start, end, user_id)


def validate_readings(spark, root, start=None, end=None):
    """A validity verdict for every current reading with the first failing check's message."""
    rows = _range_rows(spark, root, start, end) if start and end else _current(spark, root).drop("raw_data", "created_at")
    return V.validate_readings(rows, _rules(spark, root))


def long_enough_sleep(value):
    """Example check of a rule: sleep of under four hours is suspicious."""
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise TypeError("not a number")
    return value >= 14400, "Sleep shorter than 4 hours"


def validate_with_custom_checks(spark, root, checks=None):
    """Verdicts for every current reading, where rules can carry a check function of the caller's.

    ``checks`` maps (data type, rule key) to a function from a value to (valid, message).
    """
    checks = checks or {("sleep", "sleepTimeSeconds"): long_enough_sleep}
    return V.validate_readings(_current(spark, root), _rules(spark, root), checks)


def check_json(spark, root):
    """Readings of rule-bearing types whose stored value cannot be read as JSON."""
    return V.check_json(_current(spark, root), _rules(spark, root))


def match_rules(spark, root):
    """The validation rule that applies to each reading, if any."""
    return V.match_rules(_current(spark, root), _rules(spark, root))


def select_checked_value(spark, root):
    """The part of each reading's JSON that its matched rule checks."""
    return V.select_checked_value(_current(spark, root), _rules(spark, root))


def check_required(spark, root):
    """Readings whose required rule value is missing or null."""
    return V.check_required(_current(spark, root), _rules(spark, root))


def check_type(spark, root):
    """Readings whose checked value is not of an allowed type."""
    return V.check_type(_current(spark, root), _rules(spark, root))


def check_range(spark, root):
    """Readings whose checked number lies outside the rule's inclusive bounds."""
    return V.check_range(_current(spark, root), _rules(spark, root))


def whole_number_check(value):
    """Example custom check: a checked number must be a whole number."""
    if isinstance(value, bool) or value is None:
        return True, None
    if isinstance(value, (int, float)):
        if float(value) != int(value):
            return False, f"Value {value} is not a whole number"
        return True, None
    return True, None


def check_custom(spark, root, check=whole_number_check):
    """Run a user-supplied check function on every checked value."""
    return V.check_custom(_current(spark, root), _rules(spark, root), check)


def _results(spark, root, start, end, user_id=None):
    return V.validate_readings(_range_rows(spark, root, start, end, user_id), _rules(spark, root))


def _type_stats(spark, root, start, end, user_id=None):
    """Per-type statistics of a run, stored: a handful of rows that later steps read several times."""
    from pulsefold.session import shared_dir

    shared_dir(spark)
    return V.type_stats(_results(spark, root, start, end, user_id)).checkpoint()


def validation_type_stats(spark, root, start=VALIDATION_START, end=VALIDATION_END, user_id=None):
    """Per data type validation counts and the metric names seen."""
    res = _results(spark, root, start, end, user_id)
    return V.type_stats(res).select("data_type", "total_records", "valid_records", "invalid_records", "metrics")


def validation_summary(spark, root, start=VALIDATION_START, end=VALIDATION_END, user_id=None):
    """One-line summary of a validation run."""
    stats = V.type_stats(_results(spark, root, start, end, user_id))
    g = stats.agg(
        F.sort_array(F.collect_list("data_type")).alias("data_types_found"),
        F.coalesce(F.sum("total_records"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum("valid_records"), F.lit(0)).cast("bigint").alias("valid_records"),
        F.coalesce(F.sum("invalid_records"), F.lit(0)).cast("bigint").alias("invalid_records"),
    )
    return g.select(
        F.lit(str(start)).cast("date").alias("start_date"), F.lit(str(end)).cast("date").alias("end_date"),
        F.lit(user_id).cast("bigint").alias("user_id"), "data_types_found", "total_records", "valid_records", "invalid_records",
    )


def validation_errors(spark, root, start=VALIDATION_START, end=VALIDATION_END, user_id=None):
    """Every reading that failed validation, with ISO time, message and value."""
    return V.errors(_results(spark, root, start, end, user_id))


def quality_scores(spark, root, start=VALIDATION_START, end=VALIDATION_END, user_id=None):
    """Share of valid readings and share of rule-bearing data types present."""
    return V.quality_scores(V.type_stats(_results(spark, root, start, end, user_id)), _rules(spark, root))


def error_distribution(spark, root, start=VALIDATION_START, end=VALIDATION_END, user_id=None):
    """Error rate per data type of a validation run."""
    return V.error_distribution(V.type_stats(_results(spark, root, start, end, user_id)))


def missing_data_types(spark, root, start=VALIDATION_START, end=VALIDATION_END, user_id=None):
    """Rule-bearing data types without readings in the range."""
    rows = _readings(spark, root).filter(R.date_bounds_filter(start, end))
    if user_id is not None:
        rows = rows.filter(F.col("user_id") == F.lit(user_id))
    return V.missing_data_types(rows.select("data_type").distinct(), _rules(spark, root))


def quality_recommendations(spark, root, start=VALIDATION_START, end=VALIDATION_END, user_id=None):
    """Ordered recommendations from a validation run's scores and statistics."""
    return V.recommendations(_type_stats(spark, root, start, end, user_id), _rules(spark, root), start, end)


# ----- JSON values ---------------------------------------------------------

def decode_values(spark, root, mode="analytics"):
    """Stored values as JSON objects, in the analytics or the chart flavour."""
    from pulsefold.operators.serving import decode_values as decode

    return decode(_current(spark, root), mode)


def extract_json_path(spark, root, path="generic.vo2MaxValue"):
    """One value per reading by a dotted path through nested objects."""
    from pulsefold.functions import jsonv as J

    cur = _current(spark, root)
    v = F.try_parse_json("value")
    for step in path.split("."):
        v = J.get(v, step)
    text = F.when(v.isNull() | F.is_variant_null(v), F.lit(None)).otherwise(F.to_json(v))
    return cur.select("user_id", "timestamp", "data_type", "metric_name", text.alias("extracted"))


# ----- payloads ------------------------------------------------------------

def _payloads(spark, root):
    return read_table(spark, root, "payloads")


def base_timestamp(spark, root):
    """Each delivery's base time from its requested date text."""
    from pulsefold.operators.shred import base_timestamps

    return base_timestamps(_payloads(spark, root))


def shred_payloads(spark, root, max_items=250):
    """Every usable delivery turned into reading rows."""
    from pulsefold.operators.shred import shred_payloads as shred

    return shred(_payloads(spark, root), max_items)


def _branch(name):
    def job(spark, root, max_items=250):
        from pulsefold.operators.shred import shred_branch

        rows = shred_branch(_payloads(spark, root), name, max_items)
        cols = ["user_id", "date", "data_type", "fetched_at", "timestamp", "metric_name", "value"]
        return rows.select(*cols, "raw_data") if name == "value" else rows.select(*cols)
    return job


def shred_scalars(spark, root):
    """Top-level scalar fields of object deliveries as one-key readings."""
    return _branch("scalar")(spark, root)


def shred_hrv_summary(spark, root):
    """Nightly HRV summary fields of HRV deliveries."""
    return _branch("hrv_summary")(spark, root)


def shred_hrv_readings(spark, root):
    """Individual HRV readings of HRV deliveries, indexed."""
    return _branch("hrv_reading")(spark, root)


def shred_sleep(spark, root):
    """Sleep duration fields from nested summaries and the top level."""
    return _branch("sleep")(spark, root)


def shred_series(spark, root):
    """Time-stamped samples from sample arrays (heart rate, stress, ...)."""
    return _branch("series")(spark, root)


def shred_list(spark, root, max_items=250):
    """List deliveries: a count reading plus one reading per item."""
    return _branch("list")(spark, root, max_items)


def shred_scalar_payload(spark, root):
    """Deliveries that are a bare number, text or boolean."""
    return _branch("value")(spark, root)


def shred_flat(spark, root):
    """Object deliveries in the flat layout: bare key names and values."""
    from pulsefold.operators.shred import shred_flat as flat

    return flat(_payloads(spark, root))


def flatten_json(spark, root):
    """Every leaf value of every delivery with its path."""
    from pulsefold.operators.documents import flatten_json as flatten

    return flatten(_payloads(spark, root))


def snake_case_keys(spark, root):
    """camelCase metric names in snake_case."""
    from pulsefold.operators.documents import snake_case_keys as snake

    return snake(_readings(spark, root))


def normalize_json_keys(spark, root):
    """Every key of every delivery rewritten to snake_case at any depth."""
    from pulsefold.operators.documents import normalize_json_keys as normalize

    return normalize(_payloads(spark, root))


def squeezed_key(key):
    """Example renaming: spellings that differ in case and underscores become one."""
    return key.lower().replace("_", "")


def rename_json_keys(spark, root, rename=squeezed_key):
    """Every key of every delivery rewritten by a function that the caller supplies."""
    from pulsefold.operators.documents import rename_json_keys as renamed

    return renamed(_payloads(spark, root), rename)


def payload_coverage(spark, root, as_of="2026-09-28", days_back=7):
    """Fetch grid: per account, recent day and data type, whether a payload landed."""
    from pulsefold.operators.accounts import payload_coverage as coverage

    return coverage(read_table(spark, root, "users"), _payloads(spark, root), as_of, days_back)


def register_users(spark, root, requested, run_at=AS_OF):
    """Register the addresses in ``requested`` (column email); write the users table and read it back.

    Returns (users after the run, id of every requested address in the written table).
    """
    from pulsefold.operators.accounts import account_ids
    from pulsefold.operators.accounts import register_users as register
    from pulsefold.session import run_dir
    from pulsefold.sources.store import write_table

    out = run_dir(spark, "users")
    write_table(register(read_table(spark, root, "users"), requested, run_at), out)
    after = spark.read.parquet(out)
    return after, account_ids(after, requested)


def seed_metric_catalog(spark, root):
    """The metric catalogue with any missing default entries added (and written)."""
    from pulsefold.operators.accounts import seed_metric_catalog as seed
    from pulsefold.session import run_dir
    from pulsefold.sources.store import write_table

    out = run_dir(spark, "metric_catalog")
    write_table(seed(spark, read_table(spark, root, "metric_catalog")), out)
    return spark.read.parquet(out)


def respiration_daily(spark, root):
    """Average breathing rate per user and day, awake and asleep."""
    from pulsefold.operators.daily import respiration_daily as respiration

    return respiration(R.current_readings(_readings(spark, root).where("data_type = 'respiration'"), with_raw=False))


def sleep_stage_breakdown(spark, root):
    """Nightly light, REM, awake and deep sleep in hours, from the newest delivery of each night."""
    from pulsefold.operators.shred import sleep_stages

    return sleep_stages(read_table(spark, root, "payload_archive"))


# ----- monitoring ----------------------------------------------------------

def refetch_plan(spark, root):
    """Day ranges to fetch again: runs of days on which an active account has no readings of a data type."""
    from pulsefold.operators import monitoring as M

    return M.refetch_plan(_readings(spark, root))


def baseline_deviations(spark, root):
    """Each daily metric against the user's own preceding four weeks."""
    from pulsefold.operators import monitoring as M

    return M.baseline_deviations(_daily(spark, root))


def peer_percentiles(spark, root, as_of=AS_OF):
    """Each user's standing among all users, by the averages over the last month."""
    from pulsefold.operators import monitoring as M

    month = period_summary(spark, root, as_of).where("time_range = 'month'").select("user_id", "metric", F.col("avg_value").alias("average"))
    return M.peer_percentiles(month)


def reconcile_readings(spark, root):
    """Stored readings against what the archived deliveries yield, counted per user, date and data type.

    Every key is written with both values, in one folder per status; rejected
    deliveries are written with the reason.
    """
    from pulsefold.operators import monitoring as M
    from pulsefold.operators.shred import rejected_payloads
    from pulsefold.plans.ingest import incoming_readings
    from pulsefold.sources.store import write_table

    out, archive = _folder(spark, "reconciliation"), read_table(spark, root, "payload_archive")
    write_table(rejected_payloads(archive), f"{out}/quarantine")
    M.compared_readings(incoming_readings(archive), _readings(spark, root)).write.partitionBy("status").parquet(f"{out}/keys")
    return M.reconciliation(spark.read.parquet(f"{out}/keys"))


# ----- stores --------------------------------------------------------------

def _folder(spark, name, folder=None):
    """The folder of a table or stream to go on with, or a new one."""
    from pulsefold.session import run_dir

    return folder or run_dir(spark, name)


def _readings_table(spark, root, store):
    """The readings table in the folder ``store``, started from the landed readings if it isn't there yet."""
    from pulsefold.sources.store import readings_table

    return readings_table(spark, store).start(_readings(spark, root))


def upsert_readings(spark, root, store=None):
    """Merge landed readings into a date-partitioned table, one current row per key; only dates that change are written."""
    from pulsefold.sources.store import readings_table

    table = readings_table(spark, _folder(spark, "readings", store))
    if table.exists():
        table.upsert(_readings(spark, root))
    return table.start(_readings(spark, root)).rows()


def ingest_payloads(spark, root, store=None, replace=False):
    """Shred landed deliveries and merge them into the readings table; only dates that change are written."""
    from pulsefold.plans.ingest import ingest

    table = _readings_table(spark, root, _folder(spark, "readings", store))
    ingest(table, _payloads(spark, root), _folder(spark, "ingest"), replace)
    return table.rows()


def ingest_replace_deliveries(spark, root, store=None):
    """Ingest in which a delivery takes the place of all that older ones left for its day and data type."""
    return ingest_payloads(spark, root, store, replace=True)


def ingest_touched_dates(spark, root, store=None):
    """Ingest landed deliveries and report per date of the readings table what changed."""
    from pulsefold.plans.ingest import changes_by_date, ingest

    table = _readings_table(spark, root, _folder(spark, "readings", store))
    return changes_by_date(table, ingest(table, _payloads(spark, root), _folder(spark, "ingest")))


def _analytics_tables(spark, root, out):
    """The tables of daily metrics and documents in a folder, started from the stored ones."""
    from pulsefold.sources.store import daily_metrics_table, documents_table

    daily = daily_metrics_table(spark, f"{out}/detailed_metrics").start(read_table(spark, root, "detailed_metrics"))
    return daily, documents_table(spark, f"{out}/user_analytics").start(read_table(spark, root, "user_analytics"))


def upsert_daily_metrics(spark, root, as_of=AS_OF, out=None):
    """Store one run's daily metrics in the long daily-metrics table."""
    from pulsefold.plans.refresh import dates_of
    from pulsefold.sources.store import daily_metrics_table

    table = daily_metrics_table(spark, _folder(spark, "detailed_metrics", out)).start(read_table(spark, root, "detailed_metrics"))
    incoming = A.incoming_daily_metrics(_readings(spark, root), as_of)
    table.upsert(incoming.withColumn("created_at", R._ts(A.to_datetime(as_of))), dates=dates_of(spark, as_of))
    return table.rows()


def refresh_user_analytics(spark, root, as_of=AS_OF, out=None):
    """Batch analytics run for all users and periods; stores metrics and documents."""
    from pulsefold.plans.refresh import refresh_tables

    daily, documents = _analytics_tables(spark, root, _folder(spark, "refresh", out))
    refresh_tables(_readings(spark, root), daily, documents, as_of)
    return documents.rows()


def daily_metrics_history(spark, root, out=None):
    """Every user's daily metrics for the whole span, written by date for backfills to read."""
    from pulsefold.plans.history import daily_history

    out = _folder(spark, "history", out)
    history = daily_history(_readings(spark, root))
    history.repartitionByRange("date", "user_id").write.mode("overwrite").partitionBy("date").parquet(out)
    return spark.read.schema(history.schema).parquet(out).select(*history.columns)


def backfill_user_analytics(spark, root, first="2026-06-08", last="2026-09-29", history=None):
    """Documents for every day of a date range in one job (written by as_of date).

    They come from the daily metrics' history, which is stored first unless given.
    """
    from pulsefold.plans.history import backfill_documents

    docs = backfill_documents(history or daily_metrics_history(spark, root), first, last)
    out = _folder(spark, "backfill")
    docs.withColumn("as_of_date", F.to_date("as_of")).write.partitionBy("as_of_date").parquet(out)
    return spark.read.parquet(out).drop("as_of_date")


def ingest_and_refresh(spark, root, as_of=AS_OF, out=None):
    """Ingest deliveries, then refresh analytics only for users whose readings changed.

    ``out`` is the folder of an earlier cycle to go on with.
    """
    from pulsefold.plans.ingest import ingest, touched_users
    from pulsefold.plans.refresh import refresh_tables

    out = _folder(spark, "cycle", out)
    table = _readings_table(spark, root, f"{out}/readings")
    users = touched_users(ingest(table, _payloads(spark, root), _folder(spark, "ingest")))
    daily, documents = _analytics_tables(spark, root, out)
    refresh_tables(table.read().join(users, "user_id", "left_semi"), daily, documents, as_of, current=False)
    return documents.rows()


def validation_report(spark, root, start=VALIDATION_START, end=VALIDATION_END, user_id=None):
    """Validator run: report with statistics, scores and recommendations (written as JSON)."""
    from pulsefold.plans.quality import validation_report as report_of
    from pulsefold.session import run_dir

    out = run_dir(spark, "validation_report")
    report, failed = report_of(_readings(spark, root), _rules(spark, root), start, end, user_id)
    report.coalesce(1).write.mode("overwrite").json(f"{out}/report")
    failed.select("ts_iso", "user_id", "data_type", "metric_name", "error_message", "value").write.mode("overwrite").json(f"{out}/errors")
    return spark.read.schema(report.schema).json(f"{out}/report")


def quality_scores_by_user(spark, root, start=VALIDATION_START, end=VALIDATION_END):
    """Validation counts and quality scores for every user at once."""
    from pulsefold.plans.quality import quality_scores_by_user as by_user

    return by_user(_readings(spark, root), _rules(spark, root), start, end)


# ----- dashboard -----------------------------------------------------------

def _recent(spark, root, as_of, days_back, data_type=None):
    cond = F.col("timestamp") >= R.minus_days(as_of, days_back)
    if data_type is not None:
        cond = cond & (F.col("data_type") == data_type)
    return R.current_readings(_readings(spark, root).filter(cond), with_raw=False)


def dashboard_metric_series(spark, root, data_type="steps", as_of=AS_OF, days_back=30):
    """Chart data for one data type: recent readings as daily named series."""
    from pulsefold.operators.serving import metric_series

    return metric_series(_recent(spark, root, as_of, days_back, data_type), data_type)


def steps_series(spark, root):
    """Daily step series per user for charts."""
    from pulsefold.operators import serving as SV

    return SV.steps_series(_current(spark, root))


def resting_hr_series(spark, root):
    """Resting heart-rate chart points per user and day."""
    from pulsefold.operators import serving as SV

    return SV.resting_hr_series(_current(spark, root))


def sleep_series(spark, root, hours=False):
    """Sleep chart points: sleep time, overnight HRV, energy change, coded HRV status."""
    from pulsefold.operators import serving as SV

    return SV.sleep_series(_current(spark, root), hours)


def stress_series(spark, root):
    """Stress-level chart points from stress summaries."""
    from pulsefold.operators import serving as SV

    return SV.stress_series(_current(spark, root))


def hrv_series(spark, root):
    """HRV chart points: summary figures and individual readings."""
    from pulsefold.operators import serving as SV

    return SV.hrv_series(_current(spark, root))


def numeric_series(spark, root):
    """Generic chart points for all other data types."""
    from pulsefold.operators import serving as SV

    return SV.numeric_series(_current(spark, root))


def partial_days(spark, root, min_intervals=80):
    """Days whose step data is incomplete."""
    from pulsefold.operators import serving as SV

    return SV.partial_days(_current(spark, root), min_intervals)


def steps_with_status(spark, root, min_intervals=80):
    """Daily steps labelled complete or partial."""
    from pulsefold.operators import serving as SV

    return SV.steps_with_status(_current(spark, root), min_intervals)


def available_metrics(spark, root, data_type="hrv", as_of=AS_OF, days_back=30):
    """Chartable metric names per user in first-seen order; first three are defaults."""
    from pulsefold.operators import serving as SV

    series = SV.metric_series(_recent(spark, root, as_of, days_back, data_type), data_type, with_ts=True)
    return SV.available_metrics(series, data_type)


def metric_pivot(spark, root, data_type="hrv", as_of=AS_OF, days_back=30, metrics=None):
    """Date-by-metric daily means for the chosen chart metrics (long form)."""
    from pulsefold.operators import serving as SV

    series = SV.metric_series(_recent(spark, root, as_of, days_back, data_type), data_type, with_ts=True)
    chosen = metrics if metrics is not None else SV.available_metrics(series, data_type).filter("is_default")
    return SV.metric_pivot(series, chosen)


def _latest(spark, root, time_range):
    from pulsefold.operators import serving as SV

    return SV.latest_analytics(read_table(spark, root, "user_analytics"), time_range)


def latest_analytics(spark, root, time_range="week"):
    """Most recent stored analytics document per user for a period type."""
    return _latest(spark, root, time_range)


def overview_kpis(spark, root, time_range="week"):
    """Headline figures per user from the latest document."""
    from pulsefold.operators import serving as SV

    return SV.overview_kpis(_latest(spark, root, time_range))


def top_correlations(spark, root, time_range="week", k=5):
    """The strongest metric correlations per user from the latest document."""
    from pulsefold.operators import serving as SV

    return SV.top_correlations(_latest(spark, root, time_range), k)


def pct_change_table(spark, root, time_range="week"):
    """Percent change of each metric from the latest document."""
    from pulsefold.operators import serving as SV

    return SV.pct_change_table(_latest(spark, root, time_range))


def trend_table(spark, root, time_range="week"):
    """Trend direction and significance of each metric from the latest document."""
    from pulsefold.operators import serving as SV

    return SV.trend_table(_latest(spark, root, time_range))


# ----- streams: ``out`` is the folder that a restarted stream resumes from; without it, each run is new -----

def _table_path(root, name):
    from pulsefold.sources.tables import table_path

    return table_path(root, name)


def stream_ingest_payloads(spark, root, out=None):
    """Streaming ingest of deliveries into the readings table."""
    from pulsefold.streaming.ingest import stream_ingest

    out = _folder(spark, "stream_ingest", out)
    return stream_ingest(_table_path(root, "payloads"), _readings_table(spark, root, f"{out}/readings"), out)


def stream_user_analytics(spark, root, as_of=AS_OF, out=None):
    """Streaming refresh of daily metrics and documents for users who received readings."""
    from pulsefold.streaming.analytics import stream_user_analytics as run

    out = _folder(spark, "stream_analytics", out)
    return run(_table_path(root, "readings"), _readings(spark, root), *_analytics_tables(spark, root, out), as_of, out)


def stream_heart_rate_hourly(spark, root, as_of=AS_OF, out=None):
    """Streaming hourly heart-rate rollup inside the refresh horizon."""
    from pulsefold.streaming.analytics import stream_heart_rate_hourly as run

    return run(spark, _table_path(root, "readings"), _readings(spark, root), as_of, _folder(spark, "stream_hourly", out))


def stream_closed_hours(spark, root, as_of=AS_OF, lateness="7 days", out=None):
    """Streaming hourly heart-rate feed that publishes each hour once, after late readings had time to arrive."""
    from pulsefold.streaming.analytics import stream_closed_hours as run

    return run(spark, _table_path(root, "readings"), as_of, _folder(spark, "closed_hours", out), lateness)
