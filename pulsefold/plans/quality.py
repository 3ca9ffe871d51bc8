"""Validator run: verdicts -> statistics -> scores -> report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.operators import validation as V
from pulsefold.operators.readings import scan_date_range
from pulsefold.session import shared_dir


def validation_report(readings: DataFrame, rules: DataFrame, start, end, user_id=None) -> tuple[DataFrame, DataFrame]:
    """(one-row report, every failed row) for a date range.

    Per-type statistics are tiny (one row per data type), so the report row
    is assembled from them; the failed rows stay a distributed frame and are
    written beside the report rather than nested into one row.
    """
    results = V.validate_readings(scan_date_range(readings, start, end, user_id), rules)
    shared_dir(readings.sparkSession)
    stats = V.type_stats(results).checkpoint()
    scores = V.quality_scores(stats, rules)
    missing = V.missing_data_types(stats, rules)
    recs = V.recommendations(stats, rules, start, end)
    k = F.lit(1).alias("k")
    totals = stats.agg(
        F.coalesce(F.sum("total_records"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum("valid_records"), F.lit(0)).cast("bigint").alias("valid_records"),
        F.coalesce(F.sum("invalid_records"), F.lit(0)).cast("bigint").alias("invalid_records"),
        F.sort_array(F.collect_list(F.struct(
            F.col("data_type"), F.col("total_records").alias("total"), F.col("valid_records").alias("valid"),
            F.col("invalid_records").alias("invalid"), F.col("metrics")))).alias("type_stats"),
    ).select(k, "*")
    miss = missing.agg(F.sort_array(F.collect_list("data_type")).alias("missing_types")).select(k, "*")
    rec = recs.agg(F.sort_array(F.collect_list(F.struct("seq", "message"))).alias("r")).select(
        k, F.transform("r", lambda x: x["message"]).alias("recommendations"))
    report = totals.join(scores.select(k, "*"), "k").join(miss, "k").join(rec, "k").select(
        "total_records", "valid_records", "invalid_records", "validity_score", "completeness_score",
        "type_stats", "missing_types", "recommendations",
    )
    return report, V.errors(results)


def quality_scores_by_user(readings: DataFrame, rules: DataFrame, start, end) -> DataFrame:
    """Counts, validity and completeness for every user in one pass."""
    results = V.validate_readings(scan_date_range(readings, start, end), rules)
    ruled = V.ruled_types(rules).agg(F.sort_array(F.collect_list("data_type"))).scalar()
    users = results.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if("is_valid").alias("valid_records"), F.count_if(~F.col("is_valid")).alias("invalid_records"),
        F.collect_set("data_type").alias("present"),
    ).withColumn("ruled", ruled)
    missing = F.array_except("ruled", "present")
    return users.select(
        "user_id", "total_records", "valid_records", "invalid_records",
        (F.col("valid_records") / F.col("total_records") * 100.0).alias("validity_score"),
        F.coalesce(F.try_divide(F.size("ruled") - F.size(missing), F.size("ruled")) * 100.0, F.lit(0.0)).alias("completeness_score"),
        missing.alias("missing_types"),
    )
