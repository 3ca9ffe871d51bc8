"""Rule-based validation of readings and data-quality reporting.

Rules are a small table (one row per data type and rule key).  They are gathered per
data type and joined to the readings, so that any number of rules takes one pass over
the readings; Spark broadcasts them as long as they are small.  Every figure of a
report derives from one count per data type and metric name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions import jsonv as J
from pulsefold.functions.custom import custom_check_udf, rule_checks_udf
from pulsefold.functions.pyformat import bound_text, float_text, iso_utc, percent_text
from pulsefold.session import shared_dir

KEY = ["user_id", "timestamp", "data_type", "metric_name"]

MSG_JSON = "Invalid JSON format in value field"
MSG_REQUIRED = "Required value is missing"


def rules_by_type(rules: DataFrame) -> DataFrame:
    """Data types that have rules, each with its ``rules`` in stored order."""
    quote = lambda key: F.when(F.contains(key, F.lit("'")), '"').otherwise("'")
    step = lambda key: F.concat(F.lit("["), quote(key), key, quote(key), F.lit("]"))
    path = F.concat(F.lit("$"), F.array_join(F.transform(F.split("jsonb_path", r"\."), step), ""))
    rule = F.struct(
        F.monotonically_increasing_id().alias("at"), "rule_key", "min_value", "max_value", F.coalesce("required", F.lit(False)).alias("required"), "expected_types",
        F.when(F.length("jsonb_path") > 0, path).alias("path"), F.concat(F.lit("$"), step(F.col("rule_key"))).alias("own_path"),
    )
    return rules.select("data_type", rule.alias("rule")).groupBy("data_type").agg(F.sort_array(F.collect_list("rule")).alias("rules"))


def annotate(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add every intermediate of the validation to the rows.

    Columns added: ``ruled``, ``json_ok``, ``v`` (parsed value), ``rule_key``,
    ``checked`` (variant), ``checked_kind``, ``fail_required``, ``type_msg``,
    ``range_msg``.  Staged projections keep each piece computed once.
    """
    base = rows.columns
    name = F.col("metric_name")
    s1 = rows.join(rules_by_type(rules), "data_type", "left").select(*base, "rules", F.try_parse_json("value").alias("v0"))
    s1 = s1.select(
        *base, "v0", "rules", F.substring_index(name, ".", -1).alias("candidate"),
        F.when(F.schema_of_variant("v0") == "STRING", F.try_parse_json(F.try_variant_get("v0", "$", "string"))).otherwise(F.col("v0")).alias("v"),
    )
    json_ok = F.col("value").isNull() | (
        F.col("v0").isNotNull() & (F.col("v").isNotNull() | (F.schema_of_variant("v0") != "STRING"))
    )
    # The rule of the name's last part, else the first whose key occurs in the name.
    exact = F.get(F.filter("rules", lambda r: r["rule_key"] == F.col("candidate")), F.lit(0))
    within = F.get(F.filter("rules", lambda r: name.contains(r["rule_key"])), F.lit(0))
    s2 = s1.select(*base, "v0", "v", F.col("rules").isNotNull().alias("ruled"), json_ok.alias("json_ok"), F.coalesce(exact, within).alias("rule"))
    s2 = s2.withColumn("under_rule", F.when(F.col("rule").isNotNull(), F.col("v")))  # most readings have no rule: nothing is looked up in them

    # Checked value: the rule's path, else rule key, "value", the sole key, or the whole value.
    obj_map = F.try_variant_get("under_rule", "$", "map<string,variant>")
    rule = lambda field: F.col(f"rule.{field}")
    s3 = s2.select(
        *base, "v0", "v", "ruled", "json_ok", rule("rule_key"), rule("min_value"), rule("max_value"), rule("expected_types"),
        F.coalesce(rule("required"), F.lit(False)).alias("required"), rule("path").isNotNull().alias("has_path"),
        F.try_variant_get("under_rule", F.coalesce(rule("path"), rule("own_path")), "variant").alias("by_key"),
        J.get(F.col("under_rule"), "value").alias("by_value"),
        F.when(F.size(obj_map) == 1, F.map_values(obj_map)[0]).alias("sole"),
        J.is_object(F.col("under_rule")).alias("is_obj"), "under_rule",
    )
    checked = F.when(F.col("has_path"), F.col("by_key")).when(F.col("is_obj"), F.coalesce("by_key", "by_value", "sole", "under_rule")).otherwise(F.col("under_rule"))
    s4 = s3.select(*base, "v0", "v", "ruled", "json_ok", "rule_key", "min_value", "max_value", "required",
                   "expected_types", checked.alias("checked"))
    s4 = s4.select("*", J.kind(F.col("checked")).alias("checked_kind"), J.number(F.col("checked")).alias("x"),
                   (F.col("checked").isNull() | F.is_variant_null(F.col("checked"))).alias("is_null"))
    kind = F.col("checked_kind")
    x = F.col("x")
    allowed = F.col("expected_types")
    type_ok = F.array_contains(allowed, kind) | ((kind == "bool") & F.array_contains(allowed, F.lit("int")))
    shown = F.when(kind == "bool", F.when(x == 1, F.lit("True")).otherwise(F.lit("False"))).when(
        kind == "int", F.try_variant_get("checked", "$", "decimal(38,0)").cast("string")
    ).otherwise(float_text(x))
    s5 = s4.select(
        "*",
        F.when(~F.col("is_null") & (F.size(allowed) > 0) & ~type_ok,
               F.concat(F.lit("Value has incorrect type: "), kind)).alias("type_msg"),
        kind.isin("int", "float", "bool").alias("numeric"),
        shown.alias("shown"),
        bound_text(F.col("min_value")).alias("min_text"),
        bound_text(F.col("max_value")).alias("max_text"),
    )
    numeric = F.col("numeric")
    below = numeric & F.col("min_value").isNotNull() & (x < F.col("min_value"))
    above = numeric & F.col("max_value").isNotNull() & (x > F.col("max_value"))
    range_msg = F.when(below, F.concat(F.lit("Value "), F.col("shown"), F.lit(" is below minimum "), F.col("min_text"))).when(
        above, F.concat(F.lit("Value "), F.col("shown"), F.lit(" exceeds maximum "), F.col("max_text")))
    # spark_partition_id() is non-deterministic, which keeps later filters on
    # these derived columns above this projection: without it the optimizer
    # would substitute every derived expression into the filter condition.
    return s5.select(
        "*",
        (F.col("rule_key").isNotNull() & F.col("required") & F.col("is_null")).alias("fail_required"),
        range_msg.alias("range_msg"),
        F.spark_partition_id().alias("task_partition"),
    )


def _json_text_of_raw(col_text: str = "value") -> Column:
    """The stored text as JSON: kept when it is JSON, quoted as a string otherwise."""
    t = F.col(col_text)
    return F.when(F.col("v0").isNotNull(), t).otherwise(F.to_json(t.cast("variant")))


def _checked_text() -> Column:
    c = F.col("checked")
    return F.when(c.isNull() | F.is_variant_null(c), F.lit(None)).otherwise(F.to_json(c))


def verdicts(annotated: DataFrame, *more) -> DataFrame:
    """One verdict per row: the first failing check decides.  Columns in ``more`` are kept."""
    unruled = ~F.col("ruled")
    msg = (
        F.when(unruled, F.lit(None))
        .when(~F.col("json_ok"), F.lit(MSG_JSON))
        .when(F.col("rule_key").isNull(), F.lit(None))
        .when(F.col("fail_required"), F.lit(MSG_REQUIRED))
        .when(F.col("type_msg").isNotNull(), F.col("type_msg"))
        .when(F.col("range_msg").isNotNull(), F.col("range_msg"))
    )
    value = (
        F.when(unruled, F.lit(None))
        .when(~F.col("json_ok"), _json_text_of_raw())
        .when(F.col("rule_key").isNull() | F.col("fail_required"),
              F.when(F.col("v").isNull() | F.is_variant_null("v"), F.lit(None)).otherwise(F.to_json("v")))
        .otherwise(_checked_text())
    )
    judged = annotated.select(*KEY, msg.alias("message"), value.alias("value"), *more, F.spark_partition_id().alias("task"))
    # The number of the task keeps later filters above this projection (see _failing).
    message = F.when(F.col("task") >= 0, F.col("message"))
    names = judged.columns[len(KEY) + 2 : -1]
    return judged.select(*KEY, message.isNull().alias("is_valid"), message.alias("error_message"), "value", *names)


def validate_readings(rows: DataFrame, rules: DataFrame, checks: dict[tuple[str, str], Callable] | None = None) -> DataFrame:
    """A verdict for every reading; ``checks`` gives some rules, by data type and rule key, a function of the caller's.

    Such a function takes a checked value that isn't null and passed all other checks,
    and returns whether it is valid, and a message.  An error that it raises becomes the
    message.  Only those values go to Python.
    """
    annotated = annotate(rows, rules)
    if not checks:
        return verdicts(annotated)
    asked = [(F.col("data_type") == data_type) & (F.col("rule_key") == rule_key) for data_type, rule_key in checks]
    has_check = F.lit(False)
    for own in asked:
        has_check = has_check | own
    shared_dir(rows.sparkSession)
    judged = verdicts(annotated, F.coalesce(has_check & ~F.col("is_null"), F.lit(False)).alias("has_check"), "rule_key").checkpoint()
    open_rows = F.col("has_check") & F.col("is_valid")
    checked = judged.where(open_rows).withColumn("r", rule_checks_udf(checks)("data_type", "rule_key", "value"))
    checked = checked.select(*KEY, "r.is_valid", "r.error_message", "value")
    return judged.where(~open_rows).drop("has_check", "rule_key").unionByName(checked)


def check_json(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Whether the value of each reading that has rules can be read as JSON."""
    a = annotate(rows.join(rules, "data_type", "left_semi"), rules)
    return a.select(*KEY, "json_ok", F.when(~F.col("json_ok"), F.lit(MSG_JSON)).alias("error_message"))


def match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule key that applies to each reading of a type that has rules."""
    return annotate(rows.join(rules, "data_type", "left_semi"), rules).select(*KEY, "rule_key")


def _failing(rows: DataFrame, rules: DataFrame, applies: Column, *columns: Column) -> DataFrame:
    """Readings with a rule and readable JSON for which ``applies`` holds.

    The number of the task is read again after the filter: that keeps the filter above
    the projection, where every derived column is computed once.
    """
    passed = F.col("json_ok") & F.col("rule_key").isNotNull() & applies
    found = annotate(rows.join(rules, "data_type", "left_semi"), rules).select(*KEY, *columns, passed.alias("passed"), F.spark_partition_id().alias("task"))
    names = found.columns[len(KEY) : -2]
    return found.where("passed").select(*KEY, *(F.when(F.col("task") >= 0, F.col(c)).alias(c) for c in names))


def select_checked_value(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """The part of each reading's value that its rule checks, as JSON text."""
    return _failing(rows, rules, F.lit(True), F.col("rule_key"), _checked_text().alias("checked"))


def check_required(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings that lack a required value."""
    return _failing(rows, rules, F.col("fail_required"), F.lit(MSG_REQUIRED).alias("error_message"))


def check_type(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings whose checked value is of a type that the rule doesn't allow."""
    return _failing(rows, rules, F.col("type_msg").isNotNull(), F.col("type_msg").alias("error_message"))


def check_range(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings whose checked number is out of the rule's bounds."""
    return _failing(rows, rules, F.col("range_msg").isNotNull(), F.col("range_msg").alias("error_message"))


def check_custom(rows: DataFrame, rules: DataFrame, check: Callable) -> DataFrame:
    """Run a Python check ``value -> (ok, message)`` on each checked value.

    The check runs in an Arrow-batched pandas UDF over the checked values'
    JSON text; an exception becomes ``Custom validation error: <e>``.
    """
    a = select_checked_value(rows, rules)
    return a.select(*KEY, "checked", custom_check_udf(check)(F.col("checked")).alias("r")).select(*KEY, "checked", "r.is_valid", "r.error_message")


def type_stats(results: DataFrame) -> DataFrame:
    """Per data type: total, valid and invalid readings and the sorted distinct metric names.

    Readings are counted per type and metric name first, so no group ever collects raw rows.
    """
    counts = results.groupBy("data_type", "metric_name").agg(F.count(F.lit(1)).alias("total"), F.count_if("is_valid").alias("valid"))
    return counts.groupBy("data_type").agg(
        F.sum("total").alias("total_records"), F.sum("valid").alias("valid_records"), (F.sum("total") - F.sum("valid")).alias("invalid_records"),
        F.sort_array(F.collect_list("metric_name")).alias("metrics"),
    )


def ruled_types(rules: DataFrame) -> DataFrame:
    """Data types that have rules."""
    return rules.select("data_type").where("data_type IS NOT NULL").distinct()


def quality_scores(stats: DataFrame, rules: DataFrame) -> DataFrame:
    """Share of valid readings, and share of the data types with rules that have readings; ``stats`` is from ``type_stats``."""
    both = ruled_types(rules).withColumn("ruled", F.lit(1)).join(stats, "data_type", "full")
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole) * 100.0, F.lit(0.0))
    present = F.count_if(F.col("ruled").isNotNull() & F.col("total_records").isNotNull())
    return both.agg(share(F.sum("valid_records"), F.sum("total_records")).alias("validity_score"), share(present, F.count("ruled")).alias("completeness_score"))


def error_distribution(stats: DataFrame) -> DataFrame:
    return stats.filter(F.col("total_records") > 0).select(
        "data_type",
        (F.col("invalid_records") / F.col("total_records") * 100.0).alias("error_rate"),
        "invalid_records", "total_records",
    )


def missing_data_types(present: DataFrame, rules: DataFrame) -> DataFrame:
    """Data types with rules but no reading (``present`` has ``data_type``)."""
    return ruled_types(rules).join(present, "data_type", "left_anti")


def recommendations(stats: DataFrame, rules: DataFrame, start, end) -> DataFrame:
    """Ordered plain-language advice from the per-type statistics, which should be stored: they are read several times.

    All inputs are per-run summaries (one row, or one row per data type),
    so the final numbering runs over a handful of rows.
    """
    days = (dt.date.fromisoformat(str(end)) - dt.date.fromisoformat(str(start))).days + 1
    one = F.lit(1).alias("k")
    miss = missing_data_types(stats, rules).agg(F.sort_array(F.collect_list("data_type")).alias("m")).select(one, "m")
    head = quality_scores(stats, rules).select(one, "validity_score", "completeness_score").join(miss, "k")
    validity = head.select(
        F.lit(1).alias("grp"), F.lit("").alias("data_type"),
        F.when(F.col("validity_score") < 95, F.concat(
            F.lit("Overall data validity rate is "), percent_text(F.col("validity_score")),
            F.lit("%, which is below the recommended 95%. Review error patterns to identify systematic issues."),
        )).alias("message"),
    )
    completeness = head.select(
        F.lit(2).alias("grp"), F.lit("").alias("data_type"),
        F.when(F.col("completeness_score") < 100, F.concat(
            F.lit("Data completeness is "), percent_text(F.col("completeness_score")),
            F.lit("%. Missing data types: "), F.array_join(F.col("m"), ", "),
        )).alias("message"),
    )
    rate = error_distribution(stats).filter(F.col("error_rate") > 10).select(
        F.lit(3).alias("grp"), "data_type",
        F.concat(F.col("data_type"), F.lit(" has an error rate of "), percent_text(F.col("error_rate")),
                 F.lit("%, which is above the threshold of 10%. ("), F.col("invalid_records").cast("string"),
                 F.lit(" out of "), F.col("total_records").cast("string"), F.lit(" records are invalid)")).alias("message"),
    )
    few = stats.join(ruled_types(rules), "data_type", "left_semi").where(F.col("total_records") < days).select(
        F.lit(4).alias("grp"), "data_type",
        F.concat(F.col("data_type"), F.lit(" has fewer records ("), F.col("total_records").cast("string"),
                 F.lit(f") than expected for the date range ({days} days). Some days may be missing data.")).alias("message"),
    )
    found = validity.unionByName(completeness).unionByName(rate).unionByName(few).filter(F.col("message").isNotNull())
    all_clear = head.select(
        F.lit(5).alias("grp"), F.lit("").alias("data_type"),
        F.lit("Data quality looks good! No significant issues were detected in the validation process.").alias("message"),
    )
    whole = Window.partitionBy(F.lit(0))
    ranked = found.unionByName(all_clear).withColumn("n", F.count(F.lit(1)).over(whole))
    ranked = ranked.filter((F.col("grp") < 5) | (F.col("n") == 1))
    return ranked.select(F.row_number().over(whole.orderBy("grp", "data_type")).cast("int").alias("seq"), "message")


def errors(results: DataFrame) -> DataFrame:
    """Every failed reading with its ISO-8601 time, message and value."""
    return results.filter(~F.col("is_valid")).select(
        "user_id", "data_type", "metric_name", "timestamp", iso_utc(F.col("timestamp")).alias("ts_iso"),
        "error_message", "value",
    )
