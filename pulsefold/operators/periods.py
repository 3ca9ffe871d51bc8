"""Period statistics over daily metrics: summary, trends, change, correlations.

Every function takes a *wide daily frame* keyed by ``keys + [user_id, date]``
(``keys`` names the analysis window, e.g. ``["time_range"]`` or
``["as_of", "time_range"]``) and groups by ``keys + [user_id]``.  One long
(unpivoted) frame feeds summary, trend and change in one aggregate after one
window ranking; the correlation matrix aggregates per metric pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.functions.stats import pearson, t_test_p_value
from pulsefold.operators.daily import DAILY_METRICS

#: Metrics that get avg_/min_/max_ summary keys (all but the five hrv_* ones).
SUMMARY_METRICS = [
    "steps", "resting_hr", "avg_hr", "sleep_duration", "deep_sleep", "avg_stress",
    "avg_hrv", "avg_body_battery", "avg_spo2",
]

MIN_TREND_POINTS = 3


def unpivot_daily(daily: DataFrame, keys: list[str], metrics=DAILY_METRICS) -> DataFrame:
    """Long form ``keys, user_id, date, metric, value`` with null values dropped."""
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return (
        daily.select(*keys, "user_id", "date", F.explode(cells).alias("cell"))
        .select(*keys, "user_id", "date", "cell.metric", "cell.value")
        .filter(F.col("value").isNotNull())
    )


def metric_stats(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Per window, user and metric: count, mean, extremes, trend fit and change.

    x is the observation index (0..n-1 in date order), so gaps between dates
    are ignored.  The ranking window and the aggregate share one partitioning.
    """
    long = unpivot_daily(daily, keys)
    group = [*keys, "user_id", "metric"]
    ranked = long.withColumn("x", (F.row_number().over(Window.partitionBy(*group).orderBy("date")) - 1).cast("double"))
    agg = ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.regr_sxx("value", "x").alias("sxx"),
        F.regr_syy("value", "x").alias("syy"),
        F.regr_sxy("value", "x").alias("sxy"),
        F.min_by("value", "date").alias("first_value"),
        F.max_by("value", "date").alias("last_value"),
    )
    return fitted(agg, group)


def fitted(agg: DataFrame, group: list[str]) -> DataFrame:
    """Trend, its significance and the percent change from the centred sums and ends of each series."""
    has_trend = F.col("n") >= MIN_TREND_POINTS
    constant = F.col("min_value") == F.col("max_value")
    r = F.when(constant, F.lit(0.0)).otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    r = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
    slope = F.when(constant, F.lit(0.0)).otherwise(F.col("sxy") / F.col("sxx"))
    p = t_test_p_value(r, F.col("n"))
    return agg.select(
        *group,
        "n", "avg_value", "min_value", "max_value",
        F.when(has_trend, slope).alias("slope"),
        F.when(has_trend, r * r).alias("r_squared"),
        F.when(has_trend, p).alias("p_value"),
        F.when(has_trend, p < 0.05).alias("significant"),
        F.when(has_trend & (F.col("first_value") != 0),
               (F.col("last_value") - F.col("first_value")) / F.col("first_value") * 100.0).alias("pct_change"),
    )


def period_summary(stats: DataFrame, keys: list[str]) -> DataFrame:
    return stats.filter(F.col("metric").isin(*SUMMARY_METRICS)).select(
        *keys, "user_id", "metric", "avg_value", "min_value", "max_value"
    )


def deep_sleep_ratio(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Mean deep sleep over mean sleep duration (a ratio of means)."""
    g = stats.filter(F.col("metric").isin("deep_sleep", "sleep_duration")).groupBy(*keys, "user_id").agg(
        F.max(F.when(F.col("metric") == "deep_sleep", F.col("avg_value"))).alias("deep"),
        F.max(F.when(F.col("metric") == "sleep_duration", F.col("avg_value"))).alias("sleep"),
    )
    return g.filter(F.col("deep").isNotNull() & (F.col("sleep") > 0)).select(
        *keys, "user_id", (F.col("deep") / F.col("sleep")).alias("ratio")
    )


def metric_trends(stats: DataFrame, keys: list[str]) -> DataFrame:
    return stats.filter(F.col("slope").isNotNull()).select(
        *keys, "user_id", "metric", "n", "slope", "r_squared", "p_value", "significant"
    )


def metric_pct_change(stats: DataFrame, keys: list[str]) -> DataFrame:
    return stats.filter(F.col("pct_change").isNotNull()).select(*keys, "user_id", "metric", "pct_change")


def _pair_sums(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Centred sums per unordered metric pair over the days both are known.

    Each day yields at most 105 pairs (14 metrics), a constant fan-out.
    """
    pairs = []
    for i, a in enumerate(DAILY_METRICS):
        for b in DAILY_METRICS[i:]:
            pairs.append(F.struct(F.lit(a).alias("m1"), F.lit(b).alias("m2"),
                                  F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")))
    exploded = daily.select(*keys, "user_id", F.explode(F.array(*pairs)).alias("p")).select(
        *keys, "user_id", "p.m1", "p.m2", "p.x", "p.y"
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return exploded.groupBy(*keys, "user_id", "m1", "m2").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
    )


def correlation_matrix(daily: DataFrame, stats: DataFrame, keys: list[str], min_periods: int = 3) -> DataFrame:
    """Pearson matrix over the metrics present in a window (both orders, diagonal)."""
    return matrix_of(_pair_sums(daily, keys), stats, keys, min_periods)


def matrix_of(pair_sums: DataFrame, stats: DataFrame, keys: list[str], min_periods: int = 3) -> DataFrame:
    """The matrix from the centred sums of each unordered metric pair."""
    present = stats.select(*keys, "user_id", "metric")
    counts = present.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("m"))
    present = present.join(counts.filter(F.col("m") >= 2).drop("m"), [*keys, "user_id"], "left_semi")
    grid = present.withColumnRenamed("metric", "metric1").join(
        present.withColumnRenamed("metric", "metric2"), [*keys, "user_id"]
    )
    r = pearson(F.col("cnt"), F.col("varies"), F.col("sxx"), F.col("syy"), F.col("sxy"), min_periods)
    sums = pair_sums.withColumn(
        "correlation", F.when((F.col("m1") == F.col("m2")) & r.isNotNull(), F.lit(1.0)).otherwise(r)
    )
    idx = {m: i for i, m in enumerate(DAILY_METRICS)}
    order = F.create_map(*[x for m, i in idx.items() for x in (F.lit(m), F.lit(i))])
    first = F.when(order[F.col("metric1")] <= order[F.col("metric2")], F.col("metric1")).otherwise(F.col("metric2"))
    second = F.when(order[F.col("metric1")] <= order[F.col("metric2")], F.col("metric2")).otherwise(F.col("metric1"))
    grid = grid.withColumn("m1", first).withColumn("m2", second)
    return grid.join(sums.select(*keys, "user_id", "m1", "m2", "correlation"), [*keys, "user_id", "m1", "m2"], "left").select(
        *keys, "user_id", "metric1", "metric2", "correlation"
    )


def important_correlations(matrix: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs with metric1 < metric2 and |r| > 0.5; strong above 0.7."""
    a = F.abs(F.col("correlation"))
    return matrix.filter((F.col("metric1") < F.col("metric2")) & F.col("correlation").isNotNull() & (a > 0.5)).select(
        *keys, "user_id", "metric1", "metric2", "correlation",
        F.when(a > 0.7, F.lit("strong")).otherwise(F.lit("moderate")).alias("strength"),
    )


def analytics_documents(presence: DataFrame, daily: DataFrame, keys: list[str]) -> DataFrame:
    """One JSON document per window and user, holding every period statistic.

    ``presence`` lists ``keys + [user_id]`` for every window and user with at
    least one reading; a user with readings but no daily metric gets ``{}``.
    Entries are gathered as (key, variant) pairs; each group is bounded by the
    fixed number of statistic keys.

    The daily frame and the per-metric statistics feed six branches, so both
    are checkpointed once to the shared checkpoint folder (reliable, and the
    lineage back to the readings scan is cut) instead of being recomputed
    by every branch.
    """
    from pulsefold.session import shared_dir

    shared_dir(daily.sparkSession)
    daily = daily.checkpoint(eager=True)
    stats = metric_stats(daily, keys).checkpoint(eager=True)
    return assembled(presence, stats, correlation_matrix(daily, stats, keys), keys)


def assembled(presence: DataFrame, stats: DataFrame, matrix: DataFrame, keys: list[str]) -> DataFrame:
    """The documents from known statistics, which should be stored: they are read several times."""
    group = [*keys, "user_id"]

    def entry(key_col, value_col):
        return F.struct(key_col.alias("k"), value_col.alias("v"))

    summary = period_summary(stats, keys).select(
        *group,
        F.explode(F.array(
            entry(F.concat(F.lit("avg_"), "metric"), F.col("avg_value").cast("variant")),
            entry(F.concat(F.lit("min_"), "metric"), F.col("min_value").cast("variant")),
            entry(F.concat(F.lit("max_"), "metric"), F.col("max_value").cast("variant")),
        )).alias("e"),
    )
    ratio = deep_sleep_ratio(stats, keys).select(*group, entry(F.lit("deep_sleep_ratio"), F.col("ratio").cast("variant")).alias("e"))
    trend = metric_trends(stats, keys).select(
        *group,
        entry(F.concat("metric", F.lit("_trend")), F.to_variant_object(F.struct("slope", "r_squared", "p_value", "significant"))).alias("e"),
    )
    change = metric_pct_change(stats, keys).select(
        *group, entry(F.concat("metric", F.lit("_pct_change")), F.col("pct_change").cast("variant")).alias("e")
    )
    rows = matrix.groupBy(*group, "metric1").agg(
        F.map_from_entries(F.collect_list(F.struct("metric2", "correlation"))).alias("row")
    )
    corr = rows.groupBy(*group).agg(
        entry(F.lit("correlations"), F.to_variant_object(F.map_from_entries(F.collect_list(F.struct("metric1", "row"))))).alias("e")
    )
    important = important_correlations(matrix, keys)
    imp = corr.select(*group).join(
        important.groupBy(*group).agg(F.collect_list(F.struct("metric1", "metric2", "correlation", "strength")).alias("l")),
        group, "left",
    ).select(*group, entry(F.lit("important_correlations"),
                           F.to_variant_object(F.coalesce(F.col("l"), F.array().cast("array<struct<metric1:string,metric2:string,correlation:double,strength:string>>")))).alias("e"))
    entries = summary.unionByName(ratio).unionByName(trend).unionByName(change).unionByName(corr).unionByName(imp)
    docs = entries.groupBy(*group).agg(F.map_from_entries(F.collect_list("e")).alias("m"))
    return presence.join(docs, group, "left").select(
        *group, F.coalesce(F.to_json(F.col("m")), F.lit("{}")).alias("metrics")
    )
