"""How values, times and constant series are read."""

import datetime as dt

from helpers import payloads, readings
from pyspark.sql import functions as F

from pulsefold.functions import jsonv as J
from pulsefold.functions.pyformat import float_text
from pulsefold.operators import accounts, daily, periods, shred

DAY = dt.datetime(2025, 6, 1)


def test_only_decimal_text_is_a_number(spark):
    texts = ['"12"', '"12d"', '"NaN"', '"1e3"', "7.5", "true", '"0x1f"']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    out = [r[0] for r in rows.orderBy("i").select(J.number(F.try_parse_json("t"))).collect()]
    assert out == [12.0, None, None, 1000.0, 7.5, 1.0, None]


def test_numbers_are_written_without_exponent(spark):
    rows = spark.createDataFrame([(0, 0.0005), (1, 12345678.5), (2, 30.0), (3, 29.5)], "i int, x double")
    assert [r[0] for r in rows.orderBy("i").select(float_text(F.col("x"))).collect()] == ["0.0005", "12345678.5", "30.0", "29.5"]


def test_clock_time_alone_is_no_sample_time(spark):
    text = '{"heartRateValues": [["10:05", 61], ["2025-06-01T10:10:00Z", 62]]}'
    rows = shred.shred_payloads(payloads(spark, [("heart_rate", text)])).select("timestamp", "value").collect()
    times = {r.value: r.timestamp for r in rows}
    assert {t.date() for t in times.values()} == {DAY.date()}
    assert times['{"value":62}'] == DAY.replace(hour=10, minute=10)


def test_constant_series_has_no_correlation_however_it_is_partitioned(spark):
    names = {c: F.lit(None).cast("double") for c in daily.DAILY_METRICS}
    names |= {"avg_hr": F.lit(71.3), "steps": F.col("id") * 1.1, "avg_stress": F.lit(0.1) + F.lit(0.2)}
    days = spark.range(60).select(F.lit("month").alias("time_range"), F.lit(1).alias("user_id"), F.expr("date_add(date'2025-06-01', cast(id as int))").alias("date"), *(v.alias(k) for k, v in names.items()))
    for parts in (1, 4, 16):
        frame = days.repartition(parts)
        stats = periods.metric_stats(frame, ["time_range"])
        found = {(r.metric1, r.metric2): r.correlation for r in periods.correlation_matrix(frame, stats, ["time_range"]).collect()}
        assert found.pop(("steps", "steps")) == 1.0
        assert len(found) == 8 and set(found.values()) == {None}


def test_respiration_and_sleep_stages(spark):
    rows = [(1, DAY, "respiration", "respiration.avgWakingRespirationValue", '{"avgWakingRespirationValue": 14}'),
            (1, DAY.replace(hour=3), "respiration", "respiration.avgWakingRespirationValue", '{"avgWakingRespirationValue": 99}'),
            (1, DAY, "respiration", "respiration.avgSleepRespirationValue", '{"value": "12.5"}'),
            (2, DAY, "respiration", "respiration.avgSleepRespirationValue", '{"value": 0}')]
    assert [tuple(r) for r in daily.respiration_daily(readings(spark, rows)).collect()] == [(1, DAY.date(), 14.0, 12.5)]
    late = DAY + dt.timedelta(days=2)
    old = '{"dailySleepDTO": {"lightSleepSeconds": 3600, "remSleepSeconds": 3600}}'
    new = '{"dailySleepDTO": {"lightSleepSeconds": 7200, "awakeSleepSeconds": null}, "awakeSleepSeconds": 0}'
    nights = payloads(spark, [(1, "2025-06-01", "sleep", old, DAY), (1, "2025-06-01", "sleep", new, late), (1, "2025-06-01", "sleep", "{broken", late + dt.timedelta(days=1))])
    assert [tuple(r) for r in shred.sleep_stages(nights).collect()] == [(1, DAY.date(), 2.0, None, 0.0, None)]


def test_registering_addresses_twice_keeps_ids(spark):
    users = spark.createDataFrame([(5, "a@example.com", DAY)], "id bigint, email string, created_at timestamp")
    asked = spark.createDataFrame([("a@example.com",), ("A@example.com",), ("A@example.com",), (None,)], "email string")
    after = spark.createDataFrame(accounts.register_users(users, asked, "2025-06-02 00:00:00").collect(), users.schema)
    ids = {r.email: r.id for r in accounts.account_ids(after, asked).collect()}
    assert ids["a@example.com"] == 5 and ids["A@example.com"] > 5 and len(ids) == 2
    assert accounts.register_users(after, asked, "2025-06-03 00:00:00").count() == 2
