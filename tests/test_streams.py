"""Streams over tables that grow between runs: each ends up where one batch run would."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pulsefold import jobs
from pulsefold.operators import readings as R
from tests.helpers import PAYLOAD_SCHEMA, readings

DAY = dt.datetime(2025, 6, 1)


def sample(hour, minute, value, created=None, user=1):
    return (user, DAY + dt.timedelta(hours=hour, minutes=minute), "heart_rate", "heart_rate.heartRate", f'{{"value": {value}}}', created or DAY)


def test_stream_reads_a_table_of_several_files_and_resumes(spark, tmp_path):
    rows = [(u, DAY.replace(hour=h, minute=m), "heart_rate", "heart_rate.heartRate", f'{{"value": {60 + h}}}') for u in (1, 2) for h in (1, 2) for m in (0, 30)]
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    first = readings(spark, rows)
    first.repartition(3).write.parquet(f"{root}/readings.parquet")
    assert len([f for f in os.listdir(f"{root}/readings.parquet") if f.endswith(".parquet")]) == 3
    hourly = jobs.stream_heart_rate_hourly(spark, root, as_of="2025-06-02 00:00:00", out=out)
    assert {(r.user_id, r.bucket.hour, r.samples) for r in hourly.collect()} == {(u, h, 2) for u in (1, 2) for h in (1, 2)}
    more = [(1, DAY.replace(hour=2, minute=45), "heart_rate", "heart_rate.heartRate", '{"value": 90}')]
    readings(spark, more).write.mode("append").parquet(f"{root}/readings.parquet")
    again = {(r.user_id, r.bucket.hour): r for r in jobs.stream_heart_rate_hourly(spark, root, as_of="2025-06-02 00:00:00", out=out).collect()}
    assert again[1, 2].samples == 3 and again[1, 2].max_hr == 90 and again[2, 2].samples == 2


def test_an_hour_too_recent_for_one_run_is_in_the_next(spark, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    readings(spark, [sample(8, 5, 60), sample(9, 45, 70)]).write.parquet(f"{root}/readings.parquet")
    run = lambda as_of: {r.bucket.hour: r.samples for r in jobs.stream_heart_rate_hourly(spark, root, as_of=as_of, out=out).collect()}
    assert run("2025-06-01 10:30:00") == {8: 1}
    assert run("2025-06-01 12:30:00") == {8: 1, 9: 1}, "no new reading arrived"
    readings(spark, [sample(9, 50, 80)]).write.mode("append").parquet(f"{root}/readings.parquet")
    assert run("2025-07-01 08:30:00") == {9: 2}, "the first hour left the horizon"


def test_closed_hours_are_published_once(spark, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    at = lambda day, hour=0: DAY + dt.timedelta(days=day, hours=hour)
    batches = [
        [sample(8, 0, 60), sample(8, 0, 61, at(1)), sample(8, 30, 70), sample(30, 0, 50, at(2))],
        [sample(8, 10, 80, at(2, 8)), sample(8, 10, 80, at(2, 8)), sample(8, 30, 90, at(2, 10)), sample(50, 0, 55, at(3)), sample(8, 0, 99, at(3), user=2)],
    ]
    expected = {(1, at(0, 8)): (2, 61.0, 70.0), (1, at(1, 6)): (1, 50.0, 50.0)}
    results = []
    for batch, as_of in zip(batches, ("2025-06-03 08:00:00", "2025-06-04 08:00:00")):
        readings(spark, batch).write.mode("append").parquet(f"{root}/readings.parquet")
        for _ in range(2):
            rows = jobs.stream_closed_hours(spark, root, as_of=as_of, lateness="2 days", out=out).collect()
            results.append({(r.user_id, r.bucket): (r.samples, r.min_hr, r.max_hr) for r in rows})
            assert len(rows) == len(results[-1])
    # The first hour closes at 09:00 two days later: its reading of 08:10 came in time, that of 10:00 didn't.
    expected[1, at(0, 8)] = (3, 61.0, 80.0)
    assert results == [{}, {}, expected, expected]
    assert spark.read.parquet(f"{out}/late").count() == 2


def test_streamed_deliveries_are_upserted_into_the_table_of_the_batch_ingest(spark, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    readings(spark, [sample(1, 0, 60)]).write.parquet(f"{root}/readings.parquet")
    deliver = lambda payload, day, mode="append": spark.createDataFrame([(1, "2025-06-01", "spo2", payload, DAY + dt.timedelta(days=day))], PAYLOAD_SCHEMA).write.mode(mode).parquet(f"{root}/payloads.parquet")
    rows = lambda frame: sorted(map(str, frame.collect()))
    deliver('{"a": 1, "b": 1}', 1)
    assert rows(jobs.stream_ingest_payloads(spark, root, out=out)) == rows(jobs.ingest_payloads(spark, root))
    deliver('{"a": 2}', 3)
    deliver('{"a": 0}', 2)
    deliver("{broken", 4)
    streamed = jobs.stream_ingest_payloads(spark, root, out=out)
    assert rows(streamed) == rows(jobs.ingest_payloads(spark, root)) and streamed.where("value = '{\"a\":2}'").count() == 1
    assert not jobs.ingest_touched_dates(spark, root, store=f"{out}/readings").where("touched").count()
    assert os.path.isdir(f"{out}/readings/date=2025-06-01")


def test_streamed_analytics_store_what_a_batch_run_stores(spark, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    rows = [(u, DAY + dt.timedelta(days=d), "heart_rate", "heart_rate.restingHeartRate", f'{{"restingHeartRate": {50 + u * d}}}') for u in (1, 2) for d in range(5)]
    readings(spark, rows).repartition(2).write.parquet(f"{root}/readings.parquet")
    old = [(u, "biometric", "week", DAY.date(), DAY.date(), "{}", DAY) for u in (1, 3)]
    spark.createDataFrame(old, "user_id bigint, analytics_type string, time_range string, start_date date, end_date date, metrics string, created_at timestamp").write.parquet(f"{root}/user_analytics.parquet")
    spark.createDataFrame([(1, DAY.date(), "resting_hr", 1.0, DAY), (3, DAY.date(), "steps", 2.0, DAY)], "user_id bigint, date date, metric_name string, metric_value double, created_at timestamp").write.parquet(f"{root}/detailed_metrics.parquet")
    as_of = "2025-06-06 00:00:00"
    content = lambda frame: sorted(map(str, frame.collect()))
    streamed, batch = (content(run(spark, root, as_of=as_of, out=f"{out}/{name}")) for name, run in (("s", jobs.stream_user_analytics), ("b", jobs.refresh_user_analytics)))
    assert streamed == batch and len(batch) == 2 + 2 * 3
    daily = [spark.read.parquet(f"{out}/{name}/detailed_metrics").select("user_id", "date", "metric_name", "metric_value") for name in "sb"]
    assert content(daily[0]) == content(daily[1])
    assert daily[0].where("user_id = 1 AND date = '2025-06-01' AND metric_name = 'resting_hr'").first().metric_value == 50
    assert content(jobs.refresh_user_analytics(spark, root, as_of=as_of, out=f"{out}/b")) == batch, "a second run changes nothing"
