import datetime as dt
import time

from pulsefold import jobs
from pulsefold.operators import readings as R
from tests.helpers import PAYLOAD_SCHEMA, readings

T0 = dt.datetime(2025, 6, 1, 8)


def test_newest_version_wins_and_idempotent(spark):
    rows = [
        (1, T0, "stress", "stress.stress", '{"value":1}', dt.datetime(2025, 6, 2)),
        (1, T0, "stress", "stress.stress", '{"value":2}', dt.datetime(2025, 6, 3)),
        (1, T0, "stress", "stress.stress", '{"value":2}', dt.datetime(2025, 6, 3)),
        (1, T0, "stress", "stress.stress", None, dt.datetime(2025, 6, 3)),
        (2, T0, "stress", "stress.stress", None, dt.datetime(2025, 6, 3)),
    ]
    df = readings(spark, rows)
    cur = R.current_readings(df)
    got = sorted((r.user_id, r.value) for r in cur.collect())
    assert got == [(1, '{"value":2}'), (2, None)]
    again = R.current_readings(cur)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, cur.collect()))
    shuffled = R.current_readings(df.repartition(3).orderBy("value"))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, cur.collect()))


def test_first_reading_keeps_earliest_even_null(spark):
    rows = [
        (1, T0, "heart_rate", "heart_rate.heartRate", None),
        (1, T0 + dt.timedelta(hours=1), "heart_rate", "heart_rate.heartRate", '{"value":70}'),
    ]
    r = R.first_reading_per_day(readings(spark, rows)).collect()[0]
    assert r.value is None and r.first_ts == T0 and r.last_ts == T0 + dt.timedelta(hours=1)


def files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def shuffles(frame):
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def delivery(payload, fetched, date="2025-06-01", kind="spo2", user=1):
    return user, date, kind, payload, fetched


def ingested(spark, root, store, deliveries, replace=True):
    """Readings after ingesting deliveries, as {(user, metric name): value}."""
    spark.createDataFrame(deliveries, PAYLOAD_SCHEMA).write.mode("overwrite").parquet(f"{root}/payloads.parquet")
    rows = jobs.ingest_payloads(spark, root, store, replace=replace).collect()
    found = {(r.user_id, r.metric_name, r.timestamp): r.value for r in rows}
    assert len(found) == len(rows)
    return {(user, name): value for (user, name, _), value in found.items()}


def test_a_delivery_replaces_all_that_older_ones_left(spark, tmp_path):
    root, store = str(tmp_path / "tables"), str(tmp_path / "store")
    noon, day = dt.datetime(2025, 6, 1, 12), dt.timedelta(days=1)
    stored = [
        (1, noon, "spo2", "spo2.old", "1", noon), (1, noon + day, "spo2", "spo2.next_day", "1", noon), (1, noon, "hrv", "hrv.other_type", "1", noon),
        (2, noon, "spo2", "spo2.other_user", "1", noon), (1, noon, "spo2", "spo2.newer", "1", noon + 9 * day), (1, dt.datetime(2025, 6, 2), "spo2", "spo2.midnight_after", "1", noon),
    ]
    readings(spark, stored).write.parquet(f"{root}/readings.parquet")
    kept = {(1, "spo2.next_day"): "1", (1, "hrv.other_type"): "1", (2, "spo2.other_user"): "1", (1, "spo2.newer"): "1", (1, "spo2.midnight_after"): "1"}
    older, newer = delivery('{"a": 1, "b": 1}', noon + day), delivery('{"b": 2}', noon + 2 * day)
    expected = kept | {(1, "spo2.b"): '{"b":2}'}
    assert ingested(spark, root, store, [older, newer]) == expected
    assert ingested(spark, root, store, [newer, older, newer]) == expected, "again, in another order"
    assert ingested(spark, root, store, [delivery("{}", noon + 3 * day), delivery("{broken", noon + 3 * day)]) == expected, "nothing to replace it with"
    # From 22:00 UTC the day before until 22:00; the reading of noon on the day after stays.
    shifted = delivery('{"c": 3}', noon + 4 * day, date="2025-06-02T00:00:00+02:00")
    assert ingested(spark, root, store, [shifted]) == {k: v for k, v in expected.items() if k not in {(1, "spo2.next_day"), (1, "spo2.midnight_after")}} | {(1, "spo2.c"): '{"c":3}'}


def test_a_date_can_lose_all_its_readings(spark, tmp_path):
    root, store = str(tmp_path / "tables"), str(tmp_path / "store")
    readings(spark, [(1, dt.datetime(2025, 6, 2, 1), "spo2", "spo2.x", "1", T0)]).write.parquet(f"{root}/readings.parquet")
    late = delivery('{"xValues": [["2025-06-04T10:00:00Z", 5]]}', T0 + dt.timedelta(days=9), date="2025-06-02")
    found = ingested(spark, root, store, [late])
    assert found == {(1, "spo2.x"): '{"value":5}'}
    assert jobs.ingest_touched_dates(spark, root, store).select("date", "touched").collect() == [(dt.date(2025, 6, 4), False)]


def test_touched_dates(spark, tmp_path):
    root, store = str(tmp_path / "tables"), str(tmp_path / "store")
    at = dt.datetime(2025, 6, 1)
    stored = [(1, at, "spo2", "spo2.a", '{"a":1}', T0), (1, at, "hrv", "hrv.x", "1", T0), (1, at - dt.timedelta(days=1), "hrv", "hrv.x", "1", T0)]
    readings(spark, stored + stored).write.parquet(f"{root}/readings.parquet")
    late = dt.datetime(2025, 6, 3)
    deliveries = [delivery('{"a": 2, "b": 1}', late), delivery("7", late, date="2025-06-05"), delivery("[", late), delivery(None, late, kind="hrv")]
    spark.createDataFrame(deliveries, PAYLOAD_SCHEMA).write.parquet(f"{root}/payloads.parquet")
    run = lambda: sorted((r.date.day, *tuple(r)[1:]) for r in jobs.ingest_touched_dates(spark, root, store).collect())
    assert run() == [(1, 2, 3, 1, 1, 1, True), (5, 0, 1, 1, 0, 0, True), (31, 1, 1, 0, 0, 1, False)]
    assert run() == [(1, 3, 3, 0, 0, 3, False), (5, 1, 1, 0, 0, 1, False), (31, 1, 1, 0, 0, 1, False)]
