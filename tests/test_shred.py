import datetime as dt
import json
from random import Random

from pulsefold.operators import shred as S
from pulsefold.session import configure
from tests.helpers import DAY, FETCHED, payloads

MID = dt.datetime(2025, 6, 1)


def us(n):
    return MID + dt.timedelta(microseconds=n)


def rows_of(spark, data_type, text):
    out = S.shred_payloads(payloads(spark, [(data_type, text)])).collect()
    return sorted((r.timestamp, r.metric_name, r.value) for r in out)


def test_heart_rate_scalars_and_series(spark):
    got = rows_of(spark, "heart_rate", '{"restingHeartRate":58,"maxHeartRate":150,'
                  '"heartRateValues":[[1748736060000,70],[1748736180000,90],[1748736300000,null]]}')
    assert got == [
        (us(0), "heart_rate.restingHeartRate", '{"restingHeartRate":58}'),
        (us(1), "heart_rate.maxHeartRate", '{"maxHeartRate":150}'),
        (dt.datetime(2025, 6, 1, 0, 1), "heart_rate.heartRate", '{"value":70}'),
        (dt.datetime(2025, 6, 1, 0, 3), "heart_rate.heartRate", '{"value":90}'),
        (dt.datetime(2025, 6, 1, 0, 5), "heart_rate.heartRate", '{"value":null}'),
    ]


def test_list_payload_count_and_items(spark):
    got = rows_of(spark, "steps", '[{"steps":100},{"steps":0},{"steps":250}]')
    assert [g[1] for g in got] == ["steps.count", "steps.item_0", "steps.item_1", "steps.item_2"]
    assert got[0] == (us(0), "steps.count", '{"count":3}')
    assert got[3][0] == us(3)


def test_long_list_keeps_only_count(spark):
    text = "[" + ",".join(['{"steps":10}'] * 251) + "]"
    got = rows_of(spark, "steps", text)
    assert got == [(us(0), "steps.count", '{"count":251}')]


def test_sleep_nested_and_top_level(spark):
    got = rows_of(spark, "sleep", '{"dailySleepDTO":{"sleepTimeSeconds":27000,"deepSleepSeconds":5400,'
                  '"napTimeSeconds":null},"hrvStatus":"BALANCED"}')
    assert got == [
        (us(0), "sleep.hrvStatus", '{"hrvStatus":"BALANCED"}'),
        (us(1), "sleep.sleepTimeSeconds", '{"sleepTimeSeconds":27000}'),
        (us(2), "sleep.deepSleepSeconds", '{"deepSleepSeconds":5400}'),
    ]
    again = rows_of(spark, "sleep", '{"sleepTimeSeconds":28800}')
    assert [g[:2] for g in again] == [(us(0), "sleep.sleepTimeSeconds"), (us(1), "sleep.sleepTimeSeconds")]


def test_hrv_summary_and_readings(spark):
    got = rows_of(spark, "hrv", '{"hrvSummary":{"weeklyAvg":46,"lastNightAvg":38},'
                  '"hrvReadings":[{"hrvValue":40},{"hrvValue":44}]}')
    assert [g[1] for g in got] == ["hrv.weeklyAvg", "hrv.lastNightAvg", "hrv.hrvReading_0", "hrv.hrvReading_1"]
    assert [g[0] for g in got] == [us(0), us(1), us(2), us(3)]


def test_series_time_forms_and_ordinals(spark):
    got = rows_of(spark, "floors", '{"floorValuesArray":[["2025-06-01T10:00:00Z",1,2],[5,7],[9]]}')
    assert got == [
        (us(0), "floors.floor", '{"value":7}'),
        (dt.datetime(2025, 6, 1, 10), "floors.floor", '{"value":[1,2]}'),
    ]


def test_bare_payload_and_dates(spark):
    df = payloads(spark, [
        ("spo2", "97"),
        (1, "01/06/2025", "spo2", "96", dt.datetime(2025, 6, 2)),
        (1, "2025-06-01T00:00:00+02:00", "spo2", "98", dt.datetime(2025, 6, 3)),
        (1, "2025-06-01", "spo2", "{bad", dt.datetime(2025, 6, 4)),
        (1, "2025-06-01", "spo2", None, dt.datetime(2025, 6, 5)),
    ])
    got = sorted((r.timestamp, r.value, r.raw_data) for r in S.shred_payloads(df).collect())
    assert got == [(dt.datetime(2025, 5, 31, 22), '{"value":98}', None), (MID, '{"value":97}', None)]
    rejected = {r.fetched_at.day: r.reason for r in S.rejected_payloads(df).collect()}
    assert rejected == {2: "unusable date", 4: "invalid JSON"}


def test_repeated_delivery_counts_once(spark):
    df = payloads(spark, [("spo2", "97"), ("spo2", "97")])
    assert S.shred_payloads(df).count() == 1


def test_a_file_holds_the_text_of_a_delivery_once(spark, tmp_path):
    configure(spark)
    random = Random(5)
    texts = [json.dumps({"note": random.randbytes(50_000).hex(), "xValues": [[1_748_800_000 + i, i] for i in range(50)]}) for _ in range(20)]
    rows = S.shred_payloads(payloads(spark, [(user, DAY, "stress", text, FETCHED) for user, text in enumerate(texts)]))
    rows.coalesce(1).write.parquet(f"{tmp_path}/rows")
    size = sum(p.stat().st_size for p in tmp_path.rglob("*.parquet"))
    assert size < 3 * sum(map(len, texts)), "1020 rows carry 20 texts"
