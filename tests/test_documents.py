"""Documents: keys renamed at any depth, leaves with their paths, and daily metrics from the flat layout."""

import datetime as dt
import json

import pyarrow as pa

from pulsefold.functions import documents as walkers
from pulsefold.operators import daily, documents, shred
from tests.helpers import FETCHED, payloads


def test_keys_are_renamed_by_any_function(spark):
    texts = {"a": '{"a_B": 1, "AB": {"cD": null}, "x": [{"Y_Y": [1.50, "A_b"]}]}', "b": "7", "c": "{broken", "d": None}
    found = documents.rename_json_keys(payloads(spark, list(texts.items())), lambda key: key.lower().replace("_", "")).collect()
    assert {r.data_type: json.loads(r.renamed) for r in found} == {"a": {"ab": {"cd": None}, "x": [{"yy": [1.5, "A_b"]}]}, "b": 7}
    snake = documents.normalize_json_keys(payloads(spark, [("hrv", '{"avgHRV": {"lastNight5MinHigh": 1}}')])).first()
    assert json.loads(snake.normalized) == {"avg_hrv": {"last_night5_min_high": 1}}


def test_leaves_have_paths(spark):
    rows = documents.flatten_json(payloads(spark, [("hrv", '{"a": {"b": [1, {"c": null}], "e": {}}, "d": "x"}')])).collect()
    assert {r.path: json.loads(r.leaf) for r in rows} == {"a.b[0]": 1, "a.b[1].c": None, "d": "x"}


def test_leaves_come_in_parts(monkeypatch):
    monkeypatch.setattr(walkers, "LEAVES_AT_ONCE", 100)
    batch = pa.RecordBatch.from_pydict({"user_id": [*range(50)], "payload": [json.dumps([*range(30)])] * 49 + ["[]"]})
    parts = [*walkers.flatten_batches(iter([batch]))]
    assert max(p.num_rows for p in parts) <= 120
    assert [tuple(r.values()) for p in parts for r in p.to_pylist()] == [(u, f"[{i}]", str(i)) for u in range(49) for i in range(30)]


def test_daily_metrics_of_the_flat_layout(spark):
    later = FETCHED + dt.timedelta(hours=1)
    rows = [
        ("heart_rate", '{"restingHeartRate": 58, "heartRateValues": [[1, 60]]}'), ("hrv", '{"hrvSummary": {"weeklyAvg": 50, "lastNightAvg": 44}}'),
        ("sleep", '{"sleepTimeSeconds": 27000, "deepSleepSeconds": 3600}'), ("steps", '{"steps": 4000, "goal": 9000}'),
        (2, "2025-06-01", "sleep", '{"dailySleepDTO": {"sleepTimeSeconds": 27000, "deepSleepSeconds": 3600}}', FETCHED),
        (2, "2025-06-01", "spo2", '{"avgSpo2": 95}', FETCHED), (2, "2025-06-01", "spo2", '{"avgSpo2": null}', later),
    ]
    found = {r.user_id: {k: v for k, v in r.asDict().items() if v is not None} for r in daily.daily_metrics_flat(shred.shred_flat(payloads(spark, rows))).collect()}
    day = dt.date(2025, 6, 1)
    assert found[1] == {"user_id": 1, "date": day, "steps": 4000, "resting_hr": 58, "sleep_duration": 7.5, "deep_sleep": 1, "hrv_weekly_avg": 50, "avg_hrv": 50}
    assert found[2] == {"user_id": 2, "date": day, "sleep_duration": 7.5}
