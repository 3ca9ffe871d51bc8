"""Missing days, unusual days, standing among users, and stored against delivered readings, on small worked examples."""

import datetime as dt
import json

from pulsefold import jobs
from pulsefold.operators.daily import DAILY_METRICS
from tests.helpers import PAYLOAD_SCHEMA, readings

T0 = dt.datetime(2025, 6, 1, 8)
DAY = dt.timedelta(days=1)


def test_reconciliation(spark, tmp_path):
    later = T0 + DAY
    deliveries = [
        (1, "2025-06-01", "spo2", '{"avgSpo2": 95, "low": 2, "lost": 1}', T0), (1, "2025-06-01", "spo2", '{"avgSpo2": 96, "low": 2, "lost": 1}', later),
        (1, "2025-06-01", "spo2", "{broken", later + DAY), (2, "01/06/2025", "spo2", "97", T0),
    ]
    at = dt.datetime(2025, 6, 1)
    micro = dt.timedelta(microseconds=1)
    stored = [
        (1, at, "spo2", "spo2.avgSpo2", '{"avgSpo2": 1}', T0), (1, at, "spo2", "spo2.avgSpo2", '{"avgSpo2": 96.0}', later),
        (1, at + micro, "spo2", "spo2.low", "not json", T0), (1, at, "hrv", "hrv.x", "{}", T0),
    ]
    root = str(tmp_path)
    spark.createDataFrame(deliveries, PAYLOAD_SCHEMA).write.parquet(f"{root}/payload_archive.parquet")
    readings(spark, stored).write.parquet(f"{root}/readings.parquet")
    found = {r.data_type: tuple(r)[3:] for r in jobs.reconcile_readings(spark, root).collect()}
    assert found == {"spo2": (3, 2, 1, 1, 1, 0), "hrv": (0, 1, 0, 0, 0, 1)}
    assert json.loads('{"avgSpo2": 96.0}') == {"avgSpo2": 96}
