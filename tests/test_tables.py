"""Jobs over the stored sample tables, checked against DuckDB or each other."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from pulsefold import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["readings", "payloads", "users", "user_analytics", "detailed_metrics"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(sql).fetchall()


def test_reading_count(spark, root):
    got = jobs.reading_count(spark, root).collect()[0]
    want = duck(root, "SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT user_id, timestamp, data_type, metric_name FROM readings)) FROM readings")[0]
    assert (got.stored_rows, got.current_rows) == want


def test_scan_date_range_counts_current_rows(spark, root):
    got = jobs.scan_date_range(spark, root, "2026-07-01", "2026-07-31").count()
    want = duck(root, "SELECT count(*) FROM (SELECT DISTINCT user_id, timestamp, data_type, metric_name FROM readings "
                      "WHERE CAST(timezone('UTC', timestamp) AS DATE) BETWEEN DATE '2026-07-01' AND DATE '2026-07-31')")[0][0]
    assert got == want


def test_documents_are_json_objects(spark, root):
    import json

    docs = jobs.user_analytics_documents(spark, root).collect()
    assert docs
    for d in docs:
        m = json.loads(d.metrics)
        assert isinstance(m, dict)
        for key, trend in m.items():
            if key.endswith("_trend"):
                assert 0.0 <= trend["p_value"] <= 1.0


def test_stream_ingest_equals_batch(spark, root):
    batch = jobs.ingest_payloads(spark, root).select("user_id", "timestamp", "data_type", "metric_name", "value", "created_at")
    stream = jobs.stream_ingest_payloads(spark, root).select("user_id", "timestamp", "data_type", "metric_name", "value", "created_at")
    assert batch.count() == stream.count()
    assert batch.exceptAll(stream).count() == 0


def test_ingest_is_idempotent(spark, root, tmp_path):
    store = str(tmp_path / "readings")
    once = sorted(map(str, jobs.ingest_payloads(spark, root, store).collect()))
    assert jobs.ingest_touched_dates(spark, root, store).where("touched").count() == 0
    assert sorted(map(str, jobs.ingest_payloads(spark, root, store).collect())) == once


def test_validation_report_row(spark, root):
    rep = jobs.validation_report(spark, root).collect()[0]
    assert rep.total_records == rep.valid_records + rep.invalid_records
    assert rep.recommendations


def test_hourly_rollup_counts_every_sample(spark, root):
    hr = jobs.heart_rate_hourly(spark, root)
    rows = jobs.upsert_readings(spark, root).filter("data_type = 'heart_rate' and metric_name = 'heart_rate.heartRate'")
    assert hr.agg(F.sum("samples")).first()[0] == rows.count() > 0
