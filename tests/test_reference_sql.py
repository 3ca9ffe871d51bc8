"""Spark jobs against the reference SQL statements run in DuckDB."""

import os

import duckdb
import pytest

from pulsefold import jobs
from pulsefold.operators import reference_sql as SQL


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def duck_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW readings AS SELECT * FROM '{root}/readings.parquet'")
    return con.execute(sql).fetchall()


def norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name,sql", [
    ("reading_count", SQL.READING_COUNT_SQL),
    ("scan_date_range", SQL.SCAN_DATE_RANGE_SQL),
    ("scan_recent", SQL.SCAN_RECENT_SQL),
    ("scan_user_window", SQL.SCAN_USER_WINDOW_SQL),
    ("partial_days", SQL.PARTIAL_DAYS_SQL),
    ("snake_case_keys", SQL.SNAKE_CASE_KEYS_SQL),
])
def test_matches_reference_sql(spark, root, name, sql):
    got = norm(tuple(r) for r in getattr(jobs, name)(spark, root).collect())
    want = norm(duck_rows(root, sql))
    assert got == want
