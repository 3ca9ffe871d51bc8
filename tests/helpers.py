import datetime as dt

PAYLOAD_SCHEMA = "user_id bigint, date string, data_type string, payload string, fetched_at timestamp"
READING_SCHEMA = (
    "user_id bigint, timestamp timestamp, data_type string, metric_name string, "
    "value string, raw_data string, created_at timestamp"
)
DAY = "2025-06-01"
FETCHED = dt.datetime(2025, 6, 2)


def payloads(spark, rows):
    """rows: (data_type, payload text) for user 1 on DAY, or full 5-tuples."""
    full = [r if len(r) == 5 else (1, DAY, r[0], r[1], FETCHED) for r in rows]
    return spark.createDataFrame(full, PAYLOAD_SCHEMA)


def readings(spark, rows):
    """rows: (user_id, timestamp, data_type, metric_name, value[, created_at])."""
    out = []
    for r in rows:
        created = r[5] if len(r) > 5 else dt.datetime(2025, 6, 3)
        out.append((r[0], r[1], r[2], r[3], r[4], None, created))
    return spark.createDataFrame(out, READING_SCHEMA)
