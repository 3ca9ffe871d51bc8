"""Reference SQL (DuckDB dialect) stating what some readings queries return.

Each statement runs over views named after the stored tables and is used to
check the Spark jobs of the same name.
"""

CURRENT_READINGS_SQL = """
SELECT * FROM readings
QUALIFY row_number() OVER (
    PARTITION BY user_id, timestamp, data_type, metric_name
    ORDER BY created_at DESC, value DESC NULLS LAST, raw_data DESC NULLS LAST) = 1
"""

READING_COUNT_SQL = """
SELECT (SELECT count(*) FROM readings) AS stored_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, timestamp, data_type, metric_name FROM readings)) AS current_rows
"""

SCAN_DATE_RANGE_SQL = f"""
SELECT user_id, timestamp, data_type, metric_name, value
FROM ({CURRENT_READINGS_SQL})
WHERE CAST(timezone('UTC', timestamp) AS DATE) BETWEEN DATE '2026-06-01' AND DATE '2026-09-28'
"""

SCAN_RECENT_SQL = f"""
SELECT user_id, timestamp, CAST(timezone('UTC', timestamp) AS DATE) AS date, data_type, metric_name, value
FROM ({CURRENT_READINGS_SQL})
WHERE timestamp >= TIMESTAMPTZ '2026-08-30 00:00:00+00'
"""

SCAN_USER_WINDOW_SQL = f"""
SELECT user_id, CAST(timezone('UTC', timestamp) AS DATE) AS date, data_type, metric_name, value
FROM ({CURRENT_READINGS_SQL})
WHERE timestamp BETWEEN TIMESTAMPTZ '2026-08-30 00:00:00+00' AND TIMESTAMPTZ '2026-09-29 00:00:00+00'
"""

PARTIAL_DAYS_SQL = f"""
SELECT user_id, CAST(timezone('UTC', timestamp) AS DATE) AS date, count(*) AS intervals
FROM ({CURRENT_READINGS_SQL})
WHERE data_type = 'steps' AND starts_with(metric_name, 'steps.item_')
GROUP BY 1, 2
HAVING count(*) >= 1 AND count(*) < 80
"""

SNAKE_CASE_KEYS_SQL = r"""
SELECT metric_name,
       lower(regexp_replace(regexp_replace(metric_name, '(.)([A-Z][a-z]+)', '\1_\2', 'g'),
                            '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS snake
FROM (SELECT DISTINCT metric_name FROM readings)
"""
