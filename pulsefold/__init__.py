"""pulsefold: wearable-telemetry analytics on Apache Spark.

The library turns raw device deliveries (JSON payloads) into a long time-series
table of readings, derives daily health metrics, period summaries, trends and
correlations, validates readings against range rules and builds chart-ready
series, for any number of accounts at once.  Every operator is a function from
DataFrames to a DataFrame; the jobs in :mod:`pulsefold.jobs` wire them to
Parquet tables.
"""

__all__ = ["session", "jobs"]
