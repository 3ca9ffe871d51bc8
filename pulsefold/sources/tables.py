"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsefold import schemas
from pulsefold.session import configure


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its explicit schema.

    The schema is given rather than inferred so that a scan never touches
    file footers for inference, and a column type drift fails loudly.  The
    session gets the settings that every job relies on (UTC days above all).
    """
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payloads")
