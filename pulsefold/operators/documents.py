"""Generic JSON document transforms: flatten to leaves, snake_case keys.

Documents nest to any depth, so these walk each document in a small
per-document Python helper run on Arrow batches; Spark still partitions the
documents and runs the helpers in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsefold.functions.text import snake_case, snake_case_py
from pulsefold.operators.shred import DELIVERY


def distinct_documents(payloads: DataFrame) -> DataFrame:
    """Distinct deliveries whose payload is non-null valid JSON."""
    p = payloads.filter(F.col("payload").isNotNull()).dropDuplicates(DELIVERY)
    return p.filter(F.try_parse_json("payload").isNotNull())


def flatten_json(payloads: DataFrame) -> DataFrame:
    """Every leaf of every document as (path, leaf JSON)."""
    from pulsefold.functions.documents import flatten_batches

    d = distinct_documents(payloads).select(*DELIVERY, "payload")
    leaf = T.StructType([*d.schema.fields[:-1], T.StructField("path", T.StringType()), T.StructField("leaf", T.StringType())])
    return d.mapInArrow(flatten_batches, leaf)


def snake_case_keys(readings: DataFrame) -> DataFrame:
    """Each distinct metric name with its snake_case form."""
    names = readings.select("metric_name").distinct()
    return names.select("metric_name", snake_case(F.col("metric_name")).alias("snake"))


def normalize_json_keys(payloads: DataFrame) -> DataFrame:
    """Each document with every object key at every depth in snake_case."""
    return rename_json_keys(payloads, snake_case_py).withColumnRenamed("renamed", "normalized")


def rename_json_keys(payloads: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Each document with every object key at every depth renamed by a function of the caller's.

    Where two keys of an object get the same name, the later one's value stays.
    """
    from pulsefold.functions.documents import rename_udf

    return distinct_documents(payloads).select(*DELIVERY, rename_udf(rename)(F.col("payload")).alias("renamed"))
