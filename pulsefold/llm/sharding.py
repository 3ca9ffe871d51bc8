"""Stable assignment of rows to shards by jump consistent hashing, with column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.llm.common import checkpointed


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a key by jump consistent hashing.

    The key's own random sequence says at which numbers of shards it moves; the
    last such number within ``shards`` is its place.  One more shard therefore
    takes its even part of the keys and moves no other.  The random sequence is
    XXH64 of the key and the last place.
    """
    hashed = lambda place: F.shiftrightunsigned(F.xxhash64(key, place), 33).cast("double")
    following = lambda place: F.floor((place + 1) * F.lit(2.0**31) / (hashed(place) + 1)).cast("long")
    start = F.struct(F.lit(0).cast("long").alias("place"), following(F.lit(0).cast("long")).alias("next"))
    step = lambda at, _: F.when(at["next"] < shards, F.struct(at["next"].alias("place"), following(at["next"]).alias("next"))).otherwise(at)
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda at: at["place"].cast("int"))


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", rows_per_count: int = 65_536) -> DataFrame:
    """Place every row in a shard by its id, and number each shard's rows without gaps.

    Returns id, size (UTF-8 bytes of the text plus 1), text_crc32, shard, slot (from
    0), grown_shard (the shard with one more shard).  A null text has no bytes; rows
    with a null id share a shard.  Slots are counted per run of
    ``rows_per_count`` rows and then added up, so no shard is sorted as a whole.
    """
    text = F.coalesce(F.encode(F.col(text_col), "UTF-8"), F.lit(b""))
    key = F.col(id_col)
    narrow = docs.select(key, (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"), jump_shard(key, shards).alias("shard"), jump_shard(key, shards + 1).alias("grown_shard"), F.monotonically_increasing_id().alias("__row"))
    rows = checkpointed(narrow.withColumn("__run", F.floor(F.col("__row") / rows_per_count)))
    return number_slots(rows).select(id_col, "size", "text_crc32", "shard", "slot", "grown_shard")


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: rows of a shard counted from 0, over runs (``__run``) that are small enough to sort."""
    counts = rows.groupBy("shard", "__run").count()
    before = counts.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("__run", "count"))).alias("runs"))
    sums = F.aggregate("runs", F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<struct<__run:bigint,first:bigint>>").alias("out")), lambda acc, r: F.struct((acc["total"] + r["count"]).alias("total"), F.concat(acc["out"], F.array(F.struct(r["__run"].alias("__run"), acc["total"].alias("first")))).alias("out")), lambda acc: acc["out"])
    firsts = before.select("shard", F.inline(sums))
    own = F.row_number().over(Window.partitionBy("shard", "__run").orderBy("__row")) - 1
    return rows.withColumn("__own", own).join(firsts, ["shard", "__run"]).withColumn("slot", F.col("first") + F.col("__own"))
