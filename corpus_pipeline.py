"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsefold.llm import contamination, lines, packing, simhash, toxicity
from pulsefold.llm.jobs import held_out, table, tokenizer_file
from pulsefold.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; it learns from the labelled ones among them."""
    return toxicity.keep_clean(docs, toxicity.fit(docs, table(spark, root, "labels").where(~held_out())))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines whose template recurs across documents."""
    return lines.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle=3, distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    return contamination.keep_uncontaminated(docs, table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of at most 1024 tokens: one row per piece of a document, with its place."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each stage's rows are written and read again by the next."""
    docs, folder = table(spark, root, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
