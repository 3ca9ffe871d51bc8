"""Jobs over a folder of tables: each takes the session and the folder, and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm import contamination, embeddings, language, lines, packing, pages, secrets, sharding, simhash, substrings, toxicity


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.93 or more."""
    return embeddings.near_duplicates(table(spark, root, "embeddings"), threshold=0.93)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most two bits."""
    found = simhash.groups(table(spark, root, "documents"), shingle=3, distance=2)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents over eight shards by the law "key": only id and number of shards decide."""
    placed = sharding.shard_documents(table(spark, root, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Share of every document that occurs in benchmark items, as windows of 13 words."""
    return contamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the words of 20-word windows that start earlier in the collection."""
    return substrings.drop_repeats(table(spark, root, "documents"), window=20).drop("kept_text")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, tokens and keys in every document."""
    docs = table(spark, root, "documents")
    return secrets.find_secrets(docs, secrets.fit(docs))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model trained on four fifths of them."""
    docs = table(spark, root, "documents")
    found = language.identify(docs, language.fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model trained on labels of four fifths of them."""
    docs = table(spark, root, "documents")
    found = toxicity.score_toxicity(docs, toxicity.fit(docs, table(spark, root, "labels").where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")


def recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines of templates that recur across documents."""
    return lines.drop_recurring_lines(table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences of at most 1024 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file(), capacity=1024, end_id=2)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, by weights learned from the pages that mark their article."""
    stored_pages = table(spark, root, "pages")
    found = pages.extract_text(stored_pages, pages.fit(stored_pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
