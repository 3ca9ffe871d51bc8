"""Removal of repeated passages: documents are parsed into factors that an earlier text already holds."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsefold.llm.common import slices, stored, utf8
from pulsefold.llm.hashing import Sequences, mixed

#: Words of the sequences that tie phrases of different texts together.
ANCHOR = 6

#: Text hashed at once.
BLOCK_BYTES = 1 << 20

_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of a text, read in blocks that end between words."""
    hashes, starts, at = [], [], 0
    while at < len(text):
        cut = _SPACE.search(text, at + BLOCK_BYTES)
        stop = cut.start() if cut else len(text)
        data = np.frombuffer(text, np.uint8, stop - at, at)
        inside = np.concatenate([[False], ~_SPACES[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        hashes.append(Sequences(data.astype(np.uint64) + np.uint64(1), _BYTE_BASE).of(first, last))
        starts.append(first + at)
        at = stop
    return (np.concatenate(hashes), np.concatenate(starts)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def phrases(words: np.ndarray, document: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut documents into phrases: runs of windows whose smallest anchor is the same one.

    The anchor of a window depends on its words alone.  Equal windows of different
    texts therefore have equal anchors, and equal passages have equal phrases but at
    their ends.  Returns first word, number of windows, anchor hash and phrase hash.
    """
    anchor = min(ANCHOR, window)
    n = len(words) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    runs, places = Sequences(words, _WORD_BASE), np.arange(len(words) - anchor + 1)
    anchors = runs.of(places, places + anchor)
    chosen = np.lib.stride_tricks.sliding_window_view(anchors, window - anchor + 1).argmin(axis=1) + np.arange(n)
    whole = document[:n] == document[window - 1 :]
    new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (whole[1:] != whole[:-1]) | (document[1:n] != document[: n - 1])])
    first = np.flatnonzero(new)
    count = np.diff(np.concatenate([first, [n]]))
    first, count = first[whole[first]], count[whole[first]]
    text = runs.of(first, first + count + window - 1)
    return first, count, anchors[chosen[first]], mixed(text + count.astype(np.uint64))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _phrase_rows(docs: DataFrame, window: int) -> DataFrame:
    schema = T.StructType([docs.schema["id"], *(T.StructField(c, T.IntegerType()) for c in ("start", "windows")), *(T.StructField(c, T.LongType()) for c in ("anchor", "phrase"))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", BLOCK_BYTES)):
            texts = [t or b"" for t in utf8(batch.column(1))]
            words, at = word_hashes(b"\n".join(texts))
            begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
            document = np.searchsorted(begins, at, "right") - 1
            first, count, anchor, phrase = phrases(words, document, window)
            start = first - np.searchsorted(document, document[first])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(document[first])), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), _signed(anchor), _signed(phrase)], schema.names)

    return docs.select("id", "text").mapInArrow(parse, schema)


def _window_rows(docs: DataFrame, window: int) -> DataFrame:
    """Hash and place of every single window in the given runs (``runs``) of each document."""
    schema = T.StructType([docs.schema["id"], T.StructField("start", T.IntegerType()), T.StructField("window", T.LongType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", BLOCK_BYTES)):
            rows, starts, hashes = [], [], []
            for row, (text, runs) in enumerate(zip(utf8(batch.column("text")), batch.column("runs").to_pylist())):
                at = np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in runs])
                hashes.append(Sequences(word_hashes(text)[0], _WORD_BASE).of(at, at + window))
                starts.append(at)
                rows.append(np.full(len(at), row))
            rows, starts, hashes = map(np.concatenate, (rows, starts, hashes)) if rows else (np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(starts.astype(np.int32)), _signed(hashes)], schema.names)

    return docs.select("id", "text", "runs").mapInArrow(read, schema)


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows (id, start, windows) that also start earlier, for documents with ``id`` and ``text``.

    Phrases are the index over the whole collection.  One that is known from an
    earlier place is a factor as a whole.  Where phrases share an anchor and yet
    differ, a factor ends inside them, and there each window is looked up itself.
    """
    place = lambda: F.struct("id", "start")
    parsed = _phrase_rows(docs, window)
    again = stored(parsed.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    known = stored(parsed.join(again, "anchor", "left_semi"), "phrases")
    first = stored(known.groupBy("anchor", "phrase").agg(F.min(place()).alias("first"), F.max("windows").alias("windows")), "first-phrases")
    factors = known.join(first.select("anchor", "phrase", "first"), ["anchor", "phrase"]).where(~place().eqNullSafe(F.col("first"))).select("id", "start", "windows")
    varied = first.groupBy("anchor").count().where("count > 1").select("anchor")
    ends = first.join(varied, "anchor", "left_semi").groupBy(F.col("first.id").alias("id")).agg(F.collect_list(F.struct(F.col("first.start").alias("start"), "windows")).alias("runs"))
    single = stored(_window_rows(docs.withColumnRenamed("id", "doc").join(ends.hint("shuffle_hash"), F.col("doc").eqNullSafe(F.col("id"))), window), "boundary-windows")
    earliest = single.groupBy("window").agg(F.min(place()).alias("first"), F.count("*").alias("n")).where("n > 1")
    late = single.join(earliest, "window").where(~place().eqNullSafe(F.col("first"))).select("id", "start", F.lit(1).alias("windows"))
    return factors.union(late)


def drop_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier.

    Earlier means a smaller id, or the same document before this place.  Words are
    runs of anything but ASCII white space.  Returns one row per document: id,
    n_words, n_removed, kept_text (the words left, joined by one space),
    kept_sha256.  A null text has no words.  Rows that share an id are one document:
    what is found in one holds for all; a null id comes before all others.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = repeated_runs(own, window).groupBy("id").agg(F.collect_set(F.struct("start", "windows")).alias("runs")).withColumnRenamed("id", "doc")
    schema = T.StructType([T.StructField(id_col, own.schema["id"].dataType), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType()), T.StructField("kept_sha256", T.StringType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 8 * BLOCK_BYTES)):
            rows = []
            for text, found in zip(utf8(batch.column("text")), batch.column("runs").to_pylist()):
                words = (text or b"").split()
                total = len(words)
                change = np.zeros(total + 1, np.int64)
                for run in found or ():
                    change[min(run["start"], total)] += 1
                    change[min(run["start"] + run["windows"] + window - 1, total)] -= 1
                if found:
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                kept = b" ".join(words)
                rows.append((total, total - len(words), kept.decode(), hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))], schema.names)

    joined = own.join(runs.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("doc")), "left").select("id", "text", "runs")
    return joined.mapInArrow(remove, schema)
