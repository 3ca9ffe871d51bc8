"""Periodic runs of words: documents are cut into overlapping tiles for each octave of periods."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsefold.llm.common import slices, stored, utf8
from pulsefold.llm.hashing import Sequences, mixed

#: Base of the block digests, any odd number.
BASE = 0x9E3779B97F4A7C15

#: Boundaries whose fragments are joined before they are sent on.
STRIP = 256

#: Bytes of text that a task holds as words at once.
PART_BYTES = 4_000_000


def numbered(words: list[bytes]) -> np.ndarray:
    """Words as numbers, equal for equal words."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def match(words: np.ndarray, at: int, shift: int, most: int) -> int:
    """Value of the Z-function of the tile that starts at ``at``: how far it repeats itself ``shift`` words on."""
    reach = min(most, len(words) - at - shift)
    done, step = 0, 64
    while done < reach:
        size = min(step, reach - done)
        differ = words[at + done : at + done + size] != words[at + done + shift : at + done + shift + size]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + size, 4 * step
    return reach


def is_repetition(words: np.ndarray, at: int, size: int) -> bool:
    """Whether ``size`` words are a shorter sequence several times over."""
    rest, factor = size, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            if match(words, at, size // factor, size - size // factor) == size - size // factor:
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def fragments(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Stretches (period, start, end) whose words recur one period later, as seen from tile boundaries.

    An octave holds the periods from ``low`` to ``2 * low - 1``, and its tiles start
    every ``low`` words.  Of a run of at least four periods, some tile's first
    ``2 * low`` words recur one period later.  Digests of such blocks tell where;
    there the match is followed from the boundary, forwards over the tile and
    backwards to the boundary before.  Each tile sees only its own part of a long run.
    """
    size, low = len(words), 1
    hashes = Sequences(mixed(words.astype(np.uint64) + np.uint64(1)), BASE)
    backwards = words[::-1]
    while 4 * low <= size:
        starts = np.arange(size - 2 * low + 1)
        blocks = hashes.of(starts, starts + 2 * low)
        tiles = (len(blocks) - low) // low  # tiles whose whole octave of shifts lies in the text
        after = blocks[low : low + tiles * low].reshape(tiles, low)
        same = after == blocks[: tiles * low : low, None]
        found = [(int(i) * low, low + int(same[i].argmax())) for i in np.flatnonzero(same.any(axis=1))]
        rest = blocks[(tiles + 1) * low :]
        if len(rest) and (last := rest == blocks[tiles * low]).any():
            found.append((tiles * low, low + int(last.argmax())))
        first = 0
        while first < len(found):
            start, period = found[first]
            last = first
            while last + 1 < len(found) and found[last + 1] == (found[last][0] + low, period) and last - first < STRIP:
                last += 1
            if not is_repetition(words, start, period):
                end = start + match(words, start, period, found[last][0] - start + 3 * low)
                back = match(backwards, size - start - period, period, low)
                yield period, start - back, end
            first = last + 1
        low *= 2


def solved(docs: DataFrame) -> DataFrame:
    """Each text's words, joined by one space, with the fragments that its tiles see; ``docs`` has id and text."""
    fragment = T.StructType([T.StructField(c, T.LongType()) for c in ("period", "start", "end")])
    schema = T.StructType([docs.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("text", T.StringType()), T.StructField("found", T.ArrayType(fragment))])
    found_type = pa.list_(pa.struct([(c, pa.int64()) for c in fragment.names]))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text", PART_BYTES)):
            texts = [(text or b"").split() for text in utf8(part.column("text"))]
            found = [[dict(zip(fragment.names, map(int, f))) for f in fragments(numbered(words))] for words in texts]
            joined = pa.array([b" ".join(words) for words in texts], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(map(len, texts), pa.int64()), joined, pa.array(found, found_type)], schema.names)

    return docs.select("id", "text").mapInArrow(solve, schema)


def stitched(found: DataFrame, least_words: int, least_periods: int) -> DataFrame:
    """Runs (row, start, length, period): touching fragments of one document and period are one stretch."""
    before = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opened = found.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
    joined = opened.withColumn("run", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    runs = joined.groupBy("row", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    return runs.where(F.col("length") >= F.greatest(F.lit(least_words), least_periods * F.col("period"))).select("row", "start", "length", "period")


def collapse_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find stretches of repeating words in every text, and keep each stretch's first period only.

    A run is a longest stretch of words in which words one period apart are equal;
    its period is the smallest such distance.  It has ``least_words`` words and
    ``least_periods`` periods or more (four at least).  Words are what ASCII white
    space separates.  Returns one row per row: the id, ``n_words``, ``runs`` (start,
    length and period, by start, then period) and ``text``, the words left, joined by
    one space.  Runs can overlap; a word stays unless it lies after the first period of one.

    Null and empty texts have no words and an empty text.  Rows with a null id and
    rows that share an id are judged by their own text.  Other columns are not read.

    The tiles of a document are solved where it is read; fragments of runs are shuffled
    by document and period.  Only texts with such fragments are read again and joined.
    """
    if least_periods < 4 or least_words < 6:
        raise ValueError("runs are found from four periods and six words on")
    own = solved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    own = stored(own.withColumn("row", F.monotonically_increasing_id()), "solved-tiles")
    repeating = own.where(F.size("found") > 0)
    runs = stitched(repeating.select("row", F.inline("found")), least_words, least_periods)
    per_text = runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    joined = repeating.select("id", "n_words", "text", "row").join(per_text, "row", "left").select("id", "n_words", "runs", "text")
    schema = T.StructType([joined.schema["id"], joined.schema["n_words"], T.StructField("runs", joined.schema["runs"].dataType), T.StructField("text", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text", PART_BYTES)):
            texts, lists = [], [own_runs or [] for own_runs in part.column("runs").to_pylist()]
            for text, own_runs in zip(utf8(part.column("text")), lists):
                words = text.split()
                depth = np.zeros(len(words) + 1, np.int64)
                for run in own_runs:
                    depth[run["start"] + run["period"]] += 1
                    depth[run["start"] + run["length"]] -= 1
                texts.append(b" ".join(words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("n_words"), pa.array(lists, part.column("runs").type), pa.array(texts, pa.binary()).cast(pa.string())], schema.names)

    without = own.where(F.size("found") == 0).select("id", "n_words", F.array().cast(schema["runs"].dataType).alias("runs"), "text")
    return without.unionByName(joined.mapInArrow(collapse, schema)).withColumnRenamed("id", id_col)
