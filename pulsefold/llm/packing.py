"""Packing of tokenized documents into fixed-length training sequences by bounded-space best fit."""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pulsefold.llm.common import slices, stored

#: How the vocabulary's byte-level model splits a text into pieces before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a text that are tokenized at once, which bounds the memory that a long text takes.
STRETCH = 1 << 16

_SLICE_BYTES = 1 << 20
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def _printable_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 characters
    stand for themselves, and the other bytes follow in order from code point 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds:
    """Token ids (little-endian 32-bit) of texts.

    The model never merges across a single space between two visible characters,
    so a long text's ids are those of its stretches between such spaces, one after the other.
    """

    def __init__(self, path: str) -> None:
        self.reference = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.special = [t.content for t in self.reference.get_added_tokens_decoder().values()]
        letters = _printable_bytes()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def of(self, text: str) -> bytes:
        """The ids of a whole text, without added special tokens."""
        if any(t in text for t in self.special):
            return array("I", self.reference.encode(text, add_special_tokens=False).ids).tobytes()
        ids, start = array("I"), 0
        while start + STRETCH < len(text) and (space := _BETWEEN_WORDS.search(text, start + STRETCH)):
            ids.extend(self.encoding.encode_ordinary(text[start : space.start()]))
            start = space.start()
        ids.extend(self.encoding.encode_ordinary(text[start:]))
        return ids.tobytes()


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The tokenizer of a vocabulary file, loaded once in each Python worker."""
    return WordIds(path)


class OpenSequences:
    """A fixed number of open sequences, found through a bitset keyed by free space.

    A piece goes where it leaves least room.  When it fits nowhere and all places
    are taken, the fullest sequence closes and a new one opens.
    """

    def __init__(self, capacity: int, most_open: int, first_id: int = 0) -> None:
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.bits, self.open = 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of 1 to ``capacity`` tokens."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := free - length:
            if self.open >= self.most_open:
                self._take((self.bits & -self.bits).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole documents and cut those longer than ``capacity``.

    Returns id, piece (from 0), start (ids before it), length, ids_crc32 (of the
    little-endian 32-bit ids).  Each document ends with ``end_id``; a null text is
    empty.  The first piece of a cut document takes the remainder, the others are full.
    """
    fields = [T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))]
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer).of
        for batch in (part for whole in batches for part in slices(whole, text_col, _SLICE_BYTES)):
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = ids_of(text or "") + end
                total = len(ids) // 4
                bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(row, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            at, piece, start, length, crc = zip(*rows) if rows else ([],) * 5
            columns = [batch.column(0).take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(id_col, text_col).mapInArrow(cut, T.StructType(fields))


def pack(cut: DataFrame, capacity: int = 1024, most_open: int = 512, pieces_per_task: int = 50_000) -> DataFrame:
    """Place pieces (with a ``length`` of at most ``capacity``) in sequences; adds sequence_id and offset.

    Tasks pack about ``pieces_per_task`` narrow rows each, so that only the last
    few open sequences of a task stay partly empty.  Columns named sequence_id or
    offset are replaced.
    """
    cut = stored(cut.drop("sequence_id", "offset"), "pieces")
    tasks = -(-cut.count() // pieces_per_task) or 1
    schema = T.StructType([*cut.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            columns = [pa.array([p[i] for p in placed], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return cut.repartition(tasks).mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize, cut and pack whole documents: one row per piece with its place in a sequence."""
    return pack(pieces(docs, tokenizer, capacity, end_id, id_col, text_col), capacity)


def summary(packed: DataFrame, capacity: int = 1024) -> DataFrame:
    """Sequences used, tokens in them and the share of their room that is filled."""
    used = packed.agg(F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens"))
    return used.withColumn("filled", F.col("tokens") / (F.col("sequences") * capacity))
