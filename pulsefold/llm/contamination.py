"""Benchmark decontamination: Wu-Manber search for word windows of test items in documents."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from pulsefold.llm.common import checkpointed, utf8

#: ASCII letters in lower case and digits stay, other ASCII characters part words; all else belongs to words.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_TO_WORDS).split()


class WindowSearch:
    """Wu-Manber search for many windows of one length over a document's words.

    The search looks at the last two words under the window.  A pair that no
    pattern holds lets it skip almost a whole window; a pair that patterns hold
    lets it skip to where the nearest of them could end.  Where a pattern could
    end here, those in the pair's bucket are compared word by word.
    """

    def __init__(self, length: int) -> None:
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = defaultdict(dict)

    def add(self, window: tuple[bytes, ...], item: object) -> None:
        n, b = self.length, self.block
        for end in range(b, n + 1):
            pair = window[end - b : end]
            self.shift[pair] = min(self.shift.get(pair, n), n - end)
        owners = self.ending[window[n - b :]].setdefault(window, [])
        if not owners or owners[-1] != item:
            owners.append(item)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, list]]:
        """Start of every occurrence, with the items that hold the window."""
        n, b, shift, total = self.length, self.block, self.shift, len(text)
        skip, end = n - b + 1, n
        while end <= total:
            pair = tuple(text[end - b : end])
            step = shift.get(pair, skip)
            if not step:
                owners = self.ending[pair].get(tuple(text[end - n : end]))
                if owners:
                    yield end - n, owners
                step = 1
            end += step


class ItemSearch:
    """Searches for the windows of a set of test items, one table per window length."""

    def __init__(self, items: Iterable[tuple[object, bytes | None]], length: int) -> None:
        self.tables: dict[int, WindowSearch] = {}
        for item, text in items:
            own = words(text)
            n = min(length, len(own))
            for i in range(len(own) - n + 1 if n else 0):
                self.tables.setdefault(n, WindowSearch(n)).add(tuple(own[i : i + n]), item)

    def scan(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges covered by occurrences, and the items found."""
        ranges, found = [], set()
        for n, table in self.tables.items():
            for start, owners in table.find(text):
                ranges.append((start, start + n))
                found.update(owners)
        return ranges, found


def covered(ranges: Iterable[tuple[int, int]]) -> int:
    """Words covered by at least one of the ranges."""
    total, last = 0, 0
    for start, end in sorted(ranges):
        total += max(0, end - max(start, last))
        last = max(last, end)
    return total


def item_blocks(items: DataFrame, id_col: str, text_col: str, most_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The test items in blocks of about ``most_bytes`` of text, one block at a time on the driver."""
    block, size = [], 0
    for row in items.select(F.col(id_col).cast("string"), F.encode(text_col, "UTF-8")).where(F.length(text_col) > 0).toLocalIterator():
        if block and size + len(row[1]) > most_bytes:
            yield block
            block, size = [], 0
        block.append((row[0], bytes(row[1])))
        size += len(row[1])
    yield block


#: What is known of a document: counts, found items and the verdict; between blocks of items, what they found so far.
VERDICT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("n_items", T.LongType()), T.StructField("items_sha256", T.StringType()), T.StructField("contaminated", T.BooleanType())])
SO_FAR = T.StructType([*(T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("starts", "ends")), T.StructField("found", T.ArrayType(T.StringType()))])


def judged(docs: DataFrame, items: DataFrame, keep: list[str], length: int, one_in: int, text_col: str, item_id_col: str, item_text_col: str, block_bytes: int) -> DataFrame:
    """The columns ``keep`` of every document and its verdict as a last column ``__verdict``.

    Items go to the executors in blocks of bounded size.  Every block is searched
    for in every document, and what a block finds is carried to the next one.
    """
    context, names = docs.sparkSession.sparkContext, docs.columns

    def search(frame: DataFrame, block: list[tuple[str, bytes]], last: bool) -> DataFrame:
        shared = context.broadcast(block)
        columns, kind, name = (keep, VERDICT, "__verdict") if last else (names, SO_FAR, "__so_far")
        schema = T.StructType([*(docs.schema[c] for c in columns), T.StructField(name, kind)])

        def verdict(count: int, ranges: list[tuple[int, int]], found: set) -> dict:
            hit, digest = covered(ranges), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
            return {"n_words": count, "n_hit": hit, "n_items": len(found), "items_sha256": digest, "contaminated": hit > 0 and hit * one_in >= count}

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table, arrow = ItemSearch(shared.value, length), to_arrow_type(kind)
            for batch in batches:
                earlier = batch.column(len(names)).to_pylist() if batch.num_columns > len(names) else [None] * batch.num_rows
                rows = []
                for text, before in zip(utf8(batch.column(names.index(text_col))), earlier):
                    own = words(text)
                    ranges, found = table.scan(own)
                    if before:
                        ranges += zip(before["starts"], before["ends"])
                        found.update(before["found"])
                    rows.append(verdict(len(own), ranges, found) if last else {"starts": [r[0] for r in ranges], "ends": [r[1] for r in ranges], "found": sorted(found)})
                yield pa.RecordBatch.from_arrays([*(batch.column(names.index(c)) for c in columns), pa.array(rows, arrow)], schema.names)

        return frame.mapInArrow(scan, schema)

    blocks = item_blocks(items, item_id_col, item_text_col, block_bytes)
    frame, block = docs, next(blocks)
    for following in blocks:
        frame, block = checkpointed(search(frame, block, last=False)), following
    return search(frame, block, last=True)


def contamination(docs: DataFrame, items: DataFrame, length: int = 13, one_in: int = 20, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = 4_000_000) -> DataFrame:
    """How much of each document occurs in test items, as windows of ``length`` consecutive words.

    An item of fewer words is one window; empty and null items match nothing.
    Returns one row per document: id, n_words, n_hit (words inside any occurrence),
    n_items, items_sha256 (of the found item ids, sorted as strings and joined by
    commas), contaminated (at least every ``one_in``-th word is hit).  A null text
    has no words.
    """
    found = judged(docs.select(id_col, text_col), items, [id_col], length, one_in, text_col, item_id_col, item_text_col, block_bytes)
    return found.select(id_col, "__verdict.*")


def keep_uncontaminated(docs: DataFrame, items: DataFrame, length: int = 13, one_in: int = 20, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = 4_000_000) -> DataFrame:
    """The documents of which less than every ``one_in``-th word occurs in test items, with all their columns."""
    found = judged(docs, items, docs.columns, length, one_in, text_col, item_id_col, item_text_col, block_bytes)
    return found.where(~F.col("__verdict.contaminated")).select(*docs.columns)
