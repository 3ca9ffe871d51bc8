"""Near-duplicate embeddings: an epsilon grid order join over blocks of a sorted sequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsefold.llm.common import connected_components, stored

#: Vectors compared at once when intervals cannot be told apart as a whole.
LEAF = 256

#: Slack of the geometric tests, far above rounding errors; what lies within it is compared exactly.
SLACK = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """All principal axes of a sample of unit vectors as columns, the widest first."""
    _, axes = np.linalg.eigh(np.cov(sample.T).reshape(sample.shape[1], -1) if len(sample) > 1 else np.eye(sample.shape[1]))
    return axes[:, ::-1]


class Interval:
    """A run of the sorted sequence: unit vectors in double precision, with their places along the leading axes."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, places: np.ndarray) -> None:
        self.rows, self.vectors, self.places = rows, vectors, places
        self.low, self.high = places.min(axis=0), places.max(axis=0)
        self.centre = vectors.mean(axis=0)
        self.radius = float(np.sqrt(((vectors - self.centre) ** 2).sum(axis=1).max()))

    def halves(self) -> list[Interval]:
        half = len(self.rows) // 2
        return [Interval(self.rows[s], self.vectors[s], self.places[s]) for s in (slice(None, half), slice(half, None))]


class Join:
    """Links within and between two blocks: how many each vector has, and which vectors they join."""

    def __init__(self, copies: np.ndarray, threshold: float) -> None:
        size, self.copies = len(copies), copies
        self.threshold, self.reach = threshold, float(np.sqrt(max(0.0, 2 - 2 * threshold)))
        self.links, self.parent = np.zeros(size, np.int64), np.arange(size)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def unite(self, first: int, others: np.ndarray) -> None:
        for other in others:
            a, b = self.root(first), self.root(other)
            self.parent[max(a, b)] = min(a, b)

    def between(self, a: Interval, b: Interval) -> None:
        """Join two intervals that share no vector, or one with itself."""
        same = a is b
        gap = np.maximum(0, np.maximum(a.low - b.high, b.low - a.high))
        if not same and gap @ gap > self.reach**2 + SLACK:
            return
        if np.linalg.norm(a.centre - b.centre) + a.radius + b.radius < self.reach - SLACK:
            self.links[a.rows] += self.copies[b.rows].sum() - same * self.copies[a.rows]
            if not same:
                self.links[b.rows] += self.copies[a.rows].sum()
            self.unite(a.rows[0], a.rows[1:])
            self.unite(a.rows[0], b.rows)
        elif max(len(a.rows), len(b.rows)) <= LEAF:
            near = a.vectors @ b.vectors.T >= self.threshold
            if same:
                np.fill_diagonal(near, False)
            else:
                self.links[b.rows] += self.copies[a.rows] @ near
            self.links[a.rows] += near @ self.copies[b.rows]
            for i in np.flatnonzero(near.any(axis=1)):
                self.unite(a.rows[i], b.rows[near[i]])
        elif same:
            left, right = a.halves()
            self.between(left, left)
            self.between(left, right)
            self.between(right, right)
        else:
            for x in a.halves() if len(a.rows) >= len(b.rows) else [a]:
                for y in b.halves() if len(b.rows) >= len(a.rows) else [b]:
                    self.between(x, y)


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Rows that can link: a label and a vector of finite numbers that are not all zero."""
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    return vectors.where(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).where(whole).select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).alias("label"), F.size(vector_col).alias("width")).alias("kind"), F.col(vector_col).cast("array<double>").alias("vector"))


def same_vector() -> Column:
    """A digest that rows share if they have the same label and the same vector."""
    return F.sha2(F.to_json(F.struct("kind", "vector")), 256)


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """One row for each different vector of a label: its smallest id, and how many copies there are."""
    return rows.groupBy(same_vector().alias("same")).agg(F.min("id").alias("id"), F.first("kind").alias("kind"), F.first("vector").alias("vector"), F.count("*").alias("copies")).drop("same")


def blocks(rows: DataFrame, threshold: float, leading: int, sample_rows: int, block_rows: int) -> DataFrame:
    """The rows in epsilon grid order, cut into blocks of one kind and at most ``block_rows`` vectors.

    Vectors are turned onto the principal axes of a sample (which changes no
    distance), so that the grid's first dimensions are those that tell most apart.
    """
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toPandas()["vector"]
    by_width = {}
    for width in {len(v) for v in chosen}:
        by_width[width] = principal_axes(unit(np.array([v for v in chosen if len(v) == width])))[:, :leading]
    cell = max(float(np.sqrt(2 - 2 * threshold)), 1e-6)
    placed_schema = T.StructType([*rows.schema, T.StructField("place", T.ArrayType(T.DoubleType())), T.StructField("cell", T.ArrayType(T.IntegerType()))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for v in batch.column(2).to_pylist():
                v = np.array(v)
                v = v / np.abs(v).max()
                places.append(v / np.linalg.norm(v) @ by_width[len(v)] if len(v) in by_width else v[:0])
            cells = [np.floor(p / cell).astype(np.int32) for p in places]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.list_(pa.float64())), pa.array(cells, pa.list_(pa.int32()))], placed_schema.names)

    placed = stored(rows.mapInArrow(place, placed_schema), "placed-vectors")
    parts = -(-placed.count() // block_rows) or 1
    block_schema = T.StructType([T.StructField("block", T.LongType()), rows.schema["kind"], T.StructField("low", T.ArrayType(T.DoubleType())), T.StructField("high", T.ArrayType(T.DoubleType())), T.StructField("ids", T.BinaryType()), T.StructField("copies", T.BinaryType()), T.StructField("vectors", T.BinaryType()), T.StructField("places", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, ids, copies = batch.column(1).to_pylist(), batch.column(0).to_numpy(), batch.column(3).to_numpy()
            ends = [i for i in range(1, len(kinds)) if kinds[i] != kinds[i - 1]]
            bounds = [0, *ends, len(kinds)]
            made = []
            for a, b in ((i, min(i + block_rows, end)) for start, end in zip(bounds, bounds[1:]) for i in range(start, end, block_rows)):
                vectors = np.array(batch.column(2).slice(a, b - a).to_pylist())
                vectors = unit(vectors / np.abs(vectors).max(axis=1, keepdims=True))
                places = np.array(batch.column(4).slice(a, b - a).to_pylist())
                made.append((int(ids[a]), kinds[a], places.min(axis=0), places.max(axis=0), ids[a:b].tobytes(), copies[a:b].tobytes(), vectors.tobytes(), places.tobytes()))
            kinds_of = [pa.int64(), batch.schema.field(1).type, pa.list_(pa.float64()), pa.list_(pa.float64()), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([m[i] for m in made], kind) for i, kind in enumerate(kinds_of)], block_schema.names)

    ordered = placed.repartitionByRange(parts, "kind", "cell", "place", "id").sortWithinPartitions("kind", "cell", "place", "id")
    return stored(ordered.mapInArrow(cut, block_schema), "vector-blocks")


def near_blocks(made: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks (a <= b) of one kind whose boxes are within reach; they meet by grid cell along the first axis."""
    cell = lambda corner: F.coalesce(F.floor(F.try_element_at(corner, F.lit(1)) / reach), F.lit(0).cast("long"))
    cells = made.select("block", "kind", "low", "high", cell("low").alias("from"), cell("high").alias("to"))
    a = cells.select(F.col("block").alias("a"), "kind", F.col("low").alias("low_a"), F.col("high").alias("high_a"), F.explode(F.sequence("from", "to")).alias("cell"))
    b = cells.select(F.col("block").alias("b"), "kind", "low", "high", F.explode(F.sequence(F.col("from") - 1, F.col("to") + 1)).alias("cell"))
    gap = lambda low, high: F.zip_with(low, high, lambda x, y: F.greatest(x - y, F.lit(0.0)))
    gaps = F.zip_with(gap("low", "high_a"), gap("low_a", "high"), lambda x, y: F.greatest(x, y))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g)
    return a.join(b, ["kind", "cell"]).where("a <= b").where(apart <= reach**2 + SLACK).select("a", "b").distinct()


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", leading: int = 8, sample_rows: int = 4_000, block_rows: int = 2_048) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``threshold``.

    Returns one row per vector: id, n_links (other vectors linked directly),
    component_id (smallest id reachable by links, itself included), kept (it is its
    component's first).  Vectors that are null, zero or hold null or non-finite
    numbers, and those without a label, link with nothing; vectors of different
    widths never link.  Ids are unique integers.

    Copies of a vector take part once, with their number, so that a vector that
    many rows share costs no more than another.

    Blocks of the sorted sequence are compared only where their boxes lie within
    reach.  Inside a pair of blocks, intervals are halved until they are provably
    distant (skipped), provably near (counted as a whole) or small (compared).  A
    pair of blocks sends on a count and one link per vector, not its pairs.
    """
    reach = max(float(np.sqrt(2 - 2 * threshold)), 1e-6)
    rows = usable(vectors, id_col, vector_col, label_col)
    made = blocks(distinct_vectors(rows), threshold, leading, sample_rows, block_rows)
    half = lambda side: made.select(F.col("block").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("ids", "copies", "vectors", "places")))
    pairs = near_blocks(made, reach).join(half("a"), "a").join(half("b"), "b").select("a", "b", *(f"{c}_{s}" for s in "ab" for c in ("ids", "copies", "vectors", "places")))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("links", T.LongType()), T.StructField("first", T.LongType())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                sides, ids, copies = [], [], []
                for s in "ab" if row["a"] != row["b"] else "a":
                    own = np.frombuffer(row[f"ids_{s}"], np.int64)
                    start = sum(map(len, ids))
                    ids.append(own)
                    copies.append(np.frombuffer(row[f"copies_{s}"], np.int64))
                    sides.append(Interval(np.arange(start, start + len(own)), *(np.frombuffer(row[f"{c}_{s}"]).reshape(len(own), len(row[f"{c}_{s}"]) // 8 // len(own)) for c in ("vectors", "places"))))
                join, own = Join(np.concatenate(copies), threshold), np.concatenate(ids)
                join.between(sides[0], sides[-1])
                linked = np.flatnonzero(join.links)
                first = own[[join.root(i) for i in linked]] if len(linked) else own[:0]
                yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(join.links[linked]), pa.array(first)], schema.names)

    found = stored(pairs.mapInArrow(compare, schema), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    same = rows.select("id", same_vector().alias("same"))
    firsts = same.groupBy("same").agg(F.min("id").alias("first"), (F.count("*") - 1).alias("others"))
    firsts = firsts.join(counts, F.col("first") == counts["id"], "left").join(roots, F.col("first") == F.col("node"), "left")
    firsts = firsts.select("same", (F.coalesce("links", F.lit(0)) + F.col("others")).alias("n_links"), F.coalesce("root", "first").alias("component"))
    linked = same.join(firsts, "same").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    own = vectors.select(F.col(id_col).alias("own_id"), F.col(id_col).cast("long").alias("id"))
    component = F.coalesce("component", "id")
    return own.join(linked, "id", "left").select(F.col("own_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
