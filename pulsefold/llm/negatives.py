"""Hard negatives: exact search of score windows in a multiway hyperplane tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsefold.llm.common import stored

#: Slack of the distance tests, relative to the squared lengths involved and far above rounding errors.
SLACK = 1e-9


@dataclass
class Node:
    """Split points and the subtree of the vectors that are nearest to each; a leaf has none."""

    leaf: int
    points: np.ndarray
    children: list[Node]


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all points."""
    squares = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * vectors @ points.T
    return np.maximum(squares, 0)


def spread_points(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different vectors, each the farthest from those chosen before it."""
    chosen = [vectors[0]]
    nearest = distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < count and nearest.max() > SLACK * (vectors**2).sum(axis=1).max():
        chosen.append(vectors[int(nearest.argmax())])
        nearest = np.minimum(nearest, distances(vectors, chosen[-1][None])[:, 0])
    return np.array(chosen)


def grow(sample: np.ndarray, arity: int, leaf_rows: int, leaves: list[Node]) -> Node:
    """A tree over a sample, split until a node has ``leaf_rows`` of it; appends its leaves to ``leaves``."""
    points = spread_points(sample, arity) if len(sample) > leaf_rows else sample[:0]
    node = Node(-1, points, [])
    if len(points) < 2:
        node.leaf, node.points = len(leaves), sample[:0]
        leaves.append(node)
        return node
    nearest = distances(sample, points).argmin(axis=1)
    node.children = [grow(sample[nearest == i], arity, leaf_rows, leaves) for i in range(len(points))]
    return node


def leaves_of(node: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector."""
    if not node.children:
        return np.full(len(vectors), node.leaf)
    found, nearest = np.empty(len(vectors), np.int64), distances(vectors, node.points).argmin(axis=1)
    for i, child in enumerate(node.children):
        if (own := nearest == i).any():
            found[own] = leaves_of(child, vectors[own])
    return found


def siblings(node: Node, leaf: int) -> np.ndarray | None:
    """All split points on the way to a leaf: those that its subtrees were told apart by."""
    if node.leaf == leaf:
        return node.points
    for child in node.children:
        if (rest := siblings(child, leaf)) is not None:
            return np.concatenate([node.points, rest]) if len(rest) else node.points
    return None


class Trees:
    """One tree per vector width.  Widths that the sample lacks have a tree of one leaf."""

    def __init__(self, sample: list[list[float]], arity: int, leaf_rows: int) -> None:
        self.roots = {}
        for width in sorted({len(v) for v in sample}):
            self.roots[width] = grow(np.array([v for v in sample if len(v) == width], float), arity, leaf_rows, [])

    def place(self, vectors: list[list[float]]) -> np.ndarray:
        widths = np.array([len(v) for v in vectors])
        found = np.zeros(len(vectors), np.int64)
        for width in set(widths.tolist()) & self.roots.keys():
            own = np.flatnonzero(widths == width)
            found[own] = leaves_of(self.roots[width], np.array([vectors[i] for i in own], float))
        return found

    def points(self, width: int, leaf: int) -> np.ndarray:
        return siblings(self.roots[width], leaf) if width in self.roots else np.zeros((0, width))


BLOCK = T.StructType([T.StructField("width", T.LongType()), T.StructField("leaf", T.LongType()), T.StructField("first", T.LongType()), *(T.StructField(c, T.BinaryType()) for c in ("ids", "labels", "vectors", "windows"))])


def blocks(rows: DataFrame, trees: Trees, block_rows: int, name: str) -> DataFrame:
    """The rows by leaf, in blocks of at most ``block_rows``; ``rows`` has id, label, vector and windows.

    Rows are dealt out by ranges of leaf and id, so a leaf with many rows is spread over tasks.
    """
    placed_schema = T.StructType([*rows.schema, T.StructField("leaf", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees.place(batch.column("vector").to_pylist()))], placed_schema.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, leaves = batch.column("vector").to_pylist(), batch.column("leaf").to_pylist()
            keys = [(len(v), leaf) for v, leaf in zip(vectors, leaves)]
            bounds = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            made = []
            for a, b in ((i, min(i + block_rows, end)) for start, end in zip(bounds, bounds[1:]) for i in range(start, end, block_rows)):
                ids, labels = (batch.column(c).slice(a, b - a).to_numpy() for c in ("id", "label"))
                windows = np.array(batch.column("windows").slice(a, b - a).to_pylist(), float)
                made.append((*keys[a], int(ids[0]), ids.tobytes(), labels.tobytes(), np.array(vectors[a:b], float).tobytes(), windows.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([m[i] for m in made], pa.int64() if i < 3 else pa.binary()) for i in range(len(BLOCK))], BLOCK.names)

    placed = stored(rows.mapInArrow(place, placed_schema), f"{name}-leaves").withColumn("width", F.size("vector"))
    parts = -(-placed.count() // block_rows) or 1
    dealt = placed.repartitionByRange(parts, "width", "leaf", "id").sortWithinPartitions("width", "leaf", "id").drop("width")
    return stored(dealt.mapInArrow(cut, BLOCK), f"{name}-blocks")


class Block:
    """A block of a leaf's vectors, with their ranges of length and of distance to the split points around it."""

    def __init__(self, row: dict, trees: Trees) -> None:
        self.ids, self.labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        self.vectors, self.points = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1), trees.points(row["width"], row["leaf"])
        self.squares = (self.vectors**2).sum(axis=1)
        away = np.sqrt(distances(self.vectors, self.points))
        self.near, self.far = away.min(axis=0), away.max(axis=0)

    def within(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which queries can have a score from ``low`` to ``high`` with some vector here.

        A score window is an annulus around the query, given the vectors' lengths.  By the
        triangle inequality, distances from the query lie between its distance to a split
        point less the farthest vector's (or the nearest vector's less it) and their sum.
        """
        squares = (queries**2).sum(axis=1)
        slack = SLACK * (squares + self.squares.max())
        inner, outer = squares + self.squares.min() - 2 * high - slack, squares + self.squares.max() - 2 * low + slack
        if not len(self.points):
            return outer >= 0
        away = np.sqrt(distances(queries, self.points))
        least = np.maximum(0, np.maximum(away - self.far, self.near - away)).max(axis=1)
        most = (away + self.far).min(axis=1)
        return (least**2 - slack <= outer) & (most**2 + slack >= inner)


class Best:
    """The best vectors found so far for every query and window: scores in descending order, smaller ids first."""

    def __init__(self, ids: np.ndarray, windows: np.ndarray, count: int) -> None:
        self.ids, self.windows = ids, windows
        self.scores = np.full((*windows.shape[:2], count), -np.inf)
        self.found = np.zeros(self.scores.shape, np.int64)

    def search(self, queries: np.ndarray, labels: np.ndarray, block: Block, same: bool) -> None:
        low, high = np.maximum(self.windows[:, :, 0], self.scores[:, :, -1]), self.windows[:, :, 1]
        hopeful = np.flatnonzero(block.within(queries, low.min(axis=1), high.max(axis=1)))
        if not len(hopeful):
            return
        scores = queries[hopeful] @ block.vectors.T
        scores[((labels[hopeful, None] == block.labels) != same) | (self.ids[hopeful, None] == block.ids)] = -np.inf
        rows, count = np.arange(len(hopeful)), self.scores.shape[2]
        for slot in range(self.windows.shape[1]):
            inside = np.where((scores >= low[hopeful, slot, None]) & (scores <= high[hopeful, slot, None]), scores, -np.inf)
            new_scores, new_ids = [self.scores[hopeful, slot]], [self.found[hopeful, slot]]
            for _ in range(min(count, len(block.ids))):
                best = inside.argmax(axis=1)
                new_scores.append(inside[rows, best][:, None])
                new_ids.append(block.ids[best][:, None])
                inside[rows, best] = -np.inf
            all_scores, all_ids = np.concatenate(new_scores, axis=1), np.concatenate(new_ids, axis=1)
            order = np.lexsort((all_ids, -all_scores))[:, :count]
            self.scores[hopeful, slot] = np.take_along_axis(all_scores, order, axis=1)
            self.found[hopeful, slot] = np.take_along_axis(all_ids, order, axis=1)


def search(queries: DataFrame, index: DataFrame, trees: Trees, same: bool, count: int, blocks_at_once: int) -> DataFrame:
    """The ``count`` best vectors (query, slot, rank, id, score) in each window of every query.

    Vectors have the query's label (``same``) or another one, and never its id.  Blocks
    of queries meet blocks of vectors; ``blocks_at_once`` query blocks, neighbours in the
    tree, are sent to all tasks at a time.  Tasks keep the best vectors of each query, so
    that a window gets narrower from block to block.
    """
    spark, schema = index.sparkSession, "query bigint, slot int, id bigint, score double"

    def scan_for(asked) -> callable:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kept: list[tuple[int, np.ndarray, np.ndarray, Best]] = []
            for row in asked.value:
                ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
                kept.append((row["width"], np.frombuffer(row["vectors"]).reshape(len(ids), -1), labels, Best(ids, np.frombuffer(row["windows"]).reshape(len(ids), -1, 2), count)))
            for batch in batches:
                for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                    own = Block(row, trees)
                    for width, vectors, labels, best in kept:
                        if width == row["width"]:
                            best.search(vectors, labels, own, same)
            for *_, best in kept:
                query, slot, rank = np.nonzero(best.scores > -np.inf)
                yield pa.RecordBatch.from_arrays([pa.array(best.ids[query]), pa.array(slot, pa.int32()), pa.array(best.found[query, slot, rank]), pa.array(best.scores[query, slot, rank])], ["query", "slot", "id", "score"])

        return scan

    every = spark.createDataFrame([], schema)
    firsts = [row["first"] for row in queries.select("width", "leaf", "first").sort("width", "leaf", "first").collect()]
    for start in range(0, len(firsts), blocks_at_once):
        asked = spark.sparkContext.broadcast([row.asDict() for row in queries.where(F.col("first").isin(firsts[start : start + blocks_at_once])).collect()])
        every = every.unionByName(stored(index.mapInArrow(scan_for(asked), schema), "window-matches"))
        asked.unpersist()
    rank = F.row_number().over(Window.partitionBy("query", "slot").orderBy(F.desc("score"), "id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", arity: int = 8, sample_rows: int = 4_096, block_rows: int = 2_048, query_rows: int = 1_024, blocks_at_once: int = 16) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the nearest ones of other labels that are clearly farther.

    A score is an inner product in double precision; equal scores rank by id.  An
    anchor's ``positives`` best vectors of its own label are its positives.  A negative
    of a positive scores from ``least`` to ``most`` per cent of the positive's score.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score, for the ``negatives`` best of each.

    ``anchors`` is a condition on the rows of ``vectors``.  Labels and ids are whole
    numbers.  Rows without an id, label or vector, or whose vector is empty or holds a
    null or a number that isn't finite, take no part; vectors of different widths don't
    meet.  Of rows that share an id, none is the other's positive or negative.

    The tree's split points come from ``sample_rows`` vectors; every vector is in a
    leaf, and every leaf that a window's annulus meets is searched in full, so results are exact.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & (F.size(vector_col) > 0)
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).where(whole)
    named = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")]
    rows = stored(usable.select(*named, F.coalesce(anchors, F.lit(False)).alias("anchor")), "labelled-vectors")
    sample = [row["vector"] for row in rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()]
    trees = Trees(sample, arity, max(1, block_rows * len(sample) // max(1, rows.count())))
    index = blocks(rows.select("id", "label", "vector", F.array().cast("array<double>").alias("windows")), trees, block_rows, "vector")

    asking = rows.where("anchor").select("id", "label", "vector")
    anywhere = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    near = stored(search(blocks(asking.withColumn("windows", anywhere), trees, query_rows, "anchor"), index, trees, True, positives, blocks_at_once), "positives")

    nothing = F.array(F.lit(float("inf")), F.lit(float("-inf")))
    scores = near.groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    window = lambda n: F.when(F.col("scores")[n].isNotNull(), F.array(least * F.col("scores")[n] / 100, most * F.col("scores")[n] / 100)).otherwise(nothing)
    windows = scores.select(F.col("query").alias("id"), F.concat(*(window(n + 1) for n in range(positives))).alias("windows"))
    far = search(blocks(asking.join(windows, "id"), trees, query_rows, "window"), index, trees, False, negatives, blocks_at_once)
    pairs = near.select("query", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(pairs, ["query", "slot"]).select(F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
