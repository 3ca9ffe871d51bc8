"""Toxic spans and document scores from a linear-chain conditional random field over words."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsefold.llm.common import slices, utf8
from pulsefold.llm.hashing import Sequences, mixed

#: Long texts are tagged in chains of so many words, which bounds the work per step.  Each
#: chain is read with the words around it, so that no tag depends on where a chain is cut.
CHAIN, AROUND = 256, 32

#: Word features are weighed by hash bucket; the first bucket stands for a feature that a word lacks.
BUCKET_BITS = 20

#: What the field sees of a word besides the word itself: its beginnings and its end, by number of bytes.
BEGINNINGS, ENDING = (3, 4, 5, 6), 3

#: Weight of a feature before training, and of one that training never met.
UNSEEN = -1.0

_SLICE_BYTES = 1 << 18
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15


class Words:
    """The words of some UTF-8 texts (letters, digits and non-ASCII characters) with their features.

    ``start`` and ``end`` are byte offsets in the word's own text; ``bounds`` has the
    number of words before each text, and at last of all.  A feature is its bytes in
    lower case with a tag for its kind; 0 stands for none.
    """

    def __init__(self, texts: list[bytes]) -> None:
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        data = np.frombuffer(b"\n".join(texts).translate(_LOWER) + b"\n" * 8, np.uint8)
        inside = np.concatenate([[False], _IN_WORD[data]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(start, begins)
        offset = np.repeat(begins[:-1], np.diff(self.bounds))
        self.start, self.end = start - offset, end - offset
        size, wide = end - start, data.astype(np.uint64)
        columns, packed = [Sequences(wide, _BASE).of(start, end) | np.uint64(1 << 63)], np.zeros(len(start), np.uint64)
        for n in range(1, max(BEGINNINGS) + 1):
            packed = packed << np.uint64(8) | wide[start + n - 1]
            if n in BEGINNINGS:
                columns.append(np.where(size >= n, packed | np.uint64(n << 48), np.uint64(0)))
        last = sum(wide[np.maximum(end - 1 - i, 0)] << np.uint64(8 * i) for i in range(ENDING))
        columns.append(np.where(size >= ENDING, last | np.uint64(99 << 48), np.uint64(0)))
        self.features = np.stack(columns, axis=1) if len(start) else np.zeros((0, len(BEGINNINGS) + 2), np.uint64)

    def buckets(self) -> np.ndarray:
        return np.where(self.features == 0, 0, mixed(self.features) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def chain_odds(scores: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over rows of word scores with two tags, as odds of tag 1 against tag 0.

    ``change[i, j]`` is the weight of tag j after tag i.  Returns the odds of each
    word's tag given the row, and the forward and backward odds.
    """
    weight = np.exp(scores)
    before, after = np.empty_like(weight), np.ones_like(weight)
    before[:, 0] = weight[:, 0]
    for t in range(1, scores.shape[1]):
        last = before[:, t - 1]
        before[:, t] = weight[:, t] * (change[0, 1] + last * change[1, 1]) / (change[0, 0] + last * change[1, 0])
    for t in range(scores.shape[1] - 2, -1, -1):
        following = weight[:, t + 1] * after[:, t + 1]
        after[:, t] = (change[1, 0] + following * change[1, 1]) / (change[0, 0] + following * change[0, 1])
    return before * after, before, after


@dataclass
class ToxicityModel:
    """Weights of hashed word features, tag changes, and the document score's coefficients."""

    weights: np.ndarray
    change: np.ndarray
    document: np.ndarray = field(default_factory=lambda: np.array([-1.0, 1.0, 0.0]))

    def marginals(self, words: Words) -> np.ndarray:
        """Probability of the toxic tag for every word."""
        scores = np.clip(self.weights[words.buckets()].sum(axis=1), -30, 30)
        if not len(scores):
            return scores
        chains = [np.arange(a, b, CHAIN) for a, b in zip(words.bounds, words.bounds[1:])]
        first = np.concatenate(chains)
        begin, end = (np.repeat(b, [len(c) for c in chains]) for b in (words.bounds[:-1], words.bounds[1:]))
        places = np.maximum(begin, first - AROUND)[:, None] + np.arange(min(CHAIN + 2 * AROUND, int(np.diff(words.bounds).max()) + 1))
        inside = places < end[:, None]
        own = (places >= first[:, None]) & (places < np.minimum(first + CHAIN, end)[:, None])
        odds = chain_odds(np.where(inside, scores[np.minimum(places, len(scores) - 1)], -30.0), self.change)[0][own]
        return odds / (1 + odds)

    def evidence(self, marginals: np.ndarray) -> list[float]:
        """Evidence for a document: the log odds of its most toxic word, and how many words are toxic."""
        top = min(max(float(marginals.max(initial=1e-9)), 1e-9), 1 - 1e-9)
        return [1.0, math.log(top / (1 - top)), math.log1p(float(marginals[marginals > 0.5].sum()))]

    def read(self, texts: list[bytes]) -> list[list[float]]:
        """The evidence of each text."""
        words = Words(texts)
        marginals = self.marginals(words)
        return [self.evidence(marginals[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]

    def score(self, marginals: np.ndarray) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, float(self.document @ self.evidence(marginals))))))


def telling_features(texts: list[bytes], toxic: list[bool], purity: float = 0.98, alike: int = 20) -> np.ndarray:
    """Word features that tell toxic documents from others.

    Nearly all documents with such a feature are toxic, and more of them than chance
    would give any of so many features.  Features that ``alike`` others share all
    their documents with come from copies of one text, and say nothing.
    """
    own = [np.unique(Words([t]).features[:, :-1]) for t, y in zip(texts, toxic) if y]
    if not own:
        return np.zeros(0, np.uint64)
    found, count = np.unique(np.concatenate(own), return_counts=True)
    share = min(0.9, sum(toxic) / len(toxic))
    least = max(3, math.ceil(math.log(10 * len(found)) / -math.log(share)))
    found, count = found[(count >= least) & (found > 0)], count[(count >= least) & (found > 0)]
    clean = np.zeros(len(found), np.int64)
    for text, y in zip(texts, toxic):
        if not y and len(found):
            clean += np.isin(found, Words([text]).features)
    found = found[count >= purity * (count + clean)]
    holders = np.zeros(len(found), np.uint64)
    for i, features in enumerate(own):
        holders[np.isin(found, features)] += mixed(np.array([i + 1], np.uint64))[0]
    _, group, size = np.unique(holders, return_inverse=True, return_counts=True)
    return found[size[group] <= alike]


def train(texts: list[bytes], toxic: list[bool], epochs: int = 15, rate: float = 0.3, stretch: int = 24, seed: int = 7) -> ToxicityModel:
    """Fit the field to words labelled through their documents, then the document score.

    In toxic documents the words with a telling feature are labelled toxic, all
    others are not.  The field learns from stretches of words around them and from
    stretches of the other documents.  A shorter document is padded to a stretch;
    the padding counts as not toxic, as in scoring, and teaches nothing.

    Where no word tells toxic texts from others (no labels, labels of one kind only, or
    chance), every text gets the same score, below 0.5: such a model rejects nothing.
    """
    telling = telling_features(texts, toxic)
    random = np.random.default_rng(seed)
    rows, tags, sizes = [], [], []
    for own, bad in zip((Words([t]) for t in texts), toxic):
        if not (n := len(own.features)):
            continue
        marked = np.isin(own.features, telling).any(axis=1) if bad else np.zeros(n, bool)
        buckets, padding = own.buckets().astype(np.int32), max(0, stretch - n)
        for c in [0] if padding else np.flatnonzero(marked)[:8] if marked.any() else random.integers(n, size=2):
            start = max(0, min(c - stretch // 2, n - stretch))
            rows.append(np.pad(buckets[start : start + stretch], ((0, padding), (0, 0))))
            tags.append(np.pad(marked[start : start + stretch], (0, padding)))
            sizes.append(stretch - padding)
    share = (sum(toxic) + 0.5) / (len(toxic) + 1)
    model = ToxicityModel(np.zeros(1 << BUCKET_BITS), np.ones((2, 2)), np.array([min(math.log(share / (1 - share)), -0.1), 0.0, 0.0]))
    if not any(t.any() for t in tags):
        return model
    index, target, inside = np.array(rows), np.array(tags, float), np.arange(stretch) < np.array(sizes)[:, None]
    values, index = np.unique(index, return_inverse=True)
    index = index.reshape(len(rows), stretch, -1)
    lacking, change = values == 0, np.zeros((2, 2))
    weights, seen, seen_change = np.where(lacking, 0.0, UNSEEN), np.full(len(values), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(rows)), max(1, len(rows) // 64)):
            own, y, real, moves = index[part], target[part], inside[part], np.exp(change)
            scores = np.where(real, np.clip(weights[own].sum(axis=2), -30, 30), -30.0)
            odds, before, after = chain_odds(scores, moves)
            wrong = (odds / (1 + odds) - y) * real
            touched, place = np.unique(own.ravel(), return_inverse=True)
            slope = np.bincount(place, np.repeat(wrong.ravel(), own.shape[2])) / len(part) + 1e-5 * weights[touched]
            seen[touched] += slope**2
            weights[touched] -= np.where(lacking[touched], 0.0, rate * slope / np.sqrt(seen[touched]))
            left, right = before[:, :-1], np.exp(scores[:, 1:]) * after[:, 1:]
            pair = np.stack([np.full_like(left, moves[0, 0]), right * moves[0, 1], left * moves[1, 0], left * right * moves[1, 1]])
            expected = (pair / pair.sum(axis=0) * real[:, 1:]).sum(axis=(1, 2)).reshape(2, 2)
            now, then = y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]
            actual = np.array([[((1 - now) * (1 - then)).sum(), ((1 - now) * then).sum()], [(now * (1 - then)).sum(), (now * then).sum()]])
            slope = (expected - actual) / len(part) + 1e-3 * change
            seen_change += slope**2
            change = change - 0.1 * slope / np.sqrt(seen_change)
    model.weights[:] = UNSEEN
    model.weights[0] = 0.0
    model.weights[values] = weights
    model.change = np.exp(change)
    model.document = logistic(np.array([e for i in range(0, len(texts), 100) for e in model.read(texts[i : i + 100])]), np.array(toxic, float))
    return model


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Coefficients of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 6_000) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("__toxic")).orderBy(F.xxhash64(id_col)).limit(sample_rows)
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(F.encode(text_col, "UTF-8"), "__toxic").collect()
    return train([bytes(r[0] or b"") for r in rows], [r[1] == 1 for r in rows])


def spans(text: bytes, start: np.ndarray, end: np.ndarray, toxic: np.ndarray) -> list[dict[str, int]]:
    """Code point offsets of the runs of words tagged toxic."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], toxic.astype(np.int8), [0]])))
    points = lambda byte: len(text[:byte].decode("utf-8"))
    return [{"start": points(start[a]), "end": points(end[b - 1])} for a, b in zip(edges[::2], edges[1::2])]


def _scored(model: ToxicityModel, texts: list[bytes | None]) -> Iterator[tuple[float, list[dict[str, int]]]]:
    texts = [t or b"" for t in texts]
    words = Words(texts)
    marginals = model.marginals(words)
    for text, a, b in zip(texts, words.bounds, words.bounds[1:]):
        own = marginals[a:b]
        toxic = own >= 0.5
        yield model.score(own), spans(text, words.start[a:b], words.end[a:b], toxic) if toxic.any() else []


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score of every whole text (0 to 1, higher is more toxic) and its toxic spans as code point offsets.

    Returns id, score, predicted (1 from a score of 0.5), spans.  Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()), T.StructField("spans", span)])
    arrow_span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text_col, _SLICE_BYTES)):
            scores, found = zip(*_scored(shared.value, utf8(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()), pa.array(found, arrow_span)], schema.names)

    return docs.select(id_col, text_col).mapInArrow(score, schema)


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents that score under 0.5, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text_col, _SLICE_BYTES)):
            yield batch.filter(pa.array([value < 0.5 for value, _ in _scored(shared.value, utf8(batch.column(at)))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
