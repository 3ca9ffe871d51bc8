"""Secret scan: fixed rules, and a character convolutional network over every other candidate in its context."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsefold.llm.common import stored

#: Rules by kind, in the order in which spans at one place are listed; "model" marks what the network adds.
KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_DIGIT = re.compile(r"[0-9]")

#: Characters the network sees before, in and after a candidate.
BEFORE, INSIDE, AFTER = 24, 48, 8

#: Share of known secrets that the network's threshold has to find.
RECALL = 0.95

Span = tuple[int, int, str]


def rule_spans(text: str) -> list[Span]:
    """Start, end and kind of all that the rules find, in order."""
    found: list[Span] = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Every run of 12 or more key characters with a digit among them."""
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0])] if _DIGIT.search(text) else []


def parts(start: int, end: int) -> list[tuple[int, int]]:
    """The candidate, or overlapping parts all along one that is longer than a view."""
    if end - start <= INSIDE:
        return [(start, end)]
    return [(at, at + INSIDE) for at in (*range(start, end - INSIDE, INSIDE // 2), end - INSIDE)]


def view(text: str, start: int, end: int) -> bytes:
    """A candidate or part and its surroundings at fixed places; characters outside ASCII look alike."""
    part = lambda s: s.encode("ascii", "replace")
    return part(text[max(0, start - BEFORE) : start]).rjust(BEFORE, b"\0") + part(text[start:end]).ljust(INSIDE, b"\0") + part(text[end : end + AFTER]).ljust(AFTER, b"\0")


def overlaps(span: tuple[int, int], rules: list[Span]) -> bool:
    return any(a < span[1] and span[0] < b for a, b, _ in rules)


@dataclass
class SecretModel:
    """Character embedding, one convolution with maxima over all places, and a logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    threshold: float = 1.0
    width: int = 5

    def forward(self, views: np.ndarray) -> tuple[np.ndarray, ...]:
        letters = self.embedding[views]
        windows = np.lib.stride_tricks.sliding_window_view(letters, self.width, axis=1).transpose(0, 1, 3, 2)
        windows = windows.reshape(len(views), windows.shape[1], -1)
        signal = windows @ self.filters + self.shift
        place = signal.argmax(axis=1)
        top = np.maximum(np.take_along_axis(signal, place[:, None, :], 1)[:, 0], 0)
        return 1 / (1 + np.exp(-np.clip(top @ self.output[:-1] + self.output[-1], -30, 30))), top, place, windows

    def score(self, views: list[bytes]) -> np.ndarray:
        return self.forward(as_numbers(views))[0] if views else np.zeros(0)

    def slopes(self, views: np.ndarray, secret: np.ndarray, weight: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Weighted log loss on labelled views, and its slope for each group of parameters."""
        chance, top, place, windows = self.forward(views)
        loss = -float(weight @ np.log(np.where(secret == 1, chance, 1 - chance)))
        wrong = (chance - secret) * weight
        back = wrong[:, None] * self.output[:-1] * (top > 0)
        chosen = np.take_along_axis(windows, place[:, :, None], 1)
        letters = np.zeros_like(self.embedding)
        seen = views[np.arange(len(views))[:, None, None], place[:, :, None] + np.arange(self.width)]
        np.add.at(letters, seen, back[:, :, None, None] * self.filters.T.reshape(len(self.shift), self.width, -1))
        return loss, [letters, np.einsum("nf,nfk->kf", back, chosen), back.sum(axis=0), np.append(top.T @ wrong, wrong.sum())]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.shift, self.output]

    def changed(self, flat: np.ndarray) -> SecretModel:
        """The same network with the parameters in one row of numbers."""
        cuts = np.cumsum([p.size for p in self.parameters])[:-1]
        return SecretModel(*(part.reshape(p.shape) for part, p in zip(np.split(flat, cuts), self.parameters)), self.threshold, self.width)


def as_numbers(views: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(views), np.uint8).reshape(len(views), BEFORE + INSIDE + AFTER)


def alone(views: np.ndarray) -> np.ndarray:
    """Views without what surrounds the candidate."""
    bare = np.zeros_like(views)
    bare[:, BEFORE : BEFORE + INSIDE] = views[:, BEFORE : BEFORE + INSIDE]
    return bare


def train(views: list[bytes], secret: list[bool], recall: float = RECALL, epochs: int = 30, rate: float = 0.05, size: int = 8, count: int = 24, seed: int = 7) -> SecretModel:
    """Fit the network on labelled findings; the threshold is the highest that keeps ``recall`` on every fifth secret.

    It takes two secrets at least, one to learn from and one for the threshold.
    """
    random = np.random.default_rng(seed)
    model = SecretModel(random.normal(0, 0.5, (256, size)), random.normal(0, 0.2, (5 * size, count)), np.zeros(count), np.append(random.normal(0, 0.2, count), 0.0))
    x, y = as_numbers(views), np.array(secret, float)
    order = random.permutation(len(y))
    held = np.concatenate([order[y[order] == label][::5] for label in (0, 1)])
    fitted = np.setdiff1d(order, held)
    if y[fitted].all() or not y[fitted].any():
        return model
    state = [np.full_like(p, 1e-6) for p in model.parameters]
    for _ in range(epochs):
        for part in np.array_split(random.permutation(fitted), max(1, len(fitted) // 32)):
            _, slopes = model.slopes(x[part], y[part], np.full(len(part), 1 / len(part)))
            for parameter, slope, total in zip(model.parameters, slopes, state):
                total += slope**2
                parameter -= rate * slope / np.sqrt(total)
    scores = np.sort(model.forward(x[held])[0][y[held] == 1])
    model.threshold = float(scores[int((1 - recall) * len(scores))])
    return model


def least(measure: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray, passes: int, memory: int = 8) -> np.ndarray:
    """Follow a loss downhill by L-BFGS until little is left of it; ``measure`` gives loss and slope, ``passes`` times at most."""
    value, slope = measure(at)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    length = 1.0
    for _ in range(passes - 1):
        way, shares = slope.copy(), []
        for step, bend in reversed(steps):
            shares.append(step @ way / (step @ bend))
            way -= shares[-1] * bend
        way *= steps[-1][0] @ steps[-1][1] / (steps[-1][1] @ steps[-1][1]) if steps else 1 / max(1.0, float(np.linalg.norm(slope)))
        for (step, bend), share in zip(steps, reversed(shares)):
            way += step * (share - bend @ way / (step @ bend))
        there = at - length * way
        lower, next_slope = measure(there)
        if lower > value - 1e-4 * length * (slope @ way):
            length /= 4
            continue
        step, bend = there - at, next_slope - slope
        if step @ bend > 1e-10 * (bend @ bend):
            steps = [*steps, (step, bend)][-memory:]
        settled = value - lower < 1e-3 * value
        at, value, slope, length = there, lower, next_slope, 1.0
        if settled or value < 1e-2:
            break
    return at


def fit(docs: DataFrame, text_col: str = "text", sample_findings: int = 4_000, passes: int = 30) -> SecretModel:
    """Train on the candidates of all documents; those that a rule finds are the secrets among them.

    A few rounds over ``sample_findings`` candidates give the weights that the search starts
    from.  Each of its ``passes`` then measures loss and slope over all candidates, secrets and others
    counting the same in total however rare one of them is.  Every candidate is seen with
    and without its surroundings: these alone tell known secrets, but not new ones.  A fifth
    of the secrets is kept out of both; the threshold is the highest that finds ``RECALL`` of
    these either way.
    """
    schema = T.StructType([T.StructField("view", T.BinaryType()), T.StructField("secret", T.BooleanType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                spans = candidates(text or "")
                rules = rule_spans(text) if spans else []
                for secret, span in ((overlaps(s, rules), s) for s in spans):
                    rows += [(view(text, *p), secret) for p in parts(*span) if overlaps(p, rules) == secret]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.bool_())], schema.names)

    tasks = docs.sparkSession.sparkContext.defaultParallelism
    found = stored(docs.select(text_col).mapInArrow(label, schema).distinct().repartition(tasks), "secret-candidates")
    place = F.xxhash64("view")
    fifth = found.where("secret").agg(F.percentile_approx(place, 0.2, 10_000)).first()[0]
    held = F.col("secret") & (place <= F.lit(fifth))
    fitted = found.where(~held)
    draw = lambda secret, count: fitted.where(F.col("secret") == secret).orderBy(place).limit(count).collect()
    secret = draw(True, sample_findings // 2)
    rows = secret + draw(False, sample_findings - len(secret))
    model = train([bytes(r[0]) for r in rows], [r[1] for r in rows], epochs=3)
    totals = {r["secret"]: r["count"] for r in fitted.groupBy("secret").count().collect()}
    if len(totals) < 2:
        return model

    def measure(flat: np.ndarray) -> tuple[float, np.ndarray]:
        tried = model.changed(flat)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loss, slope = 0.0, np.zeros(len(flat))
            for batch in batches:
                for some in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                    known = np.array(some.column(1).to_pylist())
                    views, weight = as_numbers(some.column(0).to_pylist()), np.where(known, 0.25 / totals[True], 0.25 / totals[False])
                    for seen in (views, alone(views)):
                        more, slopes = tried.slopes(seen, known.astype(float), weight)
                        loss, slope = loss + more, slope + np.concatenate([s.ravel() for s in slopes])
            yield pa.RecordBatch.from_arrays([pa.array([loss]), pa.array([slope.tolist()], pa.list_(pa.float64()))], ["loss", "slope"])

        sums = fitted.mapInArrow(add_up, "loss double, slope array<double>").collect()
        return sum(r.loss for r in sums), np.sum([r.slope for r in sums], axis=0)

    model = model.changed(least(measure, np.concatenate([p.ravel() for p in model.parameters]), passes))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                views = as_numbers(some.column(0).to_pylist())
                lower = np.minimum(model.forward(views)[0], model.forward(alone(views))[0])
                yield pa.RecordBatch.from_arrays([pa.array(lower, pa.float64())], ["score"])

    scores = found.where(held).mapInArrow(score, "score double")
    model.threshold = scores.agg(F.percentile_approx("score", 1 - RECALL, 10_000)).first()[0]
    return model


def find_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text.

    Returns id, n_assign, n_access, n_hex (findings of the rules), base_sha256 (of
    these as kind:start:end, joined by commas), spans (those and what the network
    adds).  Offsets are code points, the end is exclusive.  A null text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *(T.StructField(f"n_{k}", T.LongType()) for k in KINDS[:3]), T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])
    listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [rule_spans(t) for t in texts]
            others = [(i, s, p) for i, t in enumerate(texts) for s in candidates(t) if not overlaps(s, base[i]) for p in parts(*s)]
            added: list[set[Span]] = [set() for _ in texts]
            for at in range(0, len(others), 1_000):
                some = others[at : at + 1_000]
                for (i, span, _), score in zip(some, shared.value.score([view(texts[i], *p) for i, _, p in some])):
                    if score >= shared.value.threshold:
                        added[i].add((*span, "model"))
            counts = [pa.array([sum(s[2] == k for s in b) for b in base], pa.int64()) for k in KINDS[:3]]
            digests = pa.array([hashlib.sha256(listed(b).encode()).hexdigest() for b in base], pa.string())
            spans = pa.array([listed(sorted([*b, *a], key=lambda s: (s[0], KINDS.index(s[2])))) for b, a in zip(base, added)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, spans], schema.names)

    return docs.select(id_col, text_col).mapInArrow(find, schema)
