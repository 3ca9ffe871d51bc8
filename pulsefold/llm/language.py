"""Language identification: averaged hashed subword embeddings under a linear softmax, trained in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsefold.llm.common import slices, utf8

#: Answer for a text without any letter.
UNDETERMINED = "und"

#: Subwords are runs of so many bytes, word ends included.
SUBWORDS = (2, 3, 4)

_LETTER = re.compile(r"[^\W\d_]")
_SLICE_BYTES = 1 << 20


def subword_buckets(text: bytes, buckets: int) -> np.ndarray:
    """Hash bucket of every subword of a lower-cased text, one row per subword length."""
    data = np.frombuffer(b" " + text.lower() + b"   ", np.uint8).astype(np.uint32)
    n, packed, rows = len(data) - 3, np.zeros(len(data) - 3, np.uint32), []
    for i in range(max(SUBWORDS)):
        packed = packed | data[i : i + n] << np.uint32(8 * i)
        if i + 1 in SUBWORDS:
            rows.append((packed + np.uint32(i)) * np.uint32(0x9E3779B1) >> np.uint32(32 - (buckets - 1).bit_length()))
    return np.array(rows)


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; digits in other shapes are none."""
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


@dataclass
class LanguageModel:
    """Class scores per subword bucket (embedding times output weights), their bias, and the calibration."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        return softmax(self.sharpness * (means + self.bias))

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Probabilities of the languages for each text."""
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        buckets = subword_buckets(b" ".join(texts), len(self.scores))
        means = np.empty((len(texts), len(self.languages)), np.float32)
        for k in range(len(self.languages)):
            per_place = sum(self.scores[:, k][row] for row in buckets)
            means[:, k] = np.add.reduceat(per_place, starts[:-1]) / (len(SUBWORDS) * np.diff(starts))
        return self.probabilities(means)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], width: int = 16, buckets: int = 1 << 13, epochs: int = 30, rate: float = 0.5, precision: float = 0.98, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent on four fifths of the texts.

    The last fifth sets the sharpness of the probabilities and the least score at
    which answers reach ``precision``; lower ones count as rejected.  Without any text
    the model only answers ``und``.
    """
    if not texts:
        return LanguageModel([UNDETERMINED], np.zeros((buckets, 1), np.float32), np.zeros(1, np.float32), least_score=1.0)
    languages = sorted(set(labels))
    features = np.zeros((len(texts), buckets), np.float32)
    for row, text in zip(features, texts):
        found = subword_buckets(text, buckets).ravel()
        row += np.bincount(found, minlength=buckets) / len(found)
    target = np.array([languages.index(x) for x in labels])
    scale = 1 / np.sqrt((features**2).mean(axis=0) + 1e-8)
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    held, fitted = order[::5], np.setdiff1d(order, order[::5]) if len(order) > 5 else order
    embedding = random.normal(0, 0.1, (buckets, width)).astype(np.float32)
    output, bias = random.normal(0, 0.1, (width, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        for batch in np.array_split(random.permutation(fitted), max(1, len(fitted) // 64)):
            x = features[batch] * scale / np.sqrt(buckets)
            hidden = x @ embedding
            wrong = softmax(hidden @ output + bias)
            wrong[np.arange(len(batch)), target[batch]] -= 1
            step = rate / len(batch)
            embedding -= step * x.T @ (wrong @ output.T)
            output -= step * hidden.T @ wrong
            bias -= step * wrong.sum(axis=0)
    scores = (scale[:, None] / np.sqrt(buckets) * embedding @ output).astype(np.float32)
    model = LanguageModel(languages, scores, bias)
    means = features[held] @ scores
    loss = lambda s: -np.log(softmax(s * (means + bias))[np.arange(len(held)), target[held]] + 1e-12).mean()
    model.sharpness = float(min(np.geomspace(0.25, 16, 25), key=loss))
    best = model.probabilities(means)
    top, right = best.max(axis=1), best.argmax(axis=1) == target[held]
    order = np.argsort(-top)
    good = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= precision)
    model.least_score = float(top[order][good[-1]]) if len(good) else 1.0
    return model


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id", sample_rows: int = 3_000) -> LanguageModel:
    """Train on at most ``sample_rows`` labelled rows, chosen by a hash of their id; null texts and labels are left out."""
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = rows.select(id_col).orderBy(F.xxhash64(id_col)).limit(sample_rows)
    sample = rows.join(F.broadcast(chosen.distinct()), id_col, "left_semi").select(F.encode(text_col, "UTF-8"), label_col).collect()
    return train([bytes(r[0]) for r in sample], [r[1] for r in sample])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: id, lang_pred, score (0 to 1), rejected.

    A text without letters, or null, is ``und`` with score 0 and rejected.  Rejected
    answers scored lower than the calibration asks for.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in (part for whole in batches for part in slices(whole, text_col, _SLICE_BYTES)):
            letters = np.array([own.languages != [UNDETERMINED] and has_letter(t or "") for t in batch.column(1).to_pylist()])
            chances = own.predict([t or b"" for t in utf8(batch.column(1))])
            names = [own.languages[i] if ok else UNDETERMINED for i, ok in zip(chances.argmax(axis=1), letters)]
            score = np.where(letters, chances.max(axis=1), 0.0).clip(0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(score < own.least_score)], schema.names)

    return docs.select(id_col, text_col).mapInArrow(predict, schema)
