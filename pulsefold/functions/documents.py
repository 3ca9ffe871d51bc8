"""Per-document JSON walkers used by the document transforms."""

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

#: Leaves that a task holds at once, besides those of a single document.
LEAVES_AT_ONCE = 20_000


def leaves(doc, path=""):
    """(path, value) for every non-container value; arrays add ``[i]``."""
    if isinstance(doc, dict):
        for key, value in doc.items():
            yield from leaves(value, f"{path}.{key}" if path else str(key))
    elif isinstance(doc, list):
        for i, value in enumerate(doc):
            yield from leaves(value, f"{path}[{i}]")
    else:
        yield path, doc


def flatten_text(text: str) -> dict[str, str]:
    """Leaf JSON by path; of leaves with the same path the last one stays."""
    return {path: json.dumps(value) for path, value in leaves(json.loads(text))}


def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch once per leaf of the document in their last column, with path and leaf in its place."""
    for batch in batches:
        own, documents = batch.columns[:-1], batch.column(batch.num_columns - 1)
        names = [*batch.schema.names[:-1], "path", "leaf"]
        rows, paths, found = [], [], []
        for i in range(batch.num_rows):
            document = flatten_text(documents[i].as_py())
            rows += [i] * len(document)
            paths += document.keys()
            found += document.values()
            if len(rows) >= LEAVES_AT_ONCE or i == batch.num_rows - 1:
                repeated = [column.take(pa.array(rows, pa.int64())) for column in own]
                yield pa.RecordBatch.from_arrays([*repeated, pa.array(paths, pa.string()), pa.array(found, pa.string())], names)
                rows, paths, found = [], [], []


def normalize_keys(doc, fn):
    """Rename every object key with ``fn``; a later key wins on a collision."""
    if isinstance(doc, dict):
        out = {}
        for key, value in doc.items():
            out[fn(key)] = normalize_keys(value, fn)
        return out
    if isinstance(doc, list):
        return [normalize_keys(v, fn) for v in doc]
    return doc


def rename_udf(fn):
    """Rewrites every object key of a JSON text with ``fn``."""

    def rename(texts: pd.Series) -> pd.Series:
        return pd.Series([json.dumps(normalize_keys(json.loads(t), fn)) for t in texts], dtype=object)

    return pandas_udf(rename, T.StringType())
