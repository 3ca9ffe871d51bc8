"""Hard negatives against all scores, over small vectors with ties and copies."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsefold.llm.negatives import hard_negatives

VECTORS = "vec_id bigint, embedding array<double>, label int, id string, anchor string"


def plain_negatives(rows, positives=5, negatives=3):
    """(anchor, positive, rank, negative) for anchors with an id that four divides, from all scores."""
    found = set()
    for anchor, vector, label in rows:
        if anchor % 4 == 0:
            ranked = sorted((-int(np.dot(vector, v)), i, y) for i, v, y in rows if i != anchor and len(v) == len(vector))
            for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
                far = [i for s, i, y in ranked if y != label and 50 * -score <= 100 * -s <= 95 * -score][:negatives]
                found |= {(anchor, positive, rank + 1, i) for rank, i in enumerate(far)}
    return found


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 16, "query_rows": 8, "blocks_at_once": 2, "sample_rows": 100, "arity": 3}])
def test_negatives_match_all_scores(spark, sizes):
    rng = np.random.default_rng(2)
    centres = rng.integers(-9, 10, size=(6, 5))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.integers(-3, 4, 5)], int(rng.integers(3))) for i in range(240)]
    rows += [(300 + i, [float(x) for x in centres[0]], i % 2) for i in range(50)]
    rows += [(400 + i, [1.0 + i, 2.0], i % 2) for i in range(8)]
    odd = [(500, None, 0), (504, [1.0, None, 1.0, 1.0, 1.0], 0), (508, [float("nan")] * 5, 1), (512, [float("inf")] * 5, 1), (516, rows[0][1], None), (None, rows[0][1], 1), (520, [], 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], VECTORS)
    found = hard_negatives(table, F.col("vec_id") % 4 == 0, **sizes).collect()
    assert {(r.anchor_id, r.positive_id, r["rank"], r.negative_id) for r in found} == plain_negatives(rows)
    vector = {i: v for i, v, _ in rows}
    assert all(r.positive_score == np.dot(vector[r.anchor_id], vector[r.positive_id]) and r.negative_score == np.dot(vector[r.anchor_id], vector[r.negative_id]) for r in found)


def test_no_vectors_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 0, "", ""), (2, [1.0], 1, "", "")], VECTORS)
    assert hard_negatives(table.limit(0), F.lit(True)).collect() == []
    assert hard_negatives(table, F.lit(False)).collect() == []
    assert hard_negatives(table, F.lit(True)).collect() == []
