"""Periodic runs against a plain search for every period."""

import random

from pulsefold.llm.periods import collapse_runs

DOCS = "doc_id bigint, text string, id string, runs string, digest string"


def plain_runs(words):
    """All runs (start, length, period) of at least six words and four periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if end > start and len(run) >= max(6, 4 * period) and not shorter:
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_texts(count):
    rng = random.Random(5)
    for _ in range(count):
        kinds = rng.choice([1, 2, 3, 30])
        words = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            root = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 12))]
            at = rng.randint(0, len(words))
            words[at:at] = (root * 9)[: rng.randint(2, 8) * len(root) + rng.randint(0, len(root))]
        yield rng.choice([" ", "\n\t ", "  "]).join(words)


def test_runs_match_a_plain_search(spark):
    texts = [None, "", " \n", "one", "a " * 6, "a " * 5, "a b " * 4, *random_texts(150), "again " * 70_000, " ".join(f"w{i % 3001}" for i in range(20_000))]
    found = collapse_runs(spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = [(0, 70_000, 1)] if len(words) == 70_000 else [(0, 20_000, 3001)] if len(words) == 20_000 else plain_runs(words)
        assert [(r.start, r.length, r.period) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.n_words == len(words)


def test_rows_without_an_id_and_repeated_ids_are_judged_by_their_text(spark):
    rows = [(None, "b " * 9, "", "", ""), (None, "c d e", "", "", ""), (1, "x y " * 4, "", "", ""), (1, "x y", "", "", ""), (1, "x y", "", "", "")]
    found = sorted((r.text, len(r.runs)) for r in collapse_runs(spark.createDataFrame(rows, DOCS)).collect())
    assert found == [("b", 1), ("c d e", 0), ("x y", 0), ("x y", 0), ("x y", 1)]


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], DOCS)).collect() == []
