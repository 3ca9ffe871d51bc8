"""Near-duplicate vectors and documents, repeated passages and lines, against plain versions over small rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pulsefold.llm import embeddings, lines, simhash, substrings
from pulsefold.llm.common import connected_components

DOCS = "doc_id bigint, text string, id string, bits string"


def documents(spark, texts):
    """Texts with ids from 0, and columns whose names clash with those that operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(5, i) for i in range(100, 140)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 10 for i in range(10, 31)} | {i: 5 for i in [5, *range(100, 140)]}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("block_rows", [8, 2048])
def test_vector_links_match_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 12))
    rows = [(i, [float(x) for x in centres[i % 5] + rng.normal(0, 0.25, 12)], i % 2) for i in range(120)]
    rows += [(200 + i, [float(x) for x in centres[0]], 0) for i in range(40)]
    rows += [(300, None, 0), (301, [0.0] * 12, 0), (302, [float("nan")] * 12, 0), (303, rows[0][1], None), (304, [1.0, 2.0], 0), (305, [2.0, 4.0], 0), (306, [None] * 12, 1)]
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"), block_rows=block_rows, sample_rows=50).collect()}
    usable = {i: np.array(v, np.float32).astype(float) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: y for i, _, y in rows}
    near = lambda a, b: a != b and a in usable and b in usable and label[a] == label[b] and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.93
    root = smallest_reachable(list(label), near)
    assert {i: r.component_id for i, r in found.items()} == root
    assert {i: r.n_links for i, r in found.items()} == {a: sum(near(a, b) for b in label) for a in label}
    assert all(r.kept == (i == root[i]) for i, r in found.items())


def test_an_id_column_of_any_name(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)], "id bigint, embedding array<float>, label int")
    assert [tuple(r) for r in embeddings.near_duplicates(rows, id_col="id").orderBy("id").collect()] == [(1, 1, 1, True), (2, 1, 1, False)]


def test_no_vectors(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0


def test_fingerprint_counts_bits_of_shingles():
    text = "The cat  SAT on\tthe mat É é the cat sat"
    words = ["the", "cat", "sat", "on", "the", "mat", "É", "é", "the", "cat", "sat"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(9)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 9)
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == expected
    assert simhash.fingerprint(b"One two", 3) % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \n", 3) == 0


@pytest.mark.parametrize(("distance", "bucket"), [(2, 64), (2, 2), (3, 2)])
def test_links_join_exactly_what_is_near(spark, distance, bucket):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(25)] + [0]
    for _ in range(90):
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3]))))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    edges = simhash.links(spark.createDataFrame([(v,) for v in values], "bits bigint"), distance, bucket=bucket)
    found = {r.node: r.root for r in connected_components(edges).collect()}
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    assert {v: found.get(v, v) for v in values} == smallest_reachable(values, near)


def test_one_of_each_group_stays_with_its_columns(spark):
    text = "a passage that two documents hold in full and word for word"
    docs = documents(spark, [text, "something else that stands alone here", text, None, "", " "]).union(documents(spark, [text]))
    kept = simhash.keep_one(docs, shingle=3, distance=2)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]
    assert simhash.keep_one(docs.limit(0)).count() == 0


def plain_removal(texts, window):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - window + 1):
            own = tuple(words[k : k + window])
            gone |= set(range(k, k + window)) if own in seen else set()
            seen.add(own)
        out[i] = (len(words), len(gone), hashlib.sha256(b" ".join(w for k, w in enumerate(words) if k not in gone)).hexdigest())
    return out


def test_repeated_passages_match_a_plain_search(spark):
    rng = random.Random(5)
    prose = lambda n: [rng.choice("the of and to in is it on as be".split()) + rng.choice(["", "", "x", "yz"]) for _ in range(n)]
    shared = [prose(n) for n in (12, 25, 60)]
    texts = []
    for i in range(80):
        parts = [prose(rng.randint(0, 30)), rng.choice(shared)[rng.randint(0, 3) :], prose(rng.randint(0, 9))]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    texts += [None, "", " \t", texts[3], texts[3], "again and " * 60, "é è " * 40]
    found = substrings.drop_repeats(documents(spark, texts).repartition(3), window=10)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found.collect()} == plain_removal(texts, 10)
    assert substrings.drop_repeats(documents(spark, texts).limit(0)).count() == 0


def test_words_hash_alike_in_any_block(monkeypatch):
    text = b"  several words of one text, read in very small blocks\n" * 5
    whole = substrings.word_hashes(text)
    monkeypatch.setattr(substrings, "BLOCK_BYTES", 7)
    assert all((a == b).all() for a, b in zip(whole, substrings.word_hashes(text)))
    assert len(whole[0]) == 50 and len(set(whole[0][:10].tolist())) == 10


def test_lines_of_recurring_templates_go(spark):
    log = [f"Visit number {n} was counted on this page by {w} today\nown text of document {w} alone" for n, w in enumerate(["anna", "ben", "cleo", "dan", "eve", "finn"])]
    docs = documents(spark, [*log, None, "", "short\nshort", "All rights reserved here", "x\n\nAll rights reserved here"])
    out = {r.doc_id: r.text for r in lines.drop_recurring_lines(docs, least_docs=4).collect()}
    assert out[0] == log[0]
    assert [out[i] for i in range(1, 6)] == [log[i].split("\n")[1] for i in range(1, 6)] or all(out[i] == "" for i in range(1, 6))
    assert [out[i] for i in range(6, 11)] == [None, "", "short\nshort", "All rights reserved here", "x\n\nAll rights reserved here"]
    same = lines.drop_recurring_lines(docs, least_docs=2)
    assert same.columns == docs.columns and {r.doc_id: r.text for r in same.collect()}[10] == "x\n"
    assert lines.drop_recurring_lines(docs.limit(0)).count() == 0
    assert docs.select(F.max("doc_id")).first()[0] == 10


def test_a_long_line_goes_from_its_second_document_on(spark):
    long, counts = "one passage of many words that two documents share", "{} 7 {} 9 {} 11"
    docs = documents(spark, [f"a\n{long}", f"b\n{long}\nc", counts.format(1, 2, 3), counts.format(4, 5, 6)])
    out = {r.doc_id: r.text for r in lines.drop_recurring_lines(docs).collect()}
    assert out == {0: f"a\n{long}", 1: "b\nc", 2: counts.format(1, 2, 3), 3: counts.format(4, 5, 6)}


def test_short_and_tab_separated_lines_recur_too(spark):
    names = ["anna", "ben", "cleo", "dan", "eve"]
    docs = documents(spark, [f"Share this\n\n{n}\nvisit\tcounted\ton\tthis\tpage\t{n}\r" for n in names])
    out = [r.text for r in lines.drop_recurring_lines(docs).orderBy("doc_id").collect()]
    assert out == ["Share this\n\nanna\nvisit\tcounted\ton\tthis\tpage\tanna\r", *(f"\n{n}" for n in names[1:])]


def test_one_leaf_can_hold_several_templates(spark):
    shapes = ["The user has just opened the page called {} from home", "The user has now paid an invoice over {} by card", "The user has never seen our newest offer {} until today"]
    texts = [shape.format(f"{'abcdef'[i]}{'xyz'[k]}") for i in range(6) for k, shape in enumerate(shapes)]
    out = [r.text for r in lines.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert out == texts[:3] + [""] * 15


def test_a_document_of_very_many_repeated_lines(spark):
    many = [f"line {'abcdefghij'[i % 10]} stays here" if i % 2 else "this line is everywhere" for i in range(100_000)]
    texts = ["this line is everywhere\nfirst", "\n".join(many), None]
    out = [r.text for r in lines.drop_recurring_lines(documents(spark, texts), least_docs=2).orderBy("doc_id").collect()]
    assert out == [texts[0], "\n".join(m for m in many if "everywhere" not in m), None]
