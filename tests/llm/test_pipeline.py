"""The corpus pipeline from raw documents to packed sequences, on made-up documents."""

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
@pytest.mark.parametrize("labelled", [True, False])
def test_from_documents_to_sequences(spark, tmp_path, labelled):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["an", "the", "or", "in", "sh", "ea"]) for _ in range(rng.randint(2, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    item = prose(30)
    texts = [f"{prose(60)}\n{prose(40)}" + (" grobbel" * 3 if i % 5 == 0 else "") for i in range(300)]
    texts += [texts[1], f"{item} {prose(20)}", None, ""]
    root = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)] if labelled else []
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in packed}
    clean = {i for i in range(300) if i % 5} if labelled else set(range(300))
    assert clean <= kept and 301 not in kept
    assert len(kept & {300, 302, 303}) == 1, "the copy lost its lines, and of empty documents one stays"
    assert not labelled or len(kept & {i for i in range(0, 300, 5)}) <= 2
    sizes = {}
    for r in packed:
        sizes[r.sequence_id] = sizes.get(r.sequence_id, 0) + r.length
    assert max(sizes.values()) <= 1024
