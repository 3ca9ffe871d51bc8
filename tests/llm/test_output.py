"""Shards and packed sequences: laws that must hold for any rows."""

import os
import random
import tracemalloc
import zlib
from array import array
from collections import defaultdict

from tokenizers import Tokenizer

from pulsefold.llm import packing, sharding

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_shards_are_gapless_and_grow_in_one_place(spark):
    texts = [None, "", "é", *("text " * (i % 7) for i in range(2_000))]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(5, "again", 0), (None, "no id", 0)], "doc_id bigint, text string, shard bigint").repartition(5)
    rows = sharding.shard_documents(docs, shards=6, rows_per_count=64).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 6)
    assert len(rows) == len(texts) + 2 and sorted(slots) == list(range(6))
    assert all(sorted(s) == list(range(len(s))) and 230 < len(s) < 440 for s in slots.values())
    assert 200 < sum(r.grown_shard == 6 for r in rows) < 380
    own = {r.doc_id: r for r in rows if r.doc_id in (0, 1, 2)}
    assert [(own[i].size, own[i].text_crc32) for i in range(3)] == [(1, 0), (1, 0), (3, zlib.crc32("é".encode()))]
    assert len({r.shard for r in rows if r.doc_id == 5}) == 1
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_word_by_word_ids_equal_the_tokenizer():
    reference, own, rng = Tokenizer.from_file(VOCABULARY), packing.word_ids(VOCABULARY), random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "\t", " \n", "é", "1", "!", "'s", "\x1c", " ", " ", "<|endoftext|>", "日本"]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert array("I", own.of(text)).tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_texts_are_tokenized_in_stretches(monkeypatch):
    reference, own, rng = Tokenizer.from_file(VOCABULARY), packing.word_ids(VOCABULARY), random.Random(2)
    monkeypatch.setattr(packing, "STRETCH", 7)
    for _ in range(300):
        text = "".join(rng.choices(["a", "the", " ", "  ", "\n", "é", "12", "!", "'s", "\x1c", "日本"], k=rng.randint(0, 60)))
        assert array("I", own.of(text)).tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text)


def test_tokenizing_new_words_takes_no_lasting_memory():
    own = packing.word_ids(VOCABULARY)
    own.of("some words")
    tracemalloc.start()
    for i in range(300):
        own.of(" ".join(f"word{i}x{j}" for j in range(100)))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 500_000


def test_packed_pieces_hold_every_document(spark):
    rng = random.Random(8)
    texts = [None, "", *(" ".join(rng.choices(["some", "words", "of", "a text"], k=rng.choice([3, 20, 90, 400]))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, offset bigint")
    rows = packing.pack_documents(docs, VOCABULARY, capacity=128).collect()
    reference, pieces, sequences = Tokenizer.from_file(VOCABULARY), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, own = [*reference.encode(text or "", add_special_tokens=False).ids, 2], sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 128))) and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(array("I", ids[r.start : r.start + r.length]).tobytes()) for r in own)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 128
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.06 * total / 128 + 1
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, most_open=2)
    assert [bins.place(n) for n in (6, 7, 3, 8, 9, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (3, 0), (0, 6)]
