"""Passage removal against a direct search over all windows of small made-up texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import exchange
from marketlens.llm.arrays import SPACES, find_words, letters, text_bytes
from marketlens.llm.repeated_passages import passage_digests, remove_repeated_passages

SCHEMA = "text string, doc_id long, slice string"


def brute_force(rows, window):
    seen, result = {}, []
    words = {i: (t or "").encode().split() for i, t in rows}
    for i, w in sorted(words.items()):
        gone = set()
        for s in range(len(w) - window + 1):
            if seen.setdefault(tuple(w[s:s + window]), (i, s)) != (i, s):
                gone.update(range(s, s + window))
        result.append((i, b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone)))
    return result


def made_up_texts(seed):
    rng = random.Random(seed)
    passages = [[f"w{rng.randrange(9)}" for _ in range(rng.randrange(5, 40))] for _ in range(6)]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.6 else [f"é{rng.randrange(10**6)}" for _ in range(9)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return [*texts, None, "", texts[3], "same " * 300, "same " * 5]


@pytest.fixture(params=["one slice", "many slices"])
def slices(request, monkeypatch):
    if request.param == "many slices":
        monkeypatch.setattr(exchange, "SLICE_BYTES", 1500)
        monkeypatch.setattr(exchange, "MESSAGE_BYTES", 1)


def test_equals_direct_search(spark, slices):
    for window, block in ((20, 10), (7, 4)):
        rows = list(enumerate(made_up_texts(window)))
        docs = spark.createDataFrame([(t, i, "clash") for i, t in rows], SCHEMA)
        got = sorted(tuple(r) for r in remove_repeated_passages(docs, window, block).collect())
        assert got == brute_force(rows, window)


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(text, 5, ""), (text, 5, ""), (text, None, "")], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 30), (5, 0), (5, 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_rows_without_an_id_spread_over_slices(spark, slices):
    rng = random.Random(3)
    named = " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))
    rows = [(named, 1, "")] + [(f"{i} {named if i % 2 else named[::-1]}", None, "") for i in range(40)]
    got = [(r.doc_id, r.n_removed) for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted([(1, 0)] + [(None, 60)] * 20 + [(None, 0)] * 20, key=str)


def test_messages_stay_in_proportion_to_the_text():
    for total in (10**6, 10**9, 10**12, 10**14):
        slices = -(-total // exchange.slice_size(total))
        assert slices == 1 or slices**2 <= 1.1 * total / exchange.MESSAGE_BYTES


def test_long_words_made_to_clash():
    def word(n, a, b):
        return "".join(a if bin(i).count("1") % 2 else b for i in range(n))

    data, offsets = text_bytes(pa.array([word(4096, "a", "b"), word(4096, "b", "a"), word(4096, "a", "b")]))
    key = find_words(data, offsets, letters(SPACES)).key
    assert len(np.unique(key)) == 2 and key[0] == key[2]


def test_digests_of_the_sample_tables(spark, small_dir, slices):
    rows = passage_digests(spark, small_dir).collect()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest())
                for i, kept, n, gone in brute_force([(r.doc_id, r.text) for r in docs.collect()], 20)}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected
