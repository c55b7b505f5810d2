"""Suffix sorting against Python's sort, byte removal against a direct search."""

import hashlib
import random

import numpy as np
import pytest

from marketlens.llm import exchange, repeated_bytes
from marketlens.llm.repeated_bytes import byte_digests, remove_repeated_bytes
from marketlens.llm.suffixes import first_owners, sorted_suffixes


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_suffix_order(letters):
    rng = np.random.default_rng(letters)
    for _ in range(60):
        text = rng.integers(0, letters, rng.integers(0, 120)).astype(np.uint8)
        raw = text.tobytes()
        assert [raw[i:] for i in sorted_suffixes(text, 200)] == sorted(raw[i:] for i in range(len(raw)))


def test_first_owner_is_the_smallest():
    text = np.frombuffer(b"0123456789abcdefXX0123456789abcdefYY0123456789abcdeg", np.uint8)
    start = np.array([0, 18, 36])
    assert first_owners(text, start, np.array([7, 3, 1]), 16).tolist() == [3, 3, 1]


def test_merged_segments_have_equal_bytes(monkeypatch):
    text = np.frombuffer(b"aaabbbaaacccaaa", np.uint8)
    start, length = np.arange(0, 15, 3), np.full(5, 3)
    assert repeated_bytes._merge_equal(text, start, length).tolist() == [0, 1, 0, 3, 0]
    monkeypatch.setattr(repeated_bytes, "span_keys", lambda symbols, start, end: np.zeros(len(start), np.uint64))
    assert repeated_bytes._merge_equal(text, start, length).tolist() == [0, 1, 0, 3, 0]


def brute_force(rows, width):
    seen, result = {}, []
    for i, text in sorted(rows):
        raw, gone = (text or "").encode(), set()
        for s in range(len(raw) - width + 1):
            if seen.setdefault(raw[s:s + width], i) < i:
                gone.update(range(s, s + width))
        spans = sum(k - 1 not in gone for k in gone)
        result.append((i, bytes(b for k, b in enumerate(raw) if k not in gone), len(raw), len(gone), spans))
    return result


def made_up_texts():
    rng = random.Random(5)
    pieces = ["".join(rng.choice("abé ") for _ in range(rng.randrange(10, 150))) for _ in range(12)]
    texts = ["".join(rng.choice(pieces)[rng.randrange(9):] for _ in range(rng.randrange(0, 7))) for _ in range(80)]
    return [*texts, None, "", texts[3], "x" * 3000, "x" * 49, "x" * 50, "ab" * 700, "ba" * 60]


@pytest.fixture(params=["one slice", "many slices"])
def slices(request, monkeypatch):
    if request.param == "many slices":
        monkeypatch.setattr(exchange, "SLICE_BYTES", 2500)
        monkeypatch.setattr(exchange, "MESSAGE_BYTES", 1)


def test_equals_direct_search(spark, slices):
    for width in (50, 17):
        rows = list(enumerate(made_up_texts()))
        docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, bucket int")
        got = sorted((r[0], bytes(r[1]), *r[2:]) for r in remove_repeated_bytes(docs, width).collect())
        assert got == brute_force(rows, width)


def test_odd_rows_and_empty_tables(spark, slices):
    text = "".join(chr(97 + i * i % 26) for i in range(90))
    docs = spark.createDataFrame([(5, text), (5, text), (None, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_bytes(docs).collect())
    assert got == [(0, 90), (5, 0), (5, 0)]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_digests_of_the_sample_tables(spark, small_dir, slices):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    expected = {r[0]: (*r[2:], hashlib.sha256(r[1]).hexdigest()) for r in brute_force([(r.doc_id, r.text) for r in docs], 50)}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in byte_digests(spark, small_dir).collect()}
    assert got == expected
