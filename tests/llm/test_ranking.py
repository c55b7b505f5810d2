"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from marketlens.llm import ranking
from marketlens.llm.ranking import build_index, ranked_documents, search


def plain_terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items, k=50):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = {}
    for name, text in items:
        wanted.setdefault(name, set()).update(plain_terms(text))
    out = []
    for name, terms in wanted.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            weigh = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            if score:
                scores.append((-score, i is None, i or 0))
        out += [(name, rank, None if last else i, -score) for rank, (score, last, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def found(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.mark.parametrize("part", [40, 1 << 18])
def test_equals_scoring_every_document(spark, monkeypatch, part):
    monkeypatch.setattr(ranking, "PART_POSTINGS", part)
    rng = random.Random(part)
    words = ["Ab", "ab", "é", "x1", "中文", "\N{KELVIN SIGN}", *(f"w{i}" for i in range(60))]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(words[int(len(words) * rng.random() ** 3)] for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 5, 5, 30, 400]))) for i in range(300)] + [(1000 + i, "ab w3 w3") for i in range(120)]
    items = [(i, text(rng.choice([1, 6, 40]))) for i in range(20)]
    got = search(build_index(spark.createDataFrame(docs, "doc_id long, text string")),
                 spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert found(got) == plain_search(docs, items, k=7)


def test_odd_rows(spark):
    docs = [(3, "alpha beta"), (3, "alpha beta"), (None, "alpha beta"), (1, None), (2, ""), (4, "... !"), (5, "gamma " * 5000)]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, id string, n int")
    items = [("a", "Alpha"), ("a", "gamma gamma"), ("b", None), ("c", "?"), ("d", "unseen"), (None, "beta")]
    queries = spark.createDataFrame(items, "item_id string, text string")
    assert found(search(build_index(frame), queries)) == plain_search(docs, items)
    assert search(build_index(frame.limit(0)), queries).count() == 0
    assert search(build_index(frame), queries.limit(0)).count() == 0


def test_sample_tables(spark, small_dir):
    read = lambda name, *cols: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(*cols).collect()]
    expected = plain_search(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
    assert found(ranked_documents(spark, small_dir)) == expected
