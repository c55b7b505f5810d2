"""Phrase lookup against a direct search over small made-up texts."""

import random
import re

from marketlens.llm.contamination import contamination_report, find_contamination

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def brute_force(docs, items, width):
    result = []
    windows = {}
    for item, text in items:
        w = words(text)
        for s in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[s:s + width]), set()).add(str(item))
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for s in range(len(w) - size + 1):
                if (names := windows.get(tuple(w[s:s + size]))):
                    found |= names
                    hit.update(range(s, s + size))
        result.append((doc, len(w), len(hit), sorted(found)))
    return sorted(result, key=str)


def test_equals_direct_search(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "The", "OF", "é", "über", "x1", "b", "c", "d", "e"])
    items = [(i, ", ".join(word() for _ in range(rng.randrange(0, 16)))) for i in range(25)]
    items += [(99, None), (100, ""), (101, "unseen words only"), (102, items[3][1])]
    docs = [(i, " ".join(rng.choice(items)[1] or word() for _ in range(rng.randrange(0, 6)))) for i in range(50)]
    docs += [(60, None), (61, "..."), (61, docs[0][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as id", "2 as hit")
    found = find_contamination(frame, spark.createDataFrame(items, "item_id long, text string"), width=4)
    got = sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in found.collect()), key=str)
    assert got == brute_force(docs, items, 4)
    assert sum(r[2] for r in got) > 50


def test_near_matches_without_the_exact_phrase(spark):
    item = "alpha beta gamma delta epsilon"
    docs = spark.createDataFrame([(1, "beta alpha x gamma y delta epsilon"), (2, "alpha " + "x " * 40 + "beta gamma delta")],
                                 "doc_id long, text string")
    rows = find_contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_hit, r["items"], r.near_items) for r in rows} == {1: (0, [], ["7"]), 2: (0, [], [])}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    assert find_contamination(docs, items.limit(0)).first().n_hit == 0


def test_report_of_the_sample_tables(spark, small_dir):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items) for r in contamination_report(spark, small_dir).collect()), key=str)
    assert got == [(*r[:3], len(r[3])) for r in brute_force(docs, items, 10)]
