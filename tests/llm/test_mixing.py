"""Source weights meet their targets, and drawn tokens meet the weights."""

import numpy as np
import pytest

from marketlens.llm import mixing
from marketlens.llm.mixing import find_mix, mix_sources


def entropy(weights):
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


def test_bisection():
    tokens = np.array([900.0, 50, 30, 20])
    assert find_mix(tokens, 1000, 0.1, 9).exponent == 1
    assert entropy(find_mix(tokens, 1000, 0.9, 99).weights) == pytest.approx(0.9)
    limited = find_mix(tokens, 1000, 0.9, 3)
    assert (limited.weights * 1000 / tokens).max() == pytest.approx(3)


def test_drawn_tokens(spark):
    rows = [(i, "word " * (1 + i % 9), "big" if i % 10 else ("small" if i % 20 else None), i) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rest int")
    drawn = mix_sources(docs, budget=1.5, entropy=0.8, max_passes=5).toPandas()
    size = lambda df: df.text.str.split().str.len().groupby(df.source.fillna("-")).sum()
    tokens = size(docs.toPandas())
    mix = find_mix(tokens.to_numpy(float), 1.5 * tokens.sum(), 0.8, 5)
    assert np.abs(size(drawn) - mix.weights * 1.5 * tokens.sum()).max() <= 10
    counts = drawn.groupby("doc_id").size().groupby(drawn.drop_duplicates("doc_id").set_index("doc_id").source.fillna("-")).agg(["min", "max"])
    assert (counts["max"] - counts["min"] <= 1).all() and not drawn.duplicated(["doc_id", "mix_pass"]).any()


def test_passes_permute_blocks_of_one_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 1600)
    rows = [(i, "word " * 5, "ab"[i % 2]) for i in range(2000)]
    drawn = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), budget=2.0).toPandas()
    drawn["run"] = drawn.mix_order // 2**32
    orders = []
    for _, one in drawn.groupby("mix_pass"):
        runs = one.sort_values("mix_order").groupby("run", sort=True)
        assert (runs.source.nunique() == 1).all()
        orders.append([frozenset(ids) for _, ids in runs.doc_id])
    assert len(orders) == 2 and 50 < len(orders[0]) < 200
    assert set(orders[0]) == set(orders[1]) and orders[0] != orders[1]


def test_columns_of_maps(spark):
    docs = spark.createDataFrame([(1, "a b", "x", {"k": 1}), (2, "c", "x", None)], "doc_id long, text string, source string, tags map<string,int>")
    assert sorted(r.doc_id for r in mix_sources(docs).collect()) == [1, 2]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    assert sorted(r.doc_id for r in mix_sources(docs).collect()) == [1, 2]
    assert mix_sources(docs.limit(0)).count() == 0
