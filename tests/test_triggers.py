"""Trigger tracing with a given top feature per symbol, against a pandas brute force."""

import numpy as np

from marketlens.plans import studies
from marketlens.sqlref import reference_sql
from tests.conftest import duck_for
from tests.test_lag_features import shares


def test_explain_triggers_brute_force(spark, small_dir):
    grid = duck_for(small_dir).sql(reference_sql("article_grid")).df()
    grid = grid.sort_values(["block_start", "article_number"]).reset_index(drop=True)
    vec = np.array([shares(t) for t in grid.text])
    lag = np.vstack([np.zeros((1, 16)), vec[:-1]])
    X = np.hstack([vec, lag])
    chosen = {"IVE": "vec_3", "ZCA": "vec_2_lag1"}
    top = spark.createDataFrame(list(chosen.items()), "symbol string, top_feature string")
    got = studies.explain_triggers(spark, small_dir, top).toPandas()
    symbols = set(got.symbol)
    assert symbols == set(chosen)
    expected = set()
    for sym in symbols:
        j = studies.LASSO_FEATURES.index(chosen[sym])
        order = sorted(range(len(grid)), key=lambda i: (-X[i, j], grid.block_start[i], grid.article_number[i]))
        blocks = {grid.block_start[i] for i in order[:5]}
        for i in range(len(grid)):
            if grid.block_start[i] in blocks and grid.article_number[i] > 0:
                s = grid.sentiment[i]
                cat = "Positive" if s == s and s is not None and s > 0.05 else (
                    "Negative" if s == s and s is not None and s < -0.05 else "Neutral")
                expected.add((sym, str(grid.block_start[i]), int(grid.article_number[i]), cat))
    got_set = {(r.symbol, str(r.block_start), int(r.article_number), r.sentiment_category) for r in got.itertuples()}
    assert got_set == expected and len(got) == len(got_set)


def test_words_and_sentiment_of_triggers(spark):
    rows = [("A", 1, "Gold, gold 2024 and the rally!", 0.31, "Positive"),
            ("A", 1, "Gold, gold 2024 and the rally!", 0.31, "Positive"),  # its block was hit twice
            ("A", 2, "Rally in oil", -0.25, "Negative"),
            ("B", 1, None, None, "Neutral")]
    df = spark.createDataFrame(rows, "symbol string, article_number long, text string, sentiment double, sentiment_category string")
    words = [(r.symbol, r.word, r.n, r["rank"]) for r in studies.top_words(df).orderBy("rank").collect()]
    assert words == [("A", "gold", 2, 1), ("A", "rally", 2, 2)]
    mix = {(r.symbol, r.kind, r.bucket): r.n for r in studies.sentiment_mix(df).collect()}
    assert mix == {("A", "category", "Positive"): 2, ("A", "category", "Negative"): 1, ("B", "category", "Neutral"): 1,
                   ("A", "bin", "0.3"): 2, ("A", "bin", "-0.3"): 1}


def test_summaries_of_a_feature_serve_all_its_symbols(spark, small_dir):
    top = spark.createDataFrame([("IVE", "vec_3"), ("ZCA", "vec_3"), ("none", None)], "symbol string, top_feature string")
    triggers = studies.find_triggers(spark, small_dir, top)
    assert triggers.articles.select("feature").distinct().count() == 1  # one copy for both symbols
    rows = triggers.per_symbol(triggers.articles)
    for summary in (studies.top_words, studies.sentiment_mix):
        got = sorted(map(tuple, triggers.summarised(summary).collect()), key=str)
        assert got == sorted(map(tuple, summary(rows).collect()), key=str) and {r[0] for r in got} == {"IVE", "ZCA"}
