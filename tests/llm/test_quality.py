"""The quality classifier on held-out documents and on odd rows."""

import numpy as np
import pyarrow as pa

from marketlens.llm.quality import FEATURES, fit, ngrams, quality_scores, score, train


def test_held_out_accuracy(spark, sf_dir):
    scored = quality_scores(spark, sf_dir).toPandas()
    assert len(scored) == spark.read.parquet(f"{sf_dir}/documents.parquet").count() and scored.score.between(0, 1).all()
    known = scored.merge(spark.read.parquet(f"{sf_dir}/labels.parquet").toPandas(), on="doc_id")
    unseen = known[known.held_out]
    assert 0.25 < scored.held_out.mean() < 0.42
    assert (unseen.predicted == unseen.quality).groupby(unseen.quality).mean().min() > 0.9


def test_ngrams_mark_repeated_words():
    runs = [g[g < 8].tolist() for g in ngrams(pa.array(["a b c", "a a b", "x x x x y y", None, "", "y"]))]
    assert runs == [[], [0], [0, 1, 2], [], [], []]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "fine text"), (None, None), (3, ""), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, "x"), (3, None, "x"), (None, 0, "x")], "doc_id long, quality int, text string")
    rows = score(docs, train(docs, labels)).collect()
    assert len(rows) == 4 and all(0.9 < r.score <= 1 for r in rows)
    empty = fit([], np.zeros(0))
    assert empty.scores([np.arange(5)])[0] == 0.5 and len(empty.weights) == FEATURES
