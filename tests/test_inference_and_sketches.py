"""Inference jobs with the stand-in models, and the heavy-hitter sketch bound."""

import math

import numpy as np
from pyspark.sql import functions as F

from marketlens.inference import jobs
from marketlens.inference.models import HashingEncoder
from marketlens.operators.heavy_hitters import frequent_items
from marketlens.sqlref import reference_sql
from tests.conftest import assert_same_rows, duck_for


def test_prepare_articles_vectors(spark, small_dir):
    df = jobs.prepare_articles(spark, small_dir)
    rows = df.select("article_number", "text", "embedding").collect()
    assert all(len(r.embedding) == 768 for r in rows)
    norms = [float(np.linalg.norm(r.embedding)) for r in rows if r.text.strip()]
    assert all(math.isclose(n, 1.0, rel_tol=1e-5) or n == 0 for n in norms)
    assert sorted(r.article_number for r in rows) == list(range(1, len(rows) + 1))


def test_score_sentiment_probabilities(spark, small_dir):
    df = jobs.score_sentiment(spark, small_dir).toPandas()
    s = df.positive_prob + df.negative_prob + df.neutral_prob
    assert np.allclose(s[df.text.notna()], 1.0)
    assert df.text.isna().any() and np.allclose(s[df.text.isna()], 0.0)
    assert np.allclose(df.sentiment_score, df.positive_prob - df.negative_prob)


def test_softmax_of_missing_logits_is_zero(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), (None,)], "l array<double>")
    out = df.select(*jobs.softmax_scores(F.col("l"))).collect()
    assert math.isclose(sum(out[0][:3]), 1.0) and tuple(out[1]) == (0.0, 0.0, 0.0, 0.0)


def test_heavy_hitters_error_bound(spark):
    rng = np.random.default_rng(0)
    words = rng.zipf(1.3, 20000) % 500
    rows = [("en" if i % 3 else "fr", f"w{w}") for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, "lang string, word string").repartition(7)
    eps = 0.01
    got = {(r.lang, r.word): r.approx_n for r in frequent_items(df, "lang", "word", eps).collect()}
    import collections

    exact = collections.Counter(rows)
    totals = collections.Counter(lang for lang, _ in rows)
    for (lang, word), n in exact.items():
        est = got.get((lang, word), 0)
        assert est <= n and n - est <= eps * totals[lang]


def test_every_article_is_embedded(spark, small_dir, tmp_path):
    got = jobs.embed_all_articles(spark, small_dir)
    expected = duck_for(small_dir).sql(reference_sql("clean_scrapes")).df().drop(columns=["publish_date", "lang", "scraped_at"])
    assert_same_rows(got, expected, ["scrape_id"])
    rows = got.toPandas()
    encoder = HashingEncoder(max_length=512)
    for text, own in rows.groupby(rows["text"].fillna("")):
        assert np.allclose(np.stack(own["embedding"]), encoder([text]))
    other = jobs.embed_all_articles(spark, small_dir, batch_size=3).toPandas().set_index("scrape_id")["embedding"]
    assert np.allclose(np.stack(other[rows["scrape_id"]]), np.stack(rows["embedding"]))
    jobs.write_embedded_articles(got, f"{tmp_path}/articles")
    assert spark.read.parquet(f"{tmp_path}/articles").count() == len(rows)
