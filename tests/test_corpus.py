"""Article-level jobs against their reference SQL, and approximate jobs against exact counts."""

import pytest

from marketlens.plans import corpus
from marketlens.sqlref import reference_sql
from tests.conftest import assert_same_rows

EXACT = [
    ("ingest_scraped_articles", ["scrape_id"]),
    ("daily_sentiment", ["date"]),
    ("article_quality_report", ["scrape_date"]),
    ("corpus_summary", []),
    ("article_minute_volume", ["minute", "category"]),
    ("word_count_histogram", ["centre"]),
    ("sentiment_histogram", ["centre"]),
    ("sentiment_category_counts", ["category"]),
    ("source_syndication", ["source_title"]),
]


@pytest.mark.parametrize("name,key", EXACT)
def test_matches_sql(spark, sf_dir, duck, name, key):
    got = getattr(corpus, name)(spark, sf_dir)
    assert_same_rows(got, duck.sql(reference_sql(name)).df(), key)


def test_approx_distinct_texts_within_bound(spark, sf_dir, duck):
    got = corpus.approx_daily_distinct_texts(spark, sf_dir).toPandas()
    got["publish_date"] = got.publish_date.astype("datetime64[us]")
    exact = duck.sql("""
        SELECT publish_date, source_title, count(*) AS n_rows, count(DISTINCT coalesce(article_text, body_partial)) AS n
        FROM (SELECT DISTINCT ON (scrape_id) * FROM scraped_articles)
        WHERE publish_date IS NOT NULL AND source_title IS NOT NULL AND coalesce(article_text, body_partial) IS NOT NULL
        GROUP BY ALL""").df()
    m = got.merge(exact, on=["publish_date", "source_title"], suffixes=("", "_e"))
    assert len(m) == len(got) == len(exact)
    assert (m.n_rows == m.n_rows_e).all()
    assert ((m.approx_texts - m.n).abs() <= 0.05 * m.n).all()


def test_approx_quantiles_rank_bound(spark, sf_dir, duck):
    got = corpus.approx_sentiment_quantiles(spark, sf_dir).toPandas()
    vals = duck.sql("""
        SELECT publish_date, sentiment AS s FROM (SELECT DISTINCT ON (scrape_id) * FROM scraped_articles)
        WHERE publish_date IS NOT NULL AND sentiment IS NOT NULL AND NOT isnan(sentiment)""").df()
    vals["publish_date"] = vals.publish_date.dt.date
    by_day = dict(tuple(vals.groupby("publish_date")))
    assert len(got) == len(by_day)
    for row in got.itertuples():
        s = by_day[row.publish_date].s
        n = len(s)
        assert row.n == n
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (s < v).sum() <= q * n + 0.01 * n
            assert (s <= v).sum() >= q * n - 0.01 * n
