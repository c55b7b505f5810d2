"""Physical-plan properties: relational jobs stay in the JVM, filters and column
pruning reach the Parquet scan."""

import datetime as dt

import pytest

from marketlens.plans import corpus, market, panel


def plan_of(df) -> str:
    """The physical plan with scan metadata (filters, schema) written out in full."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize("job", [
    panel.block_summary, panel.news_price_panel, market.daily_bars, market.etf_daily_features,
    market.bar_quality_report, corpus.article_quality_report, corpus.corpus_summary,
], ids=lambda f: f.__name__)
def test_no_python_in_relational_jobs(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bar_filters_reach_the_scan(spark, small_dir):
    df = market.load_price_bars(spark, small_dir, symbols=["IVE"], start=dt.date(2025, 3, 10),
                                end=dt.date(2025, 3, 20), intervals=["60min"])
    scan = next(line for line in plan_of(df).splitlines() if "FileScan parquet" in line and "price_bars" in line)
    assert "GreaterThanOrEqual(ts," in scan and "LessThan(ts," in scan
    assert "EqualTo(symbol,IVE)" in scan and "EqualTo(bar_interval,60min)" in scan


def test_daily_sentiment_reads_three_columns(spark, small_dir):
    scan = next(line for line in plan_of(corpus.daily_sentiment(spark, small_dir)).splitlines()
                if "FileScan parquet" in line)
    assert "ReadSchema: struct<scrape_id:bigint,publish_date:date,sentiment:double>" in scan
    assert "IsNotNull(publish_date)" in scan
