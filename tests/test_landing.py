"""Landing jobs on small rows built here, odd rows included: quarantine reasons,
timestamp parsing, and an idempotent, restartable bar upsert."""

import datetime as dt
import math

from pyspark.sql import functions as F

from marketlens.plans import market
from marketlens.plans.market import merge_bars, upsert_into, write_price_bars
from marketlens.sources.articles import ingest_scraped_articles, quarantined_articles, write_ingested
from marketlens.tables import PRICE_BARS, SCRAPED_ARTICLES

D = dt.date(2025, 3, 3)
T0 = dt.datetime(2025, 3, 3, 12, 0)


def scrape_rows(spark):
    rows = [
        (1, "Body one", "teaser…", "T1", "Outlet A", D, "09:15:00", 0.2, "en", T0),
        (1, "Body one", "teaser…", "T1", "Outlet A", D, "09:15:00", 0.2, "en", T0),  # re-delivered copy
        (2, None, "<p>teaser only…", None, "Outlet B", D, " 10:05 ", float("nan"), "es", T0),
        (3, None, None, None, None, None, None, None, None, T0),  # all-blank row
        (4, None, None, "Title", "Outlet C", D, "11:00:00", 0.1, "fr", T0),  # no text at all
        (5, "  Body five  ", None, "T5", None, None, "12:00:00", None, "zh", T0),  # no date
        (6, "Body six", None, "T6", "Outlet A", D, "25:99", -0.3, "en", T0),  # unparseable time
    ]
    return spark.createDataFrame(rows, SCRAPED_ARTICLES)


def test_ingest_keeps_one_clean_row_per_scrape(spark):
    out = {r.scrape_id: r for r in ingest_scraped_articles(scrape_rows(spark)).collect()}
    assert sorted(out) == [1, 2, 5, 6]
    assert out[2].text == "<p>teaser only…" and out[2].sentiment is None
    assert out[2].ts == dt.datetime(2025, 3, 3, 10, 5)
    assert out[5].text == "  Body five  " and out[5].ts is None
    assert out[6].ts is None and math.isclose(out[6].sentiment, -0.3)
    assert out[1].ts == dt.datetime(2025, 3, 3, 9, 15)


def test_quarantine_reasons(spark, tmp_path):
    q = {r.scrape_id: r.reject_reason for r in quarantined_articles(scrape_rows(spark)).collect()}
    assert q == {3: "blank row", 4: "no text"}
    write_ingested(scrape_rows(spark), str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 4
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 2


def bar(sym, ts, close, ingested, interval="60min"):
    return (sym, interval, ts, 10.0, 11.0, 9.0, close, 100, ingested)


def test_upsert_is_idempotent_and_restartable(spark, tmp_path):
    t1, t2 = dt.datetime(2025, 3, 3, 10), dt.datetime(2025, 3, 4, 10)
    stored = spark.createDataFrame([bar("AAA", t1, 10.5, t1), bar("AAA", t2, 10.7, t2)], PRICE_BARS)
    batch = spark.createDataFrame([
        bar("AAA", t1, 10.6, t1 + dt.timedelta(days=2)),  # a late correction
        bar("AAA", t1, 10.6, t1 + dt.timedelta(days=2)),  # sent twice
        bar("BBB", t1, 5.0, t1 + dt.timedelta(hours=1)),  # a new key
    ], PRICE_BARS)
    path = str(tmp_path / "bars")
    write_price_bars(stored, path)
    upsert_into(path, batch)
    first = sorted(spark.read.parquet(path).drop("date").collect())
    upsert_into(path, batch)  # re-running the same batch changes nothing
    again = sorted(spark.read.parquet(path).drop("date").collect())
    assert first == again
    expected = sorted(merge_bars(stored, batch).collect())
    assert [tuple(r[c] for c in ("symbol", "ts", "close")) for r in first] == \
        [tuple(r[c] for c in ("symbol", "ts", "close")) for r in expected]
    assert {(r.symbol, r.close) for r in first} == {("AAA", 10.6), ("AAA", 10.7), ("BBB", 5.0)}
    untouched = spark.read.parquet(path).where(F.col("ts") == F.lit(t2)).collect()
    assert untouched[0].close == 10.7


def test_stopped_upsert_loses_no_bar(spark, tmp_path, monkeypatch):
    """Stop after the touched partition's old files are gone and before new ones arrive."""
    import shutil

    import pytest

    t1 = dt.datetime(2025, 3, 3, 10)
    stored = spark.createDataFrame([bar("AAA", t1, 10.5, t1), bar("CCC", t1, 7.0, t1)], PRICE_BARS)
    batch = spark.createDataFrame([bar("AAA", t1, 10.6, t1 + dt.timedelta(days=2))], PRICE_BARS)
    path = tmp_path / "bars"
    write_price_bars(stored, str(path))

    def stop(rows, target):
        for folder in path.glob("bar_interval=*/date=*"):
            shutil.rmtree(folder)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(market, "_replace_partitions", stop)
        with pytest.raises(RuntimeError):
            upsert_into(str(path), batch)
    # the table keeps a partition of another day, as a real one would
    other = spark.createDataFrame([bar("AAA", t1 - dt.timedelta(days=9), 1.0, t1)], PRICE_BARS)
    market._replace_partitions(other.withColumn("date", F.to_date("ts")), str(path))
    upsert_into(str(path), batch)
    assert {(r.symbol, r.close) for r in spark.read.parquet(str(path)).collect()} == {("AAA", 10.6), ("CCC", 7.0), ("AAA", 1.0)}
