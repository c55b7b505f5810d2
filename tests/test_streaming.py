"""Streaming jobs over landing folders the tests build: final results equal the
batch jobs, a replayed or restarted run adds nothing, late files still count."""

from pathlib import Path

import pytest

from marketlens.operators.bars import latest_bars, resample_4h
from marketlens.plans.corpus import daily_sentiment_frame
from marketlens.streaming import jobs
from marketlens.tables import read_table
from marketlens.sqlref import reference_sql
from tests.conftest import assert_same_rows, duck_for


def _land(spark, df, folder: Path, parts: int, by: str):
    from pyspark.sql import functions as F

    df.repartition(parts, F.to_date(by)).write.mode("append").parquet(str(folder))


@pytest.fixture()
def work(tmp_path):
    return tmp_path


def test_daily_sentiment_stream_restart(spark, small_dir, work):
    raw = read_table(spark, small_dir, "scraped_articles")
    a, b = raw.randomSplit([0.5, 0.5], seed=5)
    src = work / "src"
    _land(spark, a, src, 3, "scraped_at")
    out, ck = str(work / "out"), str(work / "ck")
    jobs.run_to_completion(jobs.run_daily_sentiment(spark, str(src), out, ck))
    # a second landing arrives later (late and re-delivered rows included); restart
    _land(spark, b.unionByName(a.limit(50)), src, 2, "scraped_at")
    jobs.run_to_completion(jobs.run_daily_sentiment(spark, str(src), out, ck))
    # and a restart with nothing new changes nothing
    jobs.run_to_completion(jobs.run_daily_sentiment(spark, str(src), out, ck))
    assert_same_rows(jobs.read_daily_sentiment(spark, out), daily_sentiment_frame(raw).toPandas(), ["date"])


def test_bar_blocks_stream_applies_corrections(spark, small_dir, work):
    bars = read_table(spark, small_dir, "price_bars")
    src = work / "src"
    _land(spark, bars, src, 4, "ingested_at")
    out, ck = str(work / "out"), str(work / "ck")
    jobs.run_to_completion(jobs.run_bar_blocks(spark, str(src), out, ck))
    expected = resample_4h(latest_bars(bars.where("bar_interval IN ('60min', '1min')"))).toPandas()
    assert_same_rows(jobs.read_bar_blocks(spark, out), expected, ["symbol", "bar_interval", "block_start"])


@pytest.mark.parametrize("job", ["block_counts", "dedupe_articles"])
def test_stopped_stream_goes_on_without_loss(spark, small_dir, work, monkeypatch, job):
    """Stop in the second batch after its rows are stored and before its result is."""
    run, read = getattr(jobs, f"run_{job}"), getattr(jobs, f"read_{job}")
    raw = read_table(spark, small_dir, "scraped_articles")
    src, out, ck = work / "src", str(work / "out"), str(work / "ck")
    _land(spark, raw, src, 3, "scraped_at")
    keep = jobs.keep_result

    def stop(result, path, batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped")
        keep(result, path, batch_id)

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "keep_result", stop)
        with pytest.raises(Exception, match="stopped"):
            jobs.run_to_completion(run(spark, str(src), out, ck))
    jobs.run_to_completion(run(spark, str(src), out, ck))
    expected = duck_for(small_dir).sql(reference_sql(f"stream_{job}")).df()
    assert_same_rows(read(spark, out), expected, ["block_start"] if job == "block_counts" else ["text"])


def test_large_article_tables_are_dealt_to_more_tasks(spark, small_dir, work, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 20)
    src, out = work / "src", str(work / "out")
    _land(spark, read_table(spark, small_dir, "scraped_articles"), src, 3, "scraped_at")
    jobs.run_to_completion(jobs.run_dedupe_articles(spark, str(src), out, str(work / "ck"), files_per_trigger=3))
    found = jobs.read_dedupe_articles(spark, out)
    assert_same_rows(found, duck_for(small_dir).sql(reference_sql("stream_dedupe_articles")).df(), ["text"])
    assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 60
