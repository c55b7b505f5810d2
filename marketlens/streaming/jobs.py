"""Incremental jobs over landing folders, with checkpointed progress.

Each micro-batch writes its rows and the results it changes to folders of its own,
named by the batch id; nothing that an earlier batch wrote is touched.  Readers take
each key's result from the latest batch that has it.  A batch that is replayed after a
stop replaces only its own folders, so no row is lost or counted twice, and late rows
update their own results whenever they arrive.  An output folder belongs to one
checkpoint folder: start a new one for a new checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.timefns import floor_hours
from marketlens.operators.bars import latest_bars, resample_4h
from marketlens.operators.dedupe import ARTICLE_COLUMNS, merge_copies
from marketlens.plans.corpus import daily_sentiment_frame
from marketlens.sources import articles as art_src
from marketlens.sources import news as news_src
from marketlens.tables import NEWS_RESPONSES, PRICE_BARS, SCRAPED_ARTICLES

#: Rows, with their texts, that a task takes of a large table at a time.
ROWS_PER_TASK = 100_000


def landing_stream(spark: SparkSession, source_dir: str, schema, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)


def touched_filter(batch: DataFrame, partition_cols: list[str]) -> Column:
    """Predicate selecting the store partitions a batch touches.

    Only the batch's distinct partition values (a few dates per batch) reach the
    driver; as a filter on partition columns they prune whole folders at listing.
    """
    values = batch.select(*partition_cols).distinct().collect()
    cond = F.lit(False)
    for row in values:
        one = F.lit(True)
        for c in partition_cols:
            v = row[c]
            one = one & (F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
        cond = cond | one
    return cond


def keep_rows(rows: DataFrame, store: str, batch_id: int, by: list[str]) -> DataFrame | None:
    """Write a batch's rows and return the rows of all batches in the partitions it
    touches, re-delivered ones included; ``None`` if the batch has no rows."""
    spark = rows.sparkSession
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    touched = touched_filter(rows, by)
    empty = rows.isEmpty()
    if not empty:
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{store}/batch={batch_id}")
    rows.unpersist()
    return None if empty else spark.read.parquet(store).where(touched).drop("batch")


def spread(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as their number asks for, if those are
    more than the session's shuffle partitions."""
    parts = 1 + rows.count() // ROWS_PER_TASK
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys) if parts > usual else rows


def keep_result(result: DataFrame, path: str, batch_id: int) -> None:
    result.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def current_result(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Each key's row from the latest batch that wrote it."""
    rows = spark.read.parquet(path)
    latest = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return spread(rows, [*keys, "batch"]).join(latest, [*keys, "batch"], "left_semi")


def _start(stream: DataFrame, fn, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- block counts

def run_block_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Per 4-hour block: distinct scrapes, distinct texts and mean sentiment."""
    store, result = f"{out_dir}/rows", f"{out_dir}/result"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        rows = art_src.ingest_scraped_articles(batch).where(F.col("ts").isNotNull()).select(
            "scrape_id", F.sha2("text", 256).alias("text_key"), "sentiment",
            floor_hours("ts").alias("block_start"), F.to_date("ts").alias("date"))
        current = keep_rows(rows, store, batch_id, ["date"])
        if current is None:
            return
        keep_result(current.dropDuplicates(["scrape_id"]).groupBy("block_start").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("text_key").alias("n_texts"),
            F.avg("sentiment").alias("mean_sentiment")), result, batch_id)

    return _start(landing_stream(spark, source_dir, SCRAPED_ARTICLES, files_per_trigger), batch_fn, checkpoint_dir, available_now)


def read_block_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_result(spark, f"{out_dir}/result", ["block_start"]).select(
        "block_start", "n_rows", "n_texts", "mean_sentiment")


# ---------------------------------------------------------------- bar blocks

def run_bar_blocks(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """4-hour OHLCV per symbol and interval; a correction replaces its bar's earlier version."""
    store, result = f"{out_dir}/bars", f"{out_dir}/result"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        bars = batch.where(F.col("bar_interval").isin("60min", "1min")).withColumn("date", F.to_date("ts"))
        current = keep_rows(bars, store, batch_id, ["bar_interval", "date"])
        if current is not None:
            keep_result(resample_4h(latest_bars(current)), result, batch_id)

    return _start(landing_stream(spark, source_dir, PRICE_BARS, files_per_trigger), batch_fn, checkpoint_dir, available_now)


def read_bar_blocks(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_result(spark, f"{out_dir}/result", ["symbol", "bar_interval", "block_start"]).select(
        "symbol", "bar_interval", "block_start", "open", "high", "low", "close", "volume", "n_bars", "ret")


# ---------------------------------------------------------------- daily sentiment

def run_daily_sentiment(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Daily mean, sample deviation and count of sentiment, re-delivered rows once."""
    store, result = f"{out_dir}/rows", f"{out_dir}/result"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("publish_date").isNotNull()).select("scrape_id", "publish_date", "sentiment")
        current = keep_rows(rows, store, batch_id, ["publish_date"])
        if current is not None:
            keep_result(daily_sentiment_frame(current), result, batch_id)

    return _start(landing_stream(spark, source_dir, SCRAPED_ARTICLES, files_per_trigger), batch_fn, checkpoint_dir, available_now)


def read_daily_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_result(spark, f"{out_dir}/result", ["date"]).select("date", "sentiment_mean", "sentiment_std", "sentiment_count")


# ---------------------------------------------------------------- deduplicated articles

def run_dedupe_articles(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """One row per exact text, upserted by text as copies keep arriving.

    Stored rows hold a digest in place of the text.  A batch rebuilds only the articles
    whose texts it carries, and takes those texts from its own rows.
    """
    store, result = f"{out_dir}/rows", f"{out_dir}/result"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("text", F.coalesce("article_text", "body_partial")).where(F.col("text").isNotNull())
        batch = batch.withColumn("text_key", F.sha2("text", 256)).persist(StorageLevel.MEMORY_AND_DISK)
        batch.select("text_key", "scrape_id", "scraped_at", "publish_date", "publish_time", "article_title",
                     "source_title", "sentiment").write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
        texts = spread(batch.select("text_key", "text"), ["text_key"]).dropDuplicates(["text_key"])
        rows = spark.read.parquet(store).join(texts.select("text_key"), "text_key", "left_semi")
        # articles are told apart by digest here; the text itself is joined back after
        rows = rows.withColumn("article_text", F.col("text_key")).withColumn("body_partial", F.lit(None).cast("string"))
        columns = [c for c in ARTICLE_COLUMNS if c != "text"]
        articles = merge_copies(rows, ["text_key", *columns], {"text_key": lambda key: key})
        keep_result(articles.join(texts, "text_key"), result, batch_id)
        batch.unpersist()

    return _start(landing_stream(spark, source_dir, SCRAPED_ARTICLES, files_per_trigger), batch_fn, checkpoint_dir, available_now)


def read_dedupe_articles(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_result(spark, f"{out_dir}/result", ["text_key"]).select(
        "text", "ts", "publish_date", "publish_time", "title", "sources", "sentiment")


# ---------------------------------------------------------------- parsed news

def run_parse_news(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Flatten responses into article rows as they land; unparseable bodies go to a
    quarantine.  Output is addressed by batch id, so a replayed batch replaces its
    own files instead of adding duplicates."""

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        parsed = news_src.with_parsed_payload(batch)
        arts = news_src.flatten_articles(parsed)
        arts.write.mode("overwrite").parquet(f"{out_dir}/articles/batch={batch_id}")
        bad = parsed.where(F.col("payload").isNotNull() & ~F.col("valid_json")).select(
            "response_id", "lang", "requested_at", "http_status", "payload",
            F.lit("unparseable payload").alias("reason"))
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")

    return _start(landing_stream(spark, source_dir, NEWS_RESPONSES, files_per_trigger), batch_fn, checkpoint_dir, available_now)


def read_parsed_news(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/articles").select(*news_src.ARTICLE_COLUMNS)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to drain its source; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
