"""Article-level jobs over the scraper export: landing, validation and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.finance import centred_bin, centred_bin_by_scale, nan_to_null, sentiment_category
from marketlens.functions.text import word_count
from marketlens.functions.timefns import combine_timestamp, floor_minute
from marketlens.sources import articles as src
from marketlens.tables import read_table

# Approximate-aggregate settings: HyperLogLog++ relative deviation and the
# percentile sketch accuracy (1 / accuracy is the relative rank error).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scraped_articles")


def ingest_scraped_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of the scraper export, one per kept scrape."""
    return src.ingest_scraped_articles(_raw(spark, tables_dir))


def timed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested scrapes with a timestamp: the corpus of the minute study's profile."""
    return ingest_scraped_articles(spark, tables_dir).where(F.col("ts").isNotNull())


def daily_sentiment_frame(raw: DataFrame) -> DataFrame:
    """Per publication date, mean, sample deviation and count of scores; null
    statistics become 0 and dates without any score still appear."""
    # copies of a scrape are identical, so filtering first is exact and lets the
    # predicate reach the scan
    rows = src.distinct_scrapes(raw.where(F.col("publish_date").isNotNull())).select(
        F.col("publish_date").alias("date"), nan_to_null("sentiment").alias("s")
    )
    return rows.groupBy("date").agg(
        F.coalesce(F.avg("s"), F.lit(0.0)).alias("sentiment_mean"),
        F.coalesce(F.stddev_samp("s"), F.lit(0.0)).alias("sentiment_std"),
        F.count("s").alias("sentiment_count"),
    )


def daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sentiment_frame(_raw(spark, tables_dir))


def article_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape date: blank, repeated, textless, undated and unscored rows."""
    raw = _raw(spark, tables_dir).withColumn("scrape_date", F.to_date("scraped_at"))
    totals = raw.groupBy("scrape_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count_distinct("scrape_id")).alias("n_repeats"),
    )
    one = src.with_reject_reason(src.distinct_scrapes(raw)).withColumn(
        "ts", combine_timestamp("publish_date", "publish_time")
    )
    flags = one.groupBy("scrape_date").agg(
        F.count_if(F.col("reject_reason") == "blank row").alias("n_blank"),
        F.count_if(F.col("article_text").isNull() & F.col("body_partial").isNull()).alias("n_no_text"),
        F.count_if(F.col("article_text").isNull() & F.col("body_partial").isNotNull()).alias("n_partial_only"),
        F.count_if(F.col("article_title").isNull()).alias("n_no_title"),
        F.count_if(F.col("ts").isNull()).alias("n_no_ts"),
        F.count_if(F.isnan("sentiment")).alias("n_nan_sentiment"),
        F.count_if(F.col("sentiment").isNull()).alias("n_null_sentiment"),
        F.count_if(F.col("scraped_at") > F.col("ts") + F.expr("INTERVAL 1 DAY")).alias("n_late"),
    )
    return totals.join(flags, "scrape_date")


def _profile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timed_articles(spark, tables_dir).select(
        "scrape_id", "ts", "sentiment", word_count("text").alias("words"),
        sentiment_category("sentiment", null_as=None).alias("category"),
    )


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile: rows, distinct minutes, mean words, share per category."""
    rows = _profile_rows(spark, tables_dir)
    n = F.count(F.lit(1))

    def pct(cat: str):
        return F.bround(F.try_divide(F.count_if(F.col("category") == cat) * 100.0, n), 1)

    return rows.agg(
        n.alias("n_rows"),
        F.count_distinct(floor_minute("ts")).alias("n_minutes"),
        F.bround(F.avg("words"), 1).alias("mean_words"),
        pct("Positive").alias("pct_positive"),
        pct("Negative").alias("pct_negative"),
        pct("Neutral").alias("pct_neutral"),
    )


def article_minute_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per minute and sentiment category."""
    rows = _profile_rows(spark, tables_dir)
    return rows.groupBy(floor_minute("ts").alias("minute"), "category").agg(F.count(F.lit(1)).alias("n"))


def word_count_histogram(spark: SparkSession, tables_dir: str, width: int = 10) -> DataFrame:
    """Word counts in bins of ``width`` centred on its multiples, closed on the right."""
    rows = _profile_rows(spark, tables_dir).where(F.col("words").isNotNull())
    k = centred_bin("words", width)
    return rows.groupBy((k * float(width)).cast("double").alias("centre")).agg(F.count(F.lit(1)).alias("n"))


def sentiment_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment in bins of width 0.1 centred on multiples of 0.1, closed on the right."""
    rows = _profile_rows(spark, tables_dir).where(F.col("sentiment").isNotNull())
    k = centred_bin_by_scale("sentiment", 10)
    return rows.groupBy((k / 10.0).alias("centre")).agg(F.count(F.lit(1)).alias("n"))


def sentiment_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per sentiment category over the ingested rows."""
    rows = ingest_scraped_articles(spark, tables_dir).select(sentiment_category("sentiment").alias("category"))
    counts = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    # one row per category: an unpartitioned window over at most three rows
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("category", "n", F.bround(F.col("n") * 100.0 / total, 1).alias("pct"))


def _texts_with_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per scrape with an outlet and a text, keyed by a SHA-256 digest of the
    text so shuffles move 32 bytes instead of bodies of up to tens of kilobytes."""
    text = F.coalesce("article_text", "body_partial")
    # copies of a scrape are identical, so digests are taken before copies are removed
    rows = _raw(spark, tables_dir).where(F.col("source_title").isNotNull() & text.isNotNull())
    return src.distinct_scrapes(rows.select(
        "scrape_id", "source_title", "publish_date", F.sha2(text, 256).alias("text_key")))


def source_syndication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet: distinct texts carried and how many of them other outlets carried too."""
    rows = _texts_with_sources(spark, tables_dir)
    pairs = rows.select("text_key", "source_title").distinct()
    spread = pairs.groupBy("text_key").agg(F.count(F.lit(1)).alias("n_outlets"))
    per_outlet = pairs.join(spread, "text_key").groupBy("source_title").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.count_if(F.col("n_outlets") > 1).alias("n_shared"),
    )
    n_rows = rows.groupBy("source_title").agg(F.count(F.lit(1)).alias("n_rows"))
    return n_rows.join(per_outlet, "source_title").select(
        "source_title", "n_rows", "n_texts", "n_shared",
        (F.col("n_shared") / F.col("n_texts")).alias("shared_share"),
    )


def approx_daily_distinct_texts(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per publication date and outlet: exact rows and a HyperLogLog++ estimate of
    distinct texts, one pass with partial aggregation and no shuffle of texts."""
    rows = _texts_with_sources(spark, tables_dir).where(F.col("publish_date").isNotNull())
    return rows.groupBy("publish_date", "source_title").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("text_key", rsd).cast("double").alias("approx_texts"),
    )


def approx_sentiment_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per publication date: sketch-based quartiles and median of sentiment."""
    rows = src.distinct_scrapes(_raw(spark, tables_dir)).select(
        "publish_date", nan_to_null("sentiment").alias("s")
    ).where(F.col("publish_date").isNotNull() & F.col("s").isNotNull())
    q = F.percentile_approx("s", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("publish_date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "publish_date", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )
