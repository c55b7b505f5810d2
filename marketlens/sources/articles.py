"""Scraper export: fixed-schema read, validation, quarantine and the clean stage table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.finance import nan_to_null
from marketlens.functions.timefns import combine_timestamp

_CONTENT_COLUMNS = [
    "article_text", "body_partial", "article_title", "source_title",
    "publish_date", "publish_time", "sentiment", "lang",
]


def distinct_scrapes(raw: DataFrame) -> DataFrame:
    """One row per ``scrape_id``: re-delivered rows are identical, so any copy will do.

    ``dropDuplicates`` on the id alone keeps a partial (map-side) aggregation, so a
    hot id never ships all its copies through the shuffle.
    """
    return raw.dropDuplicates(["scrape_id"])


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Add ``reject_reason``: ``blank row``, ``no text`` or null for a usable row."""
    blank = F.lit(True)
    for c in _CONTENT_COLUMNS:
        blank = blank & F.col(c).isNull()
    no_text = F.col("article_text").isNull() & F.col("body_partial").isNull()
    return raw.withColumn(
        "reject_reason",
        F.when(blank, F.lit("blank row")).when(no_text, F.lit("no text")),
    )


def clean_articles(scrapes: DataFrame) -> DataFrame:
    """Project usable scraped rows to the clean stage schema.

    ``text`` is the full body, else the teaser, unchanged; ``ts`` joins the
    publication date with the trimmed clock time; NaN sentiment becomes null.
    """
    return scrapes.select(
        "scrape_id",
        F.coalesce("article_text", "body_partial").alias("text"),
        F.col("article_title").alias("title"),
        "source_title",
        "publish_date",
        combine_timestamp("publish_date", "publish_time").alias("ts"),
        nan_to_null("sentiment").alias("sentiment"),
        "lang",
        "scraped_at",
    )


def timed_scrapes(raw: DataFrame) -> DataFrame:
    """Clean rows of all scrapes with a timestamp, those without any text included."""
    return clean_articles(distinct_scrapes(raw)).where(F.col("ts").isNotNull())


def ingest_scraped_articles(raw: DataFrame) -> DataFrame:
    """Clean rows of the scraper export, one per kept ``scrape_id``."""
    checked = with_reject_reason(distinct_scrapes(raw))
    return clean_articles(checked.where(F.col("reject_reason").isNull()))


def quarantined_articles(raw: DataFrame) -> DataFrame:
    """Rejected scrapes with their reason, for the quarantine table."""
    checked = with_reject_reason(distinct_scrapes(raw))
    return checked.where(F.col("reject_reason").isNotNull())


def write_ingested(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Land the clean table partitioned by publication date, and the quarantine."""
    (ingest_scraped_articles(raw).write.mode("overwrite")
     .partitionBy("publish_date").parquet(clean_path))
    quarantined_articles(raw).write.mode("overwrite").parquet(quarantine_path)
