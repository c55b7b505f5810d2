"""Explicit schemas of the landed tables and one reader for all of them.

Reading with a fixed schema keeps a job stable when a landed file drifts
(a column added upstream is ignored; a missing column fails early).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCRAPED_ARTICLES = T.StructType([
    T.StructField("scrape_id", T.LongType()),
    T.StructField("article_text", T.StringType()),
    T.StructField("body_partial", T.StringType()),
    T.StructField("article_title", T.StringType()),
    T.StructField("source_title", T.StringType()),
    T.StructField("publish_date", T.DateType()),
    T.StructField("publish_time", T.StringType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("lang", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

PRICE_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

ARTICLE_VECTORS = T.StructType([
    T.StructField("scrape_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

LISTINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("security_name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("sector_id", T.IntegerType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

SECTORS = T.StructType([
    T.StructField("sector_id", T.IntegerType()),
    T.StructField("sector_name", T.StringType()),
    T.StructField("fund_symbol", T.StringType()),
])

NEWS_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

TRANSCRIPT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "scraped_articles": SCRAPED_ARTICLES,
    "price_bars": PRICE_BARS,
    "minute_bars": PRICE_BARS,
    "article_vectors": ARTICLE_VECTORS,
    "listings": LISTINGS,
    "sectors": SECTORS,
    "news_responses": NEWS_RESPONSES,
    "transcript_files": TRANSCRIPT_FILES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its explicit schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
