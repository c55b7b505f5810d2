"""File sources and sinks: headered CSV in and out, and partitioned stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered UTF-8 CSV with quoted multi-line fields; empty fields are null.

    All-blank lines come back as rows of nulls, as exports write them; callers
    drop them with their own validation.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("encoding", "UTF-8").csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV without an index column, overwriting."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Save a stage or result table as Parquet, overwriting, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Vendor column names of OHLCV fields, mapped to the bar schema's names.
VENDOR_COLUMNS = {
    "1. open": "open", "2. high": "high", "3. low": "low", "4. close": "close", "5. volume": "volume",
    "Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume",
}


def normalise_vendor_bars(df: DataFrame, symbol: str | None = None, ts_col: str = "ts",
                          column_map: dict[str, str] | None = None) -> DataFrame:
    """Rename vendor OHLCV columns to ``open, high, low, close, volume`` with bar
    types; a literal ``symbol`` is added when the frame holds one ticker."""
    mapping = column_map or VENDOR_COLUMNS
    cols = [F.col(f"`{src}`").alias(dst) for src, dst in mapping.items() if src in df.columns]
    out = df.select(F.col(ts_col).cast("timestamp_ntz").alias("ts"), *cols)
    for c in ("open", "high", "low", "close"):
        if c in out.columns:
            out = out.withColumn(c, F.col(c).try_cast("double"))
    if "volume" in out.columns:
        out = out.withColumn("volume", F.col("volume").try_cast("double").cast("long"))
    if symbol is not None:
        out = out.withColumn("symbol", F.lit(symbol))
    return out


def resolve_sentiment_columns(df: DataFrame) -> tuple[str, str]:
    """The date and score columns of a sentiment export: the date is ``Publish date``
    when present, else the first name containing ``date``; the score is the first
    name containing ``sentiment`` (both case-insensitive)."""
    names = df.columns
    date = "Publish date" if "Publish date" in names else next((c for c in names if "date" in c.lower()), None)
    score = next((c for c in names if "sentiment" in c.lower()), None)
    if date is None or score is None:
        raise ValueError(f"no date or sentiment column among {names}")
    return date, score
