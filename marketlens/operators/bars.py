"""Vendor bar versioning and OHLCV roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.finance import bar_return
from marketlens.functions.timefns import floor_hours

BAR_VALUES = ["open", "high", "low", "close", "volume"]


def latest_bars(bars: DataFrame, keys: tuple[str, ...] = ("symbol", "bar_interval", "ts")) -> DataFrame:
    """One current version per bar key: the row with the latest ``ingested_at``.

    Rows equal in key and ``ingested_at`` are copies, so ``max_by`` is exact; it is
    a partial aggregate, so a bar re-sent many times is combined map-side.
    """
    latest = bars.groupBy(*keys).agg(
        F.max_by(F.struct(*BAR_VALUES, "ingested_at"), F.col("ingested_at")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in BAR_VALUES + ["ingested_at"]])


def ohlcv(bucket_cols: list, order_col: str = "ts") -> list:
    """Aggregates of one OHLCV bucket: first non-null open, last non-null close."""
    o, c = F.col("open"), F.col("close")
    return [
        F.min_by(o, F.when(o.isNotNull(), F.col(order_col))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by(c, F.when(c.isNotNull(), F.col(order_col))).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"),
    ]


def resample_4h(bars: DataFrame, by: tuple[str, ...] = ("symbol", "bar_interval")) -> DataFrame:
    """4-hour OHLCV per ``by`` and block with the same-block return."""
    blocked = bars.withColumn("block_start", floor_hours("ts"))
    out = blocked.groupBy(*by, "block_start").agg(*ohlcv([]))
    return out.withColumn("ret", bar_return("open", "close"))


def daily_rollup(bars: DataFrame) -> DataFrame:
    """Daily OHLCV per symbol."""
    return bars.withColumn("date", F.to_date("ts")).groupBy("symbol", "date").agg(*ohlcv([]))
