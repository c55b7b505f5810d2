"""Market-data jobs: landing and validating bars, roll-ups, aligned frames, the
daily study's features and the minute panel."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.finance import bar_return, safe_ratio
from marketlens.functions.timefns import floor_hours, floor_minute
from marketlens.operators.asof import asof_join_days
from marketlens.operators.bars import BAR_VALUES, daily_rollup, latest_bars, resample_4h
from marketlens.operators.dedupe import merge_copies
from marketlens.operators.grid import block_calendar
from marketlens.operators.reshape import bars_to_long as wide_to_long
from marketlens.operators.reshape import bars_to_wide as long_to_wide
from marketlens.plans.corpus import daily_sentiment_frame
from marketlens.session import delete_folder, finished_folders
from marketlens.sources.articles import timed_scrapes
from marketlens.tables import read_table

ETF_FEATURES = [
    "sentiment_mean", "sentiment_std", "sentiment_count", "price_range", "price_change",
    "ma_3", "volatility_3", "volume_change_3", "sentiment_ma_3", "sentiment_volatility_3",
    "ma_5", "volatility_5", "volume_change_5", "sentiment_ma_5", "sentiment_volatility_5",
    "sentiment_momentum", "sentiment_price_impact",
]
TRAIN_SHARE = 0.7
MIN_SPLIT_ROWS = 5
UPSERT_CUTOFF = dt.datetime(2025, 4, 1)


def wall_clock(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of session and process time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_bars")


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


# ---------------------------------------------------------------- landing

def load_price_bars(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None,
                    start: dt.date | None = None, end: dt.date | None = None,
                    intervals: list[str] | None = None) -> DataFrame:
    """Current version of every bar of ``symbols`` with ``start <= ts < end``.

    Symbol, interval and time filters reach the Parquet scan; by default the
    symbols are those in ``listings`` (a semi join against the small dimension).
    """
    bars = _bars(spark, tables_dir)
    if start is not None:
        bars = bars.where(F.col("ts") >= wall_clock(dt.datetime.combine(start, dt.time())))
    if end is not None:
        bars = bars.where(F.col("ts") < wall_clock(dt.datetime.combine(end, dt.time())))
    if intervals is not None:
        bars = bars.where(F.col("bar_interval").isin(list(intervals)))
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    else:
        listed = _listings(spark, tables_dir).select("symbol")
        bars = bars.join(listed, "symbol", "left_semi")
    return latest_bars(bars)


def write_price_bars(bars: DataFrame, path: str) -> None:
    """Land bars partitioned by interval and date, overwriting."""
    (bars.withColumn("date", F.to_date("ts")).write.mode("overwrite")
     .partitionBy("bar_interval", "date").parquet(path))


def merge_bars(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: the latest version of every key present in either side.

    Idempotent (merging the same batch again changes nothing) because the result
    depends only on the set of versions, never on arrival order.
    """
    cols = ["symbol", "bar_interval", "ts", *BAR_VALUES, "ingested_at"]
    return latest_bars(stored.select(*cols).unionByName(batch.select(*cols)))


def upsert_price_bars(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Stored table (versions before ``cutoff``) merged with the later batch."""
    bars = _bars(spark, tables_dir)
    stamp = wall_clock(cutoff)
    stored = latest_bars(bars.where(F.col("ingested_at") < stamp))
    batch = bars.where(F.col("ingested_at") >= stamp)
    return merge_bars(stored, batch)


def _replace_partitions(rows: DataFrame, path: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bar_interval", "date").parquet(path))


def upsert_into(stored_path: str, batch: DataFrame) -> None:
    """Merge ``batch`` into the bar table at ``stored_path`` (written by
    ``write_price_bars``), rewriting only the (interval, date) partitions it touches.

    The merged partitions are first written whole to a ``_merge-*`` folder inside the
    table, which readers skip.  A run that stops while partitions are being replaced
    leaves that folder behind, and the next run merges it again, so no stored bar is
    lost.  A run deletes its own folder at the end; one left by a stopped run may be
    deleted by hand after any later run has succeeded.
    """
    spark = batch.sparkSession
    columns = ["symbol", "bar_interval", "ts", *BAR_VALUES, "ingested_at"]
    batch = batch.select(*columns)
    for left in finished_folders(spark, f"{stored_path}/_merge-*"):
        batch = batch.unionByName(spark.read.parquet(left).select(*columns))
    batch = batch.withColumn("date", F.to_date("ts"))
    touched = batch.select("bar_interval", "date").distinct()
    stored = spark.read.parquet(stored_path).join(touched, ["bar_interval", "date"], "left_semi")
    merge_folder = f"{stored_path}/_merge-{uuid.uuid4().hex}"
    merge_bars(stored, batch).withColumn("date", F.to_date("ts")).write.parquet(merge_folder)
    _replace_partitions(spark.read.parquet(merge_folder), stored_path)
    delete_folder(spark, merge_folder)


# ---------------------------------------------------------------- validation

def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and interval: repeats, corrections, gaps in values, inconsistent
    ranges and late arrivals."""
    bars = _bars(spark, tables_dir)
    keys = ["symbol", "bar_interval", "ts"]
    versions = bars.groupBy(*keys, *BAR_VALUES, "ingested_at").agg(F.count(F.lit(1)).alias("_copies"))
    per_bar = versions.groupBy(*keys).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.max_by(F.struct(*BAR_VALUES, "ingested_at"), F.col("ingested_at")).alias("_v"),
    )
    o, h, lo, c = (F.col(f"_v.{x}") for x in ("open", "high", "low", "close"))
    inconsistent = (h < F.greatest(o, c)) | (lo > F.least(o, c)) | (h < lo)
    return per_bar.groupBy("symbol", "bar_interval").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_bars"),
        (F.sum("_rows") - F.sum("_versions")).cast("long").alias("n_repeats"),
        F.count_if(F.col("_versions") > 1).alias("n_corrected"),
        F.count_if(o.isNull()).alias("n_null_open"),
        F.count_if(c.isNull()).alias("n_null_close"),
        F.count_if(F.col("_v.volume").isNull()).alias("n_null_volume"),
        F.count_if(o == 0).alias("n_zero_open"),
        F.count_if(inconsistent).alias("n_inconsistent"),
        F.count_if(F.col("_v.ingested_at") > F.col("ts") + F.expr("INTERVAL 1 DAY")).alias("n_late"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


# ---------------------------------------------------------------- roll-ups

def resample_bars_4h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """4-hour OHLCV per symbol and interval from the current 60min and 1min bars."""
    bars = _bars(spark, tables_dir).where(F.col("bar_interval").isin("60min", "1min"))
    return resample_4h(latest_bars(bars)).select(
        "symbol", "bar_interval", "block_start", "open", "high", "low", "close", "volume", "n_bars", "ret"
    )


def study_bars(bars: DataFrame) -> DataFrame:
    """A symbol's current 60min bars if it has any, else its daily bars."""
    current = latest_bars(bars.where(F.col("bar_interval").isin("60min", "1day")))
    hourly_symbols = current.where(F.col("bar_interval") == "60min").select("symbol").distinct()
    hourly = current.where(F.col("bar_interval") == "60min")
    daily = current.where(F.col("bar_interval") == "1day").join(hourly_symbols, "symbol", "left_anti")
    return hourly.unionByName(daily)


def daily_bars_frame(bars: DataFrame) -> DataFrame:
    """Daily OHLCV with the forward-filled close-to-close return."""
    daily = daily_rollup(study_bars(bars)).drop("n_bars")
    w = Window.partitionBy("symbol").orderBy("date")
    filled = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    daily = daily.withColumn("_c", filled)
    prev = F.lag("_c").over(w)
    ret = F.when(prev.isNull() | F.col("_c").isNull() | (prev == 0) | (F.col("_c") == 0), F.lit(0.0)).otherwise(
        F.col("_c") / prev - 1
    )
    return daily.withColumn("ret", ret).withColumn("direction", (F.col("ret") > 0).cast("int")).drop("_c")


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_bars_frame(_bars(spark, tables_dir)).select(
        "symbol", "date", "open", "high", "low", "close", "volume", "ret", "direction"
    )


def asof_frame(bars: DataFrame, raw_articles: DataFrame, tolerance_days: int = 1) -> DataFrame:
    left = daily_bars_frame(bars)
    right = daily_sentiment_frame(raw_articles).withColumnRenamed("date", "sentiment_date")
    return asof_join_days(left, right, "date", "sentiment_date", tolerance_days)


def asof_sentiment(spark: SparkSession, tables_dir: str, tolerance_days: int = 1) -> DataFrame:
    """Each daily price row with the latest daily sentiment at most ``tolerance`` days old."""
    out = asof_frame(_bars(spark, tables_dir), read_table(spark, tables_dir, "scraped_articles"), tolerance_days)
    return out.select("symbol", "date", "close", "ret", "direction", "sentiment_date",
                      "sentiment_mean", "sentiment_std", "sentiment_count")


def _rolling(col: str, w: int, fn) -> Column:
    win = Window.partitionBy("symbol").orderBy("date").rowsBetween(1 - w, 0)
    return F.when(F.count(F.lit(1)).over(win) == w, fn(col).over(win))


def etf_features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """17 daily features per fund from prices and as-of sentiment; nulls become 0."""
    joined = asof_frame(_bars(spark, tables_dir), read_table(spark, tables_dir, "scraped_articles"))
    etfs = _listings(spark, tables_dir).where(F.col("asset_class") == "etf").select("symbol")
    rows = joined.join(etfs, "symbol", "left_semi")
    w = Window.partitionBy("symbol").orderBy("date")
    price_range = safe_ratio(F.col("high") - F.col("low"), F.col("open"))
    feats = {
        "price_range": price_range,
        "price_change": bar_return("open", "close"),
    }
    for k in (3, 5):
        feats[f"ma_{k}"] = _rolling("close", k, F.avg)
        feats[f"volatility_{k}"] = _rolling("ret", k, F.stddev_samp)
        feats[f"volume_change_{k}"] = safe_ratio(F.col("volume").cast("double"), _rolling("volume", k, F.avg))
        feats[f"sentiment_ma_{k}"] = _rolling("sentiment_mean", k, F.avg)
        feats[f"sentiment_volatility_{k}"] = _rolling("sentiment_mean", k, F.stddev_samp)
    feats["sentiment_momentum"] = F.col("sentiment_mean") - F.lag("sentiment_mean").over(w)
    feats["sentiment_price_impact"] = F.col("sentiment_mean") * price_range
    out = rows.select("symbol", "date", "direction", "sentiment_mean", "sentiment_std", "sentiment_count",
                      *[v.alias(k) for k, v in feats.items()])
    fill = {c: 0.0 for c in ETF_FEATURES if c != "sentiment_count"}
    return out.fillna(fill).fillna(0, subset=["sentiment_count"]).select("symbol", "date", "direction", *ETF_FEATURES)


def etf_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return etf_features_frame(spark, tables_dir)


def time_split(df: DataFrame, train_share: float = TRAIN_SHARE, min_rows: int = MIN_SPLIT_ROWS) -> DataFrame:
    """The first ``floor(n * share)`` rows of each symbol in date order train,
    the rest test; symbols with fewer than ``min_rows`` rows are skipped."""
    w = Window.partitionBy("symbol")
    ordered = Window.partitionBy("symbol").orderBy("date")
    n = F.count(F.lit(1)).over(w)
    cut = F.floor(n.cast("double") * F.lit(float(train_share)))
    out = df.withColumn("_n", n).withColumn("_r", F.row_number().over(ordered))
    out = out.where(F.col("_n") >= min_rows)
    return out.withColumn("split", F.when(F.col("_r") <= cut, F.lit("train")).otherwise(F.lit("test"))).drop("_n", "_r")


def robust_scale(df: DataFrame, features: list[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """``(x - median) / IQR`` per symbol with statistics from training rows only;
    an IQR of 0 becomes 1.  ``exact`` uses interpolated percentiles, otherwise the
    sketch-based ``percentile_approx`` for tables too large to sort per group."""
    probs = [0.25, 0.5, 0.75]
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        q = F.percentile(x, probs) if exact else F.percentile_approx(x, probs, accuracy)
        aggs.append(q.alias(f"_q_{f}"))
    stats = df.where(F.col("split") == "train").groupBy("symbol").agg(*aggs)
    joined = df.join(stats, "symbol")
    scaled = []
    for f in features:
        q = F.col(f"_q_{f}")
        iqr = q[2] - q[0]
        scaled.append((F.col(f).cast("double") - q[1]) / F.when(iqr == 0, F.lit(1.0)).otherwise(iqr))
    return joined.select("symbol", "date", "split", "direction", F.array(*scaled).alias("features"))


def etf_split_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-ordered split of the daily features with exact robust scaling."""
    return robust_scale(time_split(etf_features_frame(spark, tables_dir)), ETF_FEATURES, exact=True)


def approx_robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``etf_split_scale`` with sketch-based medians and quartiles."""
    return robust_scale(time_split(etf_features_frame(spark, tables_dir)), ETF_FEATURES, exact=False)


# ---------------------------------------------------------------- aligned frames

def company_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars of all equities on one shared timestamp axis, gaps kept.

    The axis (distinct bar hours) and the equity list are both dimensions; their
    product is the result's row count, and bars attach by an equi-join.
    """
    equities = _listings(spark, tables_dir).where(F.col("asset_class") == "equity").select("symbol")
    bars = _bars(spark, tables_dir).where(F.col("bar_interval") == "60min").join(
        equities, "symbol", "left_semi")
    current = latest_bars(bars, ("symbol", "ts"))
    axis = current.select("ts").distinct()
    symbols = current.select("symbol").distinct()
    frame = axis.crossJoin(symbols)
    return frame.join(current.withColumn("present", F.lit(True)), ["ts", "symbol"], "left").select(
        "ts", "symbol", "open", "high", "low", "close", "volume",
        F.coalesce("present", F.lit(False)).alias("present"),
    )


def _names(df: DataFrame, col: str) -> list[str]:
    """Distinct values of a dimension column (a symbol or index list, never fact rows)."""
    return sorted(r[0] for r in df.select(col).distinct().collect())


def company_hourly_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide hourly frame: one row per ts, ``{symbol}_{open,high,low,close,volume}``."""
    long = company_hourly_bars(spark, tables_dir).where("present")
    equities = _listings(spark, tables_dir).where(F.col("asset_class") == "equity")
    return long_to_wide(long, "ts", "symbol", _names(equities, "symbol"))


def write_wide(wide: DataFrame, path: str) -> None:
    """Store a wide price frame (hourly equities or daily indices), overwriting."""
    wide.write.mode("overwrite").parquet(path)


def bars_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_hourly_wide(spark, tables_dir)


def bars_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide hourly frame turned back into one row per (ts, symbol)."""
    return wide_to_long(company_hourly_wide(spark, tables_dir), "ts")


def world_index_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily index bars under display names on the union of their trading days."""
    indices = _listings(spark, tables_dir).where(F.col("asset_class") == "index").select("symbol", "index_name")
    bars = _bars(spark, tables_dir).where(F.col("bar_interval") == "1day").join(
        indices.select("symbol"), "symbol", "left_semi")
    current = latest_bars(bars, ("symbol", "ts")).withColumn("date", F.to_date("ts"))
    axis = current.select("date").distinct()
    frame = axis.crossJoin(indices)
    return frame.join(current.withColumn("present", F.lit(True)), ["date", "symbol"], "left").select(
        "date", "index_name", "open", "high", "low", "close", "volume",
        F.coalesce("present", F.lit(False)).alias("present"),
    )


def world_index_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide daily index frame with ``{name}_{Open,High,Low,Close,Volume}`` columns."""
    long = world_index_bars(spark, tables_dir).where("present")
    names = _names(_listings(spark, tables_dir).where(F.col("asset_class") == "index"), "index_name")
    return long_to_wide(long, "date", "index_name", names, suffixes=["Open", "High", "Low", "Close", "Volume"])


def sector_return_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily close-to-close returns of the sector funds, named by sector."""
    sectors = read_table(spark, tables_dir, "sectors").select(
        F.col("fund_symbol").alias("symbol"), F.col("sector_name").alias("sector"))
    bars = _bars(spark, tables_dir).where(F.col("bar_interval") == "1day").join(
        sectors.select("symbol"), "symbol", "left_semi")
    current = latest_bars(bars, ("symbol", "ts")).where(F.col("close").isNotNull())
    w = Window.partitionBy("symbol").orderBy("ts")
    prev = F.lag("close").over(w)
    rets = current.select("symbol", F.to_date("ts").alias("date"), safe_ratio(F.col("close"), prev).alias("_g"),
                          prev.isNull().alias("_first"))
    rets = rets.where(~F.col("_first")).select("symbol", "date", (F.col("_g") - 1).alias("return"))
    return rets.join(sectors, "symbol").select("date", "sector", "return")


def write_sector_panel(panel: DataFrame, path: str) -> None:
    panel.write.mode("overwrite").partitionBy("sector").parquet(path)


# ---------------------------------------------------------------- minute panel

def minute_bars(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = ("price_bars",)) -> DataFrame:
    """Current one-minute bars of all ``tables`` together with their return, keyed by
    ``symbol, minute_ts``."""
    bars = reduce(DataFrame.unionByName, [read_table(spark, tables_dir, name) for name in tables])
    bars = latest_bars(bars.where(F.col("bar_interval") == "1min"), ("symbol", "ts"))
    return bars.select("symbol", F.col("ts").alias("minute_ts"), "open", "close", bar_return("open", "close").alias("ret"))


def minute_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed scrape, with or without text, matched to each minute symbol's bar of its minute."""
    raw = read_table(spark, tables_dir, "scraped_articles")
    arts = timed_scrapes(raw).select(
        "scrape_id", "sentiment", floor_minute("ts").alias("minute_ts"), floor_hours("ts").alias("block_start"))
    calendar = block_calendar(merge_copies(raw, ["ts"]))
    arts = arts.join(calendar.select("block_start", "time_block_count"), "block_start", "left")
    prices = minute_bars(spark, tables_dir)
    # every pair of scrape and minute symbol is a row of the panel; symbols are a small dimension
    pairs = arts.crossJoin(prices.select("symbol").distinct())
    return pairs.join(prices, ["symbol", "minute_ts"], "left").select(
        "scrape_id", "symbol", "minute_ts", "time_block_count", "sentiment", "open", "close", "ret")
