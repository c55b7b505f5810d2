"""How prices and news move together: lead and lag of sentiment against returns, outlets
as forecasters, companies named in the news, and daily market sensitivity to sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.finance import nan_to_null, safe_ratio
from marketlens.functions.timefns import combine_timestamp, floor_hours
from marketlens.operators.asof import asof_join_days
from marketlens.operators.bars import latest_bars, resample_4h
from marketlens.operators.dedupe import merge_copies
from marketlens.plans import panel
from marketlens.plans.corpus import daily_sentiment_frame
from marketlens.sources.articles import distinct_scrapes
from marketlens.tables import read_table


def _varies(x: str) -> Column:
    """Whether a group's values differ, free of the rounding that a variance carries."""
    return F.min(x) < F.max(x)


def _block_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``symbol, block_start, ret`` of the 4-hour blocks with a return, from 60min bars."""
    bars = read_table(spark, tables_dir, "price_bars").where(F.col("bar_interval") == panel.PANEL_INTERVAL)
    blocks = resample_4h(latest_bars(bars, ("symbol", "ts")), by=("symbol",))
    return blocks.where(F.col("ret").isNotNull()).select("symbol", "block_start", "ret")


# ---------------------------------------------------------------- lead and lag

def lead_lag(blocks: DataFrame) -> DataFrame:
    """Per symbol, correlation of ``mean_sentiment`` with the return of the same block
    (offset 0), of the next block that has one (1) and of the last that had one (-1).

    Windows run over a symbol's calendar blocks (six a day), never over articles.
    """
    w = Window.partitionBy("symbol").orderBy("block_start")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    # looking back in reversed order keeps the frame growing; one that looks ahead is built anew for each row
    later = Window.partitionBy("symbol").orderBy(F.col("block_start").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = blocks.select("symbol", "mean_sentiment", "ret",
                         F.last("ret", ignorenulls=True).over(later).alias("_next"),
                         F.last("ret", ignorenulls=True).over(earlier).alias("_prev"))
    pairs = rows.select("symbol", "mean_sentiment", F.expr("stack(3, -1, _prev, 0, ret, 1, _next) AS (block_offset, r)"))
    both = F.col("mean_sentiment").isNotNull() & F.col("r").isNotNull()
    pairs = pairs.select("symbol", "block_offset", F.when(both, F.col("mean_sentiment")).alias("s"),
                         F.when(both, F.col("r")).alias("r"))
    out = pairs.groupBy("symbol", "block_offset").agg(
        F.count("r").alias("n"), (_varies("s") & _varies("r")).alias("_varies"),
        F.covar_pop("s", "r").alias("_cov"), F.stddev_pop("s").alias("_ds"), F.stddev_pop("r").alias("_dr"))
    corr = F.try_divide(F.try_divide("_cov", "_ds"), F.col("_dr"))
    corr = F.greatest(F.least(corr, F.lit(1.0)), F.lit(-1.0))
    return out.select("symbol", "block_offset", "n", F.when(F.col("_varies") & corr.isNotNull(), corr).alias("correlation"))


def sentiment_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does sentiment follow prices or run ahead of them?  See :func:`lead_lag`."""
    return lead_lag(panel.block_summary(spark, tables_dir))


# ---------------------------------------------------------------- outlets

def outlet_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet and symbol, how often the sign of an article's sentiment calls the
    direction of the 4-hour block it appeared in.

    Every scrape counts, copies of a text included: an outlet answers for what it carried.
    Articles are counted per outlet and block first, so symbols multiply those counts and
    not the articles.
    """
    raw = read_table(spark, tables_dir, "scraped_articles").select(
        "scrape_id", "source_title", combine_timestamp("publish_date", "publish_time").alias("ts"),
        nan_to_null("sentiment").alias("sentiment"))
    scored = distinct_scrapes(raw.where(
        F.col("source_title").isNotNull() & F.col("ts").isNotNull() & F.col("sentiment").isNotNull()))
    calls = scored.groupBy("source_title", floor_hours("ts").alias("block_start")).agg(
        F.count_if(F.col("sentiment") > 0).alias("_up"), F.count(F.lit(1)).alias("_n"))
    hits = F.when(F.col("ret") > 0, F.col("_up")).otherwise(F.col("_n") - F.col("_up"))
    out = calls.join(_block_returns(spark, tables_dir), "block_start").groupBy("source_title", "symbol").agg(
        F.sum("_n").alias("n"), F.sum(hits).alias("hits"))
    return out.withColumn("hit_rate", F.col("hits") / F.col("n"))


# ---------------------------------------------------------------- companies in the news

_WORD = r"[\p{L}\p{Nd}]"


def cashtags(text: Column) -> Column:
    """What follows each ``$`` of a text, up to white space or the next ``$``; starts
    with a letter or digit.  Repeats are dropped; a null text has none."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\$(" + _WORD + r"[^\s$]*)"), F.lit(1))
    return F.array_distinct(found)


def named_symbols(articles: DataFrame, symbols: DataFrame) -> DataFrame:
    """Articles with each symbol that one of their ``tags`` names: the tag starts with the
    symbol, in its case, and no letter or digit follows.  One row per article and symbol.

    Tags meet symbols on their leading letters and digits, so this is an equi-join;
    ``symbols`` may hold further signs (as share classes do), which are compared after it.
    """
    stem = F.regexp_extract("symbol", f"^{_WORD}+", 0)
    keyed = symbols.select("symbol", stem.alias("_stem")).where(F.col("_stem") != "")
    tags = articles.withColumn("_tag", F.explode("tags")).drop("tags")
    tags = tags.withColumn("_stem", F.regexp_extract("_tag", f"^{_WORD}+", 0))
    after = F.substring(F.col("_tag"), F.length("symbol") + 1, F.lit(1))
    named = F.startswith("_tag", "symbol") & ~after.rlike(_WORD)
    return tags.join(keyed, "_stem").where(named).drop("_tag", "_stem").dropDuplicates(["article", "symbol"])


def company_news_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per equity, returns of the 4-hour blocks with news that names it (``$`` and its
    symbol) against its other blocks; equities without any return are left out."""
    raw = read_table(spark, tables_dir, "scraped_articles")
    arts = merge_copies(raw, ["digest", "ts", "title", "sentiment", "text_tags"], {"text_tags": cashtags})
    arts = arts.where(F.col("ts").isNotNull()).select(
        F.col("digest").alias("article"), floor_hours("ts").alias("block_start"), "sentiment",
        F.array_union("text_tags", cashtags(F.col("title"))).alias("tags"))
    equities = read_table(spark, tables_dir, "listings").where(F.col("asset_class") == "equity").select("symbol")
    per_block = named_symbols(arts, equities).groupBy("symbol", "block_start").agg(
        F.count(F.lit(1)).alias("_articles"), F.sum("sentiment").alias("_sum"), F.count("sentiment").alias("_scored"))
    returns = _block_returns(spark, tables_dir).join(equities, "symbol", "left_semi")
    # news outside trading hours has no return but still counts as news
    blocks = returns.join(per_block, ["symbol", "block_start"], "full")
    ret, named = F.col("ret"), F.col("_articles").isNotNull()
    traded = ret.isNotNull()
    out = blocks.groupBy("symbol").agg(
        F.coalesce(F.sum("_articles"), F.lit(0)).alias("n_articles"),
        F.try_divide(F.sum("_sum"), F.sum("_scored")).alias("mean_sentiment"),
        F.count_if(named & traded).alias("named_blocks"), F.count_if(~named & traded).alias("other_blocks"),
        F.avg(F.when(named, ret)).alias("named_ret"), F.avg(F.when(~named, ret)).alias("other_ret"),
        F.avg(F.when(named, F.abs(ret))).alias("named_move"), F.avg(F.when(~named, F.abs(ret))).alias("other_move"))
    return out.where(F.col("named_blocks") + F.col("other_blocks") > 0)


# ---------------------------------------------------------------- markets and daily sentiment

def sentiment_line(returns: DataFrame) -> DataFrame:
    """Per symbol, the least-squares line of ``return`` on ``sentiment_mean``; all null for
    constant sentiment, and no ``r_squared`` for constant returns."""
    x, y = "sentiment_mean", "return"
    sums = returns.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), _varies(x).alias("_vx"), _varies(y).alias("_vy"), F.avg(x).alias("_x"),
        F.avg(y).alias("_y"), F.covar_pop(x, y).alias("_cov"), F.var_pop(x).alias("_xx"), F.var_pop(y).alias("_yy"))
    beta = F.when(F.col("_vx"), F.try_divide("_cov", "_xx"))
    fit = sums.withColumn("beta", beta)
    r2 = F.when(F.col("_vy"), F.try_divide(F.col("beta") * F.col("_cov"), F.col("_yy")))
    return fit.select("symbol", "n", "beta", (F.col("_y") - F.col("beta") * F.col("_x")).alias("intercept"),
                      F.when(r2.isNotNull(), F.least(r2, F.lit(1.0))).alias("r_squared"))


def market_news_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol with daily bars, its close-to-close return regressed on the latest daily
    news sentiment at most one day old, with the name of its index or sector."""
    bars = read_table(spark, tables_dir, "price_bars").where(F.col("bar_interval") == "1day")
    closes = latest_bars(bars, ("symbol", "ts")).where(F.col("close").isNotNull())
    prev = F.lag("close").over(Window.partitionBy("symbol").orderBy("ts"))
    returns = closes.select("symbol", F.to_date("ts").alias("date"), (safe_ratio(F.col("close"), prev) - 1).alias("return"))
    news = daily_sentiment_frame(read_table(spark, tables_dir, "scraped_articles")).select(
        F.col("date").alias("sentiment_date"), "sentiment_mean")
    served = asof_join_days(returns.where(F.col("return").isNotNull()), news, "date", "sentiment_date")
    sectors = read_table(spark, tables_dir, "sectors").select("sector_id", "sector_name")
    names = read_table(spark, tables_dir, "listings").join(sectors, "sector_id", "left").select(
        "symbol", F.coalesce("index_name", "sector_name").alias("market"))
    return sentiment_line(served).join(names, "symbol", "left").select(
        "symbol", "market", "n", "beta", "intercept", "r_squared")
