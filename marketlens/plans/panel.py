"""The 4-hour news/price panel and the tables derived from it.

Heavy work happens at the block level: prices are rolled up per (symbol, block)
and articles per block, and only the final panel multiplies grid rows by
symbols.  Roll-ups that the panel would only repeat (block summaries, return
coverage, high-to-high returns) are computed from the block tables directly.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.bars import latest_bars, resample_4h
from marketlens.operators.dedupe import dedupe_articles, merge_copies, number_articles, with_texts
from marketlens.operators.grid import article_grid, block_calendar
from marketlens.functions.text import length_share_vector
from marketlens.functions.timefns import floor_hours
from marketlens.session import cut_lineage
from marketlens.tables import read_table

PANEL_INTERVAL = "60min"
#: Rows of a panel, one a symbol and grid row, that a task makes.
PAIRS_PER_TASK = 2_000_000
VEC_WIDTH = 16


class PanelParts:
    """Shared pieces of the 4-hour study; each is built when a job first uses it.

    ``columns`` are the article columns the job needs beside the time.  With ``vectors``
    every grid row also carries ``vec``, the stand-in text vector, computed once per text
    (placeholder rows get zeros).  Article texts are never written to the checkpoint folder.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ("sentiment",),
                 vectors: bool = False):
        self.spark, self.tables_dir = spark, tables_dir
        self.columns, self.vectors = list(columns), vectors

    @property
    def _raw(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "scraped_articles")

    @cached_property
    def numbered(self) -> DataFrame:
        """Deduplicated, numbered articles without their texts."""
        return number_articles(self._raw, ["ts", *[c for c in self.columns if c != "text"]])

    @cached_property
    def articles(self) -> DataFrame:
        """Numbered articles with all that the job needs of their texts."""
        extra = {"vec": length_share_vector("text", VEC_WIDTH)} if self.vectors else None
        return with_texts(self.numbered, self._raw, ["ts", *self.columns], extra)

    @cached_property
    def calendar(self) -> DataFrame:
        """Days x 6 rows, read by the grid (twice) and the price frame: materialised once."""
        return cut_lineage(block_calendar(self.numbered))

    @cached_property
    def grid(self) -> DataFrame:
        """Grid rows with ``grid_pos``."""
        zeros = {"vec": F.array_repeat(F.lit(0.0), VEC_WIDTH)} if self.vectors else None
        return article_grid(self.articles, self.calendar, with_position=True, extra=zeros)

    @cached_property
    def block_prices(self) -> DataFrame:
        """Symbols x calendar blocks, prices null where there are no bars."""
        return symbol_block_prices(self.calendar, read_table(self.spark, self.tables_dir, "price_bars"))


class BlockParts(PanelParts):
    """The pieces of jobs that stay at the block level: articles are neither numbered
    nor carry text, so only times, scores and digests move."""

    @cached_property
    def numbered(self) -> DataFrame:
        return cut_lineage(merge_copies(self._raw, ["ts", *self.columns]))

    @cached_property
    def articles(self) -> DataFrame:
        return self.numbered


def symbol_block_prices(calendar: DataFrame, bars: DataFrame, interval: str = PANEL_INTERVAL) -> DataFrame:
    """4-hour OHLCV of every symbol with ``interval`` bars at every calendar block.

    Both sides of the product are dimensions (symbols, calendar blocks), so the
    cross join is bounded by symbols x days x 6, never by article or bar count.
    """
    bars = bars.where(F.col("bar_interval") == interval)
    blocks4h = resample_4h(latest_bars(bars, ("symbol", "ts")), by=("symbol",))
    symbols = bars.select("symbol").distinct()
    frame = calendar.select("block_start").crossJoin(symbols)
    return frame.join(blocks4h, ["symbol", "block_start"], "left").select(
        "symbol", "block_start", "open", "high", "low", "close", "volume", "ret",
    )


def per_symbol(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Grid ``rows`` with the ``values`` that each symbol has in their block.

    A row becomes one for every symbol, so rows are dealt to tasks by the size of the
    result, not by block. ``values`` hold a row per symbol and calendar block, which is small.
    """
    pairs = rows.count() * values.select("symbol").distinct().count()
    return rows.repartition(1 + pairs // PAIRS_PER_TASK).join(F.broadcast(values), "block_start")


def build_panel(parts: PanelParts) -> DataFrame:
    """Grid rows times symbols with each block's prices."""
    grid = parts.grid.select(
        "block_start", "article_number", "time_block", "time_block_count", "article_count", "sentiment",
    )
    joined = per_symbol(grid, parts.block_prices)
    return joined.select(
        "symbol", "block_start", "article_number", "time_block", "time_block_count", "article_count",
        "sentiment", "open", "high", "low", "close", "volume", "ret",
        (F.col("ret") * 100).alias("ret_pct"),
    )


def news_price_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: the gap-filled article grid with each symbol's 4-hour prices and return."""
    return build_panel(PanelParts(spark, tables_dir))


def write_panel(panel: DataFrame, path: str) -> None:
    panel.write.mode("overwrite").partitionBy("symbol").parquet(path)


def block_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and calendar block: article count, mean sentiment and the block return."""
    parts = BlockParts(spark, tables_dir)
    scores = parts.articles.groupBy(floor_hours("ts").alias("block_start")).agg(F.avg("sentiment").alias("mean_sentiment"))
    per_block = parts.calendar.select("block_start", "article_count").join(scores, "block_start", "left")
    return parts.block_prices.join(per_block, "block_start").select(
        "symbol", "block_start", "article_count", "mean_sentiment", "open", "close", "volume", "ret",
    )


def return_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: panel rows and how many carry a usable block return."""
    parts = BlockParts(spark, tables_dir, columns=())
    rows_per_block = parts.calendar.select(
        "block_start", F.greatest(F.col("article_count"), F.lit(1)).alias("grid_rows")
    )
    joined = parts.block_prices.join(rows_per_block, "block_start")
    return joined.groupBy("symbol").agg(
        F.sum("grid_rows").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("ret").isNotNull(), F.col("grid_rows"))), F.lit(0)).cast("long").alias("n_returns"),
    )


def block_high_changes(parts: PanelParts) -> DataFrame:
    """Per symbol and calendar block, the percent change of the high from the
    previous panel row, which is the last row of the previous calendar block."""
    w = Window.partitionBy("symbol").orderBy("block_start")
    prev = F.lag("high").over(w)
    return parts.block_prices.select(
        "symbol", "block_start", "high",
        F.when(prev != 0, (F.col("high") - prev) / prev * 100).alias("first_change"),
    )


def later_change() -> Column:
    """Change of the high at rows of a block after its first: they see the same high."""
    return F.when(F.col("high") != 0, F.lit(0.0))


def high_to_high_frame(grid: DataFrame, changes: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Panel rows: the first row of a block changes from the previous block,
    later rows of the same block see the same high and change by 0.  ``changes`` are
    the :func:`block_high_changes`; ``carry`` names further grid columns to keep."""
    carry = carry or []
    first_pos = grid.groupBy("block_start").agg(F.min("article_number").alias("_first"))
    rows = grid.select("block_start", "article_number", "grid_pos", "time_block_count", *carry).join(first_pos, "block_start")
    joined = per_symbol(rows, changes)
    high_ret = F.when(F.col("article_number") == F.col("_first"), F.col("first_change")).otherwise(later_change())
    return joined.select(
        "symbol", "block_start", "article_number", "grid_pos", "time_block_count", "high",
        high_ret.alias("high_ret"), *carry,
    ).withColumn("up", F.when(F.col("high_ret").isNotNull(), (F.col("high_ret") > 0).cast("int")))


def high_to_high_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the percent change of the block high from the previous panel row."""
    parts = PanelParts(spark, tables_dir, columns=())
    frame = high_to_high_frame(parts.grid, block_high_changes(parts))
    return frame.select("symbol", "block_start", "article_number", "high", "high_ret", "up")


def dedupe_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One numbered article per exact text, with merged sources and mean sentiment."""
    return dedupe_articles(read_table(spark, tables_dir, "scraped_articles"))


def article_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-filled 4-hour article grid."""
    return PanelParts(spark, tables_dir, ("title", "text", "sources", "sentiment")).grid.drop("grid_pos")


def write_table(df: DataFrame, path: str) -> None:
    """Write a stage table, overwriting (articles, grid, lag table)."""
    df.write.mode("overwrite").parquet(path)
