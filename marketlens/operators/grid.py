"""The gap-filled 4-hour article grid and its calendar.

The calendar holds the six 4-hour blocks of every date that has an article; it
has one row per block, so it stays small (days x 6) however many articles there
are, and all ordinal work (block ranks, cumulative counts) happens on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timefns import BLOCK_HOURS, block_key, block_label, floor_hours

BLOCKS_PER_DAY = 24 // BLOCK_HOURS
ARTICLE_TYPES = {"title": "string", "text": "string", "sources": "string", "sentiment": "double"}


def block_calendar(articles: DataFrame) -> DataFrame:
    """Calendar of the article days.

    Columns: ``block_start, date, interval_4h, time_block, time_block_count,
    article_count, rows_before`` where ``rows_before`` is the number of grid rows
    in earlier blocks (used to give every grid row its global position).
    """
    timed = articles.where(F.col("ts").isNotNull()).select(floor_hours("ts").alias("block_start"))
    counts = timed.groupBy("block_start").agg(F.count(F.lit(1)).alias("article_count"))
    days = counts.select(F.to_date("block_start").alias("date")).distinct()
    blocks = days.select(
        "date",
        F.explode(F.sequence(F.lit(0), F.lit(BLOCKS_PER_DAY - 1))).alias("_k"),
    ).select(
        "date",
        F.timestamp_add("HOUR", F.col("_k") * BLOCK_HOURS, F.col("date").cast("timestamp_ntz")).alias("block_start"),
    )
    cal = blocks.join(counts, "block_start", "left").fillna(0, subset=["article_count"])
    # one row per calendar block: a global window here is over days x 6 rows only
    w = Window.orderBy("block_start")
    grid_rows = F.greatest(F.col("article_count"), F.lit(1))
    return cal.select(
        "block_start",
        "date",
        block_label("block_start").alias("interval_4h"),
        block_key("block_start").alias("time_block"),
        F.row_number().over(w).cast("long").alias("time_block_count"),
        F.col("article_count").cast("long").alias("article_count"),
        F.coalesce(F.sum(grid_rows).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.sum(F.col("article_count")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long").alias("articles_before"),
    )


def article_grid(articles: DataFrame, calendar: DataFrame | None = None, with_position: bool = False,
                 extra: dict | None = None) -> DataFrame:
    """Every timed article in its block plus one placeholder row per empty block.

    ``articles`` is the numbered, deduplicated table; the grid has those of title, text,
    sources and sentiment that it holds.  With ``with_position`` the
    grid row's 1-based place in (block_start, article_number) order is kept as
    ``grid_pos``; it is computed from the calendar, without another global sort.
    ``extra`` maps article columns to carry along to their value on placeholder rows.
    """
    extra = extra or {}
    carried = {c: t for c, t in ARTICLE_TYPES.items() if c in articles.columns}
    cal = calendar if calendar is not None else block_calendar(articles)
    timed = articles.where(F.col("ts").isNotNull()).withColumn("block_start", floor_hours("ts"))
    cal_cols = cal.select("block_start", "date", "interval_4h", "time_block", "time_block_count",
                          "article_count", "rows_before", "articles_before")
    filled = timed.join(cal_cols, "block_start").select(
        "block_start", "date", "interval_4h", "time_block", "time_block_count", "article_count",
        "article_number", "ts", *carried,
        (F.col("rows_before") + F.col("article_number") - F.col("articles_before")).alias("grid_pos"),
        *extra.keys(),
    )
    empty = cal_cols.where(F.col("article_count") == 0).select(
        "block_start", "date", "interval_4h", "time_block", "time_block_count", "article_count",
        F.lit(0).cast("long").alias("article_number"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        *[F.lit(None).cast(kind).alias(name) for name, kind in carried.items()],
        (F.col("rows_before") + 1).alias("grid_pos"),
        *[default.alias(name) for name, default in extra.items()],
    )
    grid = filled.unionByName(empty)
    return grid if with_position else grid.drop("grid_pos")
