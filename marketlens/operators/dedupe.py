"""Collapse scraped copies of the same article text into one numbered article."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.finance import nan_to_null
from marketlens.functions.timefns import combine_timestamp
from marketlens.operators.numbering import number_rows
from marketlens.session import cut_lineage
from marketlens.sources.articles import distinct_scrapes


def first_non_null(value: str, order: Column) -> Column:
    """Value of ``value`` in the earliest row (by ``order``) where it is not null.

    ``min_by`` ignores rows whose ordering key is null, so nulls of ``value`` are
    skipped by nulling their key; a partial aggregate, safe for hot groups.
    """
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order))


#: Characters of a text that take part in the order of articles at first.
HEAD = 64
#: Articles, of about 100 bytes each without their texts, that every task may look up.
FEW_TIED = 200_000
ARTICLE_COLUMNS = ["ts", "publish_date", "publish_time", "title", "text", "sources", "sentiment"]


def _text() -> Column:
    return F.coalesce("article_text", "body_partial")


def _digest() -> Column:
    return F.sha2(_text(), 256)


def merge_copies(raw: DataFrame, columns: list[str], from_text: dict[str, Callable[[Column], Column]] | None = None,
                 carried: list[str] | None = None) -> DataFrame:
    """One row per exact article text, not numbered and without the text itself.

    Copies meet by the text's SHA-256 digest (column ``digest``), so no text is shuffled.
    ``from_text`` names short values to take from each text before that.  ``carried`` names
    further columns of ``raw``; an article has their first non-null value.
    """
    tags, carried = from_text or {}, carried or []
    # copies of a scrape are identical: project first, so that only used columns move
    rows = distinct_scrapes(raw.select(
        "scrape_id", "scraped_at", "publish_date", "publish_time",
        F.col("article_title").alias("title"), "source_title",
        nan_to_null("sentiment").alias("sentiment"),
        _digest().alias("digest"), *[take(_text()).alias(name) for name, take in tags.items()], *carried,
    ).where(F.col("digest").isNotNull()))
    order = F.struct("scraped_at", "scrape_id")
    grouped = rows.groupBy("digest").agg(
        first_non_null("publish_date", order).alias("publish_date"),
        first_non_null("publish_time", order).alias("publish_time"),
        first_non_null("title", order).alias("title"),
        F.avg("sentiment").alias("sentiment"),
        F.array_join(F.array_sort(F.collect_set("source_title")), "; ").alias("sources"),
        *[F.any_value(name).alias(name) for name in tags],
        *[first_non_null(name, order).alias(name) for name in carried],
    )
    return grouped.withColumn("ts", combine_timestamp("publish_date", "publish_time")).select(*dict.fromkeys([*columns, *carried]))


def texts_by_digest(raw: DataFrame, among: DataFrame | None = None, values: dict[str, Column] | None = None) -> DataFrame:
    """``digest`` and ``text`` of every distinct article text, or of those ``among`` some digests.

    ``values`` are expressions over ``text`` to return instead. They are computed for every
    copy, so that texts themselves need not move.
    """
    texts = raw.select(_digest().alias("digest"), _text().alias("text")).where(F.col("text").isNotNull())
    if among is not None:
        texts = texts.join(among, "digest", "left_semi")
    if values:
        texts = texts.select("digest", *[value.alias(name) for name, value in values.items()])
    return texts.dropDuplicates(["digest"])


def number_articles(raw: DataFrame, columns: list[str], carried: list[str] | None = None) -> DataFrame:
    """Articles of :func:`merge_copies` with ``digest`` and ``article_number``, which follows
    time, then text.

    Only the first ``HEAD`` characters of the texts take part, unless articles of the same
    time agree in them: whole texts are fetched and compared for those alone.
    """
    columns = list(dict.fromkeys(["digest", *columns, *(carried or [])]))
    keys = merge_copies(raw, [*columns, *({"ts"} - set(columns)), "_head"], {"_head": lambda text: F.substring(text, 1, HEAD)}, carried)
    small = keys.persist(StorageLevel.MEMORY_AND_DISK)  # read by the search for ties and by the numbering
    when = F.coalesce(F.col("ts").cast("string"), F.lit("")).alias("_when")
    alike = keys.groupBy(when, "_head").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    order = [F.col("ts").asc_nulls_last(), F.col("_head")]
    if not alike.isEmpty():
        tied = cut_lineage(keys.select("digest", when, "_head").join(alike, ["_when", "_head"], "left_semi").select("digest"))
        few = F.broadcast(tied) if tied.count() <= FEW_TIED else tied
        keys = keys.join(texts_by_digest(raw, few), "digest", "left")
        order.append(F.col("text"))
    numbered = number_rows(keys, order, "article_number", keep=columns)
    small.unpersist()
    return numbered


def with_texts(numbered: DataFrame, raw: DataFrame, columns: list[str], extra: dict | None = None) -> DataFrame:
    """Join what ``columns`` (``text``) and ``extra`` (expressions over ``text``, computed
    once per text) need of the texts to articles of :func:`number_articles`."""
    extra = extra or {}
    if "text" in columns:
        texts = texts_by_digest(raw).select("digest", "text", *[e.alias(n) for n, e in extra.items()])
        numbered = numbered.join(texts, "digest")
    elif extra:
        numbered = numbered.join(texts_by_digest(raw, values=extra), "digest")
    return numbered.select("article_number", *columns, *extra)


def dedupe_articles(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per exact article text, numbered by time then text.

    Copies are ordered by ``scraped_at`` then ``scrape_id``; date, time and title
    are each the first non-null value in that order; ``sentiment`` is the mean of
    the non-null, non-NaN scores; ``sources`` are the distinct outlet names in
    code-point order joined by ``"; "``.  ``columns`` keeps only some columns.  Articles
    are numbered without their texts, which join them afterwards.
    """
    columns = columns or ARTICLE_COLUMNS
    return with_texts(number_articles(raw, [c for c in columns if c != "text"]), raw, columns)
