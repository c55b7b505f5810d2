"""Embedding and sentiment-scoring jobs.

Inference runs once per distinct text (copies of an article are scored once) in
``mapInPandas``; each task builds its model once from a factory and feeds it
batches of ``batch_size`` texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.inference.models import HashingEncoder, LexiconClassifier
from marketlens.operators.dedupe import dedupe_articles
from marketlens.sources.articles import clean_articles, distinct_scrapes, with_reject_reason
from marketlens.tables import read_table

BATCH_SIZE = 16
#: Tokens that the transformer behind the stored vectors reads at once.
WINDOW_TOKENS = 512


def apply_model(df: DataFrame, text_col: str, factory: Callable, out_col: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Append ``out_col`` (array<float>) = model(texts), computed in batches on executors."""
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for b in batches:
            texts = b[text_col].tolist()
            parts = [model(texts[i:i + batch_size]) for i in range(0, len(texts), batch_size)]
            mat = np.vstack(parts) if parts else np.zeros((0, 0), dtype=np.float32)
            b = b.copy()
            b[out_col] = list(mat)
            yield b

    return df.mapInPandas(run, schema)


def embed_texts(df: DataFrame, text_col: str = "text", factory: Callable = HashingEncoder,
                batch_size: int = BATCH_SIZE) -> DataFrame:
    return apply_model(df, text_col, factory, "embedding", batch_size)


def softmax_scores(logits: Column) -> list[Column]:
    """Probabilities (positive, negative, neutral) by a stable softmax, and the
    score positive - negative; all four are 0 when there are no logits."""
    x = logits.cast("array<double>")
    m = F.array_max(x)
    e = F.transform(x, lambda v: F.exp(v - m))
    z = F.aggregate(e, F.lit(0.0), lambda a, v: a + v)
    probs = [F.coalesce(F.element_at(e, i) / z, F.lit(0.0)) for i in (1, 2, 3)]
    return [probs[0].alias("positive_prob"), probs[1].alias("negative_prob"), probs[2].alias("neutral_prob"),
            (probs[0] - probs[1]).alias("sentiment_score")]


def prepare_articles(spark: SparkSession, tables_dir: str, factory: Callable = HashingEncoder) -> DataFrame:
    """Deduplicated, numbered articles with a text vector per article.

    Default vectors come from the stand-in encoder; pass the factory of a real
    encoder (for example ``OnnxEncoder``) for the study's pretrained vectors.
    """
    arts = dedupe_articles(read_table(spark, tables_dir, "scraped_articles"))
    return embed_texts(arts, "text", factory)


def one_window_encoder() -> HashingEncoder:
    """The stand-in encoder, reading as much of a text as one transformer window holds."""
    return HashingEncoder(max_length=WINDOW_TOKENS)


def embed_all_articles(spark: SparkSession, tables_dir: str, factory: Callable = one_window_encoder,
                       batch_size: int = BATCH_SIZE) -> DataFrame:
    """Every scraped article with its text vector; none is merged or dropped.

    Articles without a text have the vector of the empty string.  Each distinct text is
    encoded once, up to ``WINDOW_TOKENS`` tokens, and joined back by a digest.
    """
    rows = clean_articles(distinct_scrapes(read_table(spark, tables_dir, "scraped_articles")))
    rows = rows.withColumn("_k", F.sha2(F.coalesce("text", F.lit("")), 256))
    texts = rows.select("_k", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["_k"])
    vectors = embed_texts(texts, "text", factory, batch_size).select("_k", "embedding")
    return rows.join(vectors, "_k").select("scrape_id", "ts", "title", "text", "source_title", "sentiment", "embedding")


def write_embedded_articles(articles: DataFrame, path: str) -> None:
    articles.write.mode("overwrite").parquet(path)


def score_sentiment(spark: SparkSession, tables_dir: str, factory: Callable = LexiconClassifier) -> DataFrame:
    """Three-class probabilities and a signed score for every landed article.

    Each distinct text is scored once and joined back to its scrapes by a digest.  An
    article without text gets four zeros; rows without any content are left out.
    """
    checked = with_reject_reason(distinct_scrapes(read_table(spark, tables_dir, "scraped_articles")))
    rows = clean_articles(checked.where(~F.col("reject_reason").eqNullSafe("blank row")))
    rows = rows.withColumn("_k", F.sha2(F.coalesce("text", F.lit("")), 256))
    texts = rows.where(F.col("text").isNotNull()).select("_k", "text").dropDuplicates(["_k"])
    scored = apply_model(texts, "text", factory, "logits").select("_k", *softmax_scores(F.col("logits")))
    out = rows.join(scored, "_k", "left").fillna(0.0, subset=["positive_prob", "negative_prob", "neutral_prob", "sentiment_score"])
    return out.select("scrape_id", "publish_date", "ts", "text", "positive_prob", "negative_prob", "neutral_prob",
                      "sentiment_score")
