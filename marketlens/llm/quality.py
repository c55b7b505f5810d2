"""Text quality by support vectors over naive Bayes features (NBSVM).

A text is the set of its byte n-grams, and of its runs of equal words. Each n-gram weighs the log ratio of how often it
occurs in the texts of either class, and a linear hinge-loss model is fitted to those
weighted indicators by dual coordinate descent. A logistic curve turns margins into
scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import SPACES, find_words, letters, pieces, text_bytes

FEATURES = 1 << 20
RUNS = 8


class Model(NamedTuple):
    """Weight of every n-gram bucket, the bias, and the slope and shift of the scores."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, texts: Iterable[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[t].sum() / np.sqrt(max(1, len(t))) for t in texts]) + self.bias

    def scores(self, texts: Iterable[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -500, 500)))


def ngrams(column: pa.Array, size: int = 3) -> Iterator[np.ndarray]:
    """Distinct buckets of the byte n-grams of each text, one array per row. The first
    ``RUNS`` buckets say whether 2, 3, ... equal words follow each other."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, letters(SPACES))
    again = np.zeros(len(words.key) + 1, bool)
    again[1:-1] = (words.key[1:] == words.key[:-1]) & (words.row[1:] == words.row[:-1])
    edges = np.flatnonzero(again[1:] != again[:-1])  # runs of equal words open and close
    longest = np.zeros(len(column), np.int64)
    np.maximum.at(longest, words.row[edges[::2]], edges[1::2] - edges[::2])
    for low, high, run in zip(offsets[:-1], offsets[1:], np.minimum(longest, RUNS)):
        text = data[low:high].astype(np.uint32)
        codes = np.zeros(max(0, len(text) - size + 1), np.uint32)
        for k in range(size):
            codes = codes * np.uint32(257) + text[k : k + len(codes)]
        codes = np.maximum((codes * np.uint32(2654435769)) >> np.uint32(12), np.uint32(RUNS))
        if len(codes) > 1 << 16:
            seen = np.zeros(FEATURES, bool)
            seen[codes] = True
            codes = np.flatnonzero(seen)
        else:
            codes = np.unique(codes)
        yield np.concatenate([np.arange(run), codes]).astype(np.int32)


def fit(texts: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> Model:
    """Fit the model to the n-grams of labelled texts.

    With no labels at all, or only one class, every text gets the share of label 1
    (one half without labels).
    """
    share = labels.mean() if len(labels) else 0.5
    if not len(labels) or not 0 < share < 1:
        return Model(np.zeros(FEATURES), 0.0, 0.0, float(np.clip(np.log((share + 1e-9) / (1 - share + 1e-9)), -9, 9)))
    counts = [1 + np.bincount(np.concatenate([t for t, y in zip(texts, labels) if y == c]), minlength=FEATURES) for c in (0, 1)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = [ratio[t] / np.sqrt(max(1, len(t))) for t in texts]
    norms = np.array([r @ r for r in rows]) + 1
    sign = np.where(labels == 1, 1.0, -1.0)
    limit = cost * np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(texts))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            gradient = sign[i] * (weights[texts[i]] @ rows[i] + bias) - 1
            new = min(max(dual[i] - gradient / norms[i], 0), limit[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[texts[i]] += step * rows[i]
                bias += step
                dual[i] = new
    model = Model(weights * ratio, bias, 1.0, 0.0)
    return model._replace(**_calibrate(model.margins(texts), labels))


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> dict[str, float]:
    """Logistic regression of the labels on the margins, by Newton's method."""
    x = np.stack([margins, np.ones(len(margins))])
    beta = np.array([1.0, 0.0])
    target = np.where(labels == 1, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
        beta += np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (target - p) - 1e-3 * beta)
    return {"slope": float(max(beta[0], 0)), "shift": float(beta[1])}


def train(docs: DataFrame, labels: DataFrame, sample: int = 8000, label_col: str = "quality", id_col: str = "doc_id",
          text_col: str = "text") -> Model:
    """Fit a model to ``sample`` labelled documents, the ones whose ids have the smallest
    hashes; all of them if there are fewer. Rows without an id or label are left out."""
    marked = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    chosen = marked.orderBy(F.xxhash64(id_col), id_col, "label").limit(sample)
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), id_col)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [g.tobytes() for g in ngrams(batch.column("text"))]
            yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"), "grams": pa.array(grams, pa.binary())})

    rows = texts.select(F.col(id_col).cast("long").alias("id"), "label", "text").mapInArrow(
        featurise, "id long, label int, grams binary").collect()
    rows.sort(key=lambda r: (r.id, r.label, bytes(r.grams)))
    grams = [np.frombuffer(r.grams, np.int32) for r in rows]
    return fit(grams, np.array([r.label for r in rows]))


def score(docs: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the model's score, from 0 to 1, for each whole text; null texts count as empty.
    All rows and columns stay; a column of the new name is replaced."""
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        column = pa.record_batch({"text": texts})
        grams = (text for piece in pieces(column) for text in ngrams(piece.column("text")))
        return pa.array(broadcast.value.scores(grams), pa.float64())

    return docs.withColumn(name, of(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))


def held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the third that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = score(docs, train(docs, labels.where(~held_out())))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
