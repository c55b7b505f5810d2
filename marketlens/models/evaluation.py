"""Classifier evaluation as DataFrame operations keyed by ``by`` columns.

Scores are first reduced to one row per (key, distinct score) with positive and
negative counts; cumulative counts then run over those rows by ranges of scores,
so a key that holds most of the data is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.stats import binomial_upper_tail
from marketlens.operators.running import with_sums_before


def _cases(df: DataFrame, condition: Column) -> Column:
    """Number of rows that meet ``condition``; a column ``n`` says how many a row stands for."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0)) if "n" in df.columns else F.count_if(condition)


def score_counts(df: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        _cases(df, F.col(label) == 1).alias("pos"), _cases(df, F.col(label) == 0).alias("neg"))


def roc_auc(df: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half;
    null when a class is empty.  Higher scores mean positive; never flipped."""
    c = with_sums_before(score_counts(df, by, label, score), by, F.col("score"), ["neg"])
    out = c.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("n_pos"), F.sum("neg").cast("long").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("_wins"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos") * F.col("n_neg")))
    return out.select(*by, "n_pos", "n_neg", auc.alias("auc"))


def roc_points(df: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    """(fpr, tpr) at +infinity and at every distinct score, all points kept;
    only keys with both classes."""
    counts = score_counts(df, by, label, score).withColumn("one", F.lit(1))
    c = with_sums_before(counts, by, F.col("score").desc(), ["pos", "neg", "one"])
    totals = c.groupBy(*by).agg(F.sum("pos").alias("np"), F.sum("neg").alias("nn")).where("np > 0 AND nn > 0")
    pts = c.join(totals, by).select(
        *by, (F.col("one_before") + 1).cast("int").alias("point"), F.col("score").alias("threshold"),
        ((F.col("neg_before") + F.col("neg")) / F.col("nn")).alias("fpr"),
        ((F.col("pos_before") + F.col("pos")) / F.col("np")).alias("tpr"))
    start = totals.select(*by, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(pts)


def confusion_metrics(df: DataFrame, by: list[str], prediction: str, label: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 (zero
    denominators give 0) and the one-sided coin-flip p-value of the hits."""
    p, y = F.col(prediction), F.col(label)
    out = df.groupBy(*by).agg(
        _cases(df, (p == 1) & (y == 1)).alias("tp"), _cases(df, (p == 1) & (y == 0)).alias("fp"),
        _cases(df, (p == 0) & (y == 0)).alias("tn"), _cases(df, (p == 0) & (y == 1)).alias("fn"),
    ).withColumn("n", F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return out.select(
        *by, "n", "tp", "fp", "tn", "fn",
        ratio(tp + tn, F.col("n")).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        binomial_upper_tail(tp + tn, F.col("n")).alias("p_value"),
    )
