"""Direction and fit studies: sentiment as a score for up-blocks, least squares
on text dimensions, and per-symbol boosted-tree classifiers (4-hour, minute and
daily fund studies)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.finance import sentiment_category
from marketlens.functions.timefns import floor_hours, floor_minute
from marketlens.models import boosting, shared_rows
from marketlens.models.evaluation import confusion_metrics, roc_auc, roc_points, score_counts
from marketlens.models.moments import Moments, cross_moments, lift_block_moments, moment_sums
from marketlens.operators.numbering import number_rows
from marketlens.plans import market, panel
from marketlens.plans.studies import (
    OLS_FEATURES, VEC_WIDTH, LassoStudy, fold_of, linear_prediction, solve_lasso, with_lag,
)
from marketlens.session import cut_lineage
from marketlens.sources.articles import timed_scrapes
from marketlens.tables import read_table
from marketlens.functions.text import length_share_vector

SPLIT_SEED = 123
TRAIN_SHARE = 0.7
MIN_CLASSIFIER_ROWS = 30
MINUTE_FEATURES = ["vec_1", "vec_2", "vec_3", "vec_4", "vec_5_lag5"]
MINUTE_LAG = 5


# ---------------------------------------------------------------- sentiment as a signal

def _scored_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = panel.block_summary(spark, tables_dir).where(F.col("ret").isNotNull() & F.col("mean_sentiment").isNotNull())
    return rows.select("symbol", "block_start", F.col("mean_sentiment").alias("score"),
                       (F.col("ret") > 0).cast("int").alias("label"))


def sentiment_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, ROC AUC of block mean sentiment as a score for up-blocks."""
    return roc_auc(_scored_blocks(spark, tables_dir), ["symbol"], "label", "score")


def sentiment_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, ROC points at +infinity and every distinct block mean sentiment."""
    return roc_points(_scored_blocks(spark, tables_dir), ["symbol"], "label", "score")


def sentiment_direction_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, how often the sign of block sentiment calls the block direction."""
    rows = _scored_blocks(spark, tables_dir).withColumn("prediction", (F.col("score") > 0).cast("int"))
    return confusion_metrics(rows, ["symbol"], "prediction", "label")


def block_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar block, deduplicated articles per sentiment category."""
    parts = panel.BlockParts(spark, tables_dir)
    cat = sentiment_category("sentiment")
    counts = parts.articles.groupBy(floor_hours("ts").alias("block_start")).agg(
        *[F.count_if(cat == name).alias(f"n_{name.lower()}") for name in ("Positive", "Negative", "Neutral")])
    out = parts.calendar.select("block_start", "time_block", F.col("article_count").alias("n_articles"))
    return out.join(counts, "block_start", "left").fillna(0)


# ---------------------------------------------------------------- 4-hour study frame

def _element(vec: str, i: int) -> Column:
    return F.element_at(F.col(vec), i)


def feature_column(name: str) -> Column:
    """``vec_3`` -> third element of the current vector; ``vec_4_lag1`` -> fourth of
    the previous row's; any other name is a column."""
    if name.startswith("vec_"):
        parts = name.split("_")
        i = int(parts[1])
        return _element("vec_lag1" if len(parts) == 3 else "vec", i)
    return F.col(name).cast("double")


def high_study_parts(spark: SparkSession, tables_dir: str, features: list[str]) -> tuple[DataFrame, DataFrame]:
    """Grid rows with the chosen features ``x`` (nulls kept), and each symbol's
    :func:`panel.block_high_changes`.

    The features belong to grid rows, so they are computed and materialised there, once
    for all symbols; callers may read the result several times.
    """
    parts = panel.PanelParts(spark, tables_dir, columns=(), vectors=True)
    grid = with_lag(parts.grid, "grid_pos", "vec", 1, "vec_lag1", zeros=False)
    grid = cut_lineage(grid.select("block_start", "article_number", "grid_pos", "time_block_count",
                                   F.array(*[feature_column(f) for f in features]).alias("x")))
    return grid, cut_lineage(panel.block_high_changes(parts))


def high_study_rows(spark: SparkSession, tables_dir: str, features: list[str]) -> DataFrame:
    """Panel rows with high-to-high return, ``up`` and the chosen features."""
    grid, changes = high_study_parts(spark, tables_dir, features)
    return panel.high_to_high_frame(grid, changes, ["x"]).select(
        "symbol", "block_start", "article_number", "high_ret", "up", "x")


# ---------------------------------------------------------------- least squares

_OLS_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("coef", T.ArrayType(T.DoubleType())),
                            T.StructField("r_squared", T.DoubleType())])


def _ols_solve(pdf: pd.DataFrame) -> pd.DataFrame:
    m = Moments(np.asarray(pdf["m"].iloc[0]))
    A = np.block([[np.array([[m.n]]), m.sx[None, :]], [m.sx[:, None], m.sxx]])
    rhs = np.concatenate([[m.sy], m.sxy])
    coef, *_ = np.linalg.lstsq(A, rhs, rcond=None)
    # squared correlation of actual and fitted values, from the same moments:
    # cov(y, yhat) = beta' cov(x, y), var(yhat) = beta' cov(x) beta
    n = m.n
    beta = coef[1:]
    mean = m.sx / n
    cov_x = m.sxx / n - np.outer(mean, mean)
    cov_xy = m.sxy / n - mean * (m.sy / n)
    var_y = m.syy / n - (m.sy / n) ** 2
    var_f = float(beta @ cov_x @ beta)
    cov_f = float(beta @ cov_xy)
    scale = max(abs(m.syy / n), 1e-300)
    r2 = cov_f ** 2 / (var_y * var_f) if var_y > 1e-12 * scale and var_f > 1e-12 * scale else None
    return pd.DataFrame({"symbol": [pdf["symbol"].iloc[0]], "coef": [coef.tolist()], "r_squared": [r2]})


def ols_fit(grid: DataFrame, changes: DataFrame) -> DataFrame:
    """Least squares with intercept per symbol from summed moments; the minimum-norm
    solution of the normal equations keeps fitted values unique under collinearity.

    Returns differ only between a block's first row and its others, so grid rows are summed
    once for all symbols, and the sums are lifted to each symbol with its returns.
    """
    firsts = grid.groupBy("block_start").agg(F.min("article_number").alias("_first"))
    rows = grid.join(firsts, "block_start").where(complete()).withColumn("first", F.col("article_number") == F.col("_first"))
    sums = cross_moments(rows, ["block_start", "first"], F.concat(F.array(F.lit(1.0)), F.col("x")))
    targets = changes.select("symbol", "block_start", F.explode(F.create_map(
        F.lit(True), F.col("first_change"), F.lit(False), panel.later_change())).alias("first", "y"))
    m = lift_block_moments(sums, targets, ["block_start", "first"], [])
    return cut_lineage(m.groupBy("symbol").applyInPandas(_ols_solve, _OLS_SCHEMA))


def complete() -> Column:
    """Whether a row has all of its features."""
    return F.forall("x", lambda v: v.isNotNull())


def r2_label() -> Column:
    """``symbol (R²=0.1)``: two places without trailing zeros, ``NA`` without a value."""
    places = F.regexp_replace(F.format_string("%.2f", F.bround("r_squared", 2)), r"\.?0+$", "")
    return F.concat(F.col("symbol"), F.lit(" (R²="), F.when(F.col("r_squared").isNull(), "NA").otherwise(places), F.lit(")"))


def ols_study(spark: SparkSession, tables_dir: str, features: list[str] | None = None) -> DataFrame:
    """Per symbol, fitted high-to-high returns from text dimensions and the block ordinal."""
    grid, changes = high_study_parts(spark, tables_dir, features or OLS_FEATURES)
    fits = ols_fit(grid, changes)
    rows = panel.high_to_high_frame(grid, changes, ["x"]).where(F.col("high_ret").isNotNull() & complete())
    return rows.join(F.broadcast(fits), "symbol").select(
        "symbol", "block_start", "article_number", F.col("high_ret").alias("actual"),
        linear_prediction("coef", "x").alias("predicted"), "r_squared", r2_label().alias("label"))


def ols_r2_table(spark: SparkSession, tables_dir: str, features: list[str] | None = None) -> DataFrame:
    """One row per symbol: R² of its least-squares fit and the label its plot carries."""
    fits = ols_fit(*high_study_parts(spark, tables_dir, features or OLS_FEATURES))
    return fits.select("symbol", "r_squared", r2_label().alias("label"))


def write_ols(result: DataFrame, predictions_path: str, r2_path: str) -> None:
    result.select("symbol", "block_start", "article_number", "actual", "predicted").write.mode("overwrite").parquet(predictions_path)
    result.select("symbol", "r_squared", "label").distinct().write.mode("overwrite").parquet(r2_path)


# ---------------------------------------------------------------- boosted trees

_MODEL_SCHEMA = ("symbol string, best_round int, "
                 "importances array<struct<feature:int,gain:double,cover:double,frequency:double>>")


@dataclass
class Classifiers:
    """One fitted model per symbol and every test row with its predicted probability."""

    models: DataFrame    # symbol, n_train, n_test, best_round, importances
    scored: DataFrame    # symbol, label, prob, prediction; with n, a row stands for n test rows

    def metrics(self) -> DataFrame:
        """Test-row metrics per symbol; AUC is null when a class is absent."""
        by = ["symbol"]
        hits = confusion_metrics(self.scored, by, "prediction", "label")
        auc = roc_auc(self.scored, by, "label", "prob").select("symbol", "auc")
        misses = (F.col("fp") + F.col("fn")) / F.col("n")
        up = (F.col("tp") + F.col("fn")) / F.col("n")
        hits = hits.withColumn("rmse", F.sqrt(misses)).withColumn("r2", F.when((up > 0) & (up < 1), 1 - misses / (up * (1 - up))))
        return self.models.join(hits.drop("n"), "symbol", "left").join(auc, "symbol", "left")


def classify_per_symbol(rows: DataFrame, rounds: int, depth: int, eta: float, patience: int | None = None,
                        min_rows: int = 1, block_rows: int | None = None) -> Classifiers:
    """Fit one boosted-tree classifier per symbol and score all of its test rows.

    Rows carry ``symbol, x, label, _order`` and may carry ``split`` (``train`` or
    ``test``).  Without it, the first ``ceil(0.7 n)`` rows of a symbol by ``_order``, a
    seeded hash, train, so the split is the same on any partitioning.  Symbols with fewer
    than ``min_rows`` rows are skipped.  All rows take part, in blocks spread over tasks,
    so one symbol may carry most of the data.  ``block_rows``, if given, bounds both these
    blocks and the rows of a symbol whose trees one task grows.
    """
    held_rows, block_rows = block_rows or boosting.HELD_ROWS, block_rows or boosting.BLOCK_ROWS
    spark = rows.sparkSession
    given = "split" in rows.columns
    late = F.col("split") != "train" if given else F.lit(False)
    rows = rows.select("symbol", "x", F.col("label").cast("int").alias("label"), "_order", late.alias("_late"))
    rows = number_rows(rows, [F.col(c) for c in ("symbol", "_late", "_order", "x", "label")], "_row")
    n = F.count(F.lit(1))
    n_train = F.count_if(~F.col("_late")) if given else F.ceil(F.lit(TRAIN_SHARE) * n)
    sizes = rows.groupBy("symbol").agg(F.min("_row").alias("_first"), n.alias("_n"), n_train.cast("long").alias("n_train"),
                                       F.max(F.size("x")).alias("_width"))
    sizes = cut_lineage(sizes.where(F.col("_n") >= min_rows).withColumn("n_test", F.col("_n") - F.col("n_train")))
    place = F.col("_row") - F.col("_first")
    placed = rows.join(sizes, "symbol").select(
        "symbol", "x", "label", (place < F.col("n_train")).alias("train"),
        F.when(place < F.col("n_train"), place).otherwise(place - F.col("n_train")).alias("place"))

    known = sizes.select("symbol", "_n", "_width").collect()  # one row per symbol
    width = max((r["_width"] for r in known), default=1)
    blocks = boosting.code_rows(placed, sum(r["_n"] for r in known), width, block_rows)
    fits = boosting.fit(blocks, {r.symbol: r["_n"] for r in known}, width, rounds, depth, eta, patience, held_rows)
    models = spark.createDataFrame([(s, best, trees.importances(best)) for s, (trees, best) in fits.items()], _MODEL_SCHEMA)
    scored = cut_lineage(boosting.score(blocks, fits))
    return Classifiers(models.join(sizes.select("symbol", "n_train", "n_test"), "symbol"),
                       scored.withColumn("prediction", (F.col("prob") > 0.5).cast("int")))


def _hash_order(*cols: str) -> Column:
    return F.xxhash64(F.lit(SPLIT_SEED), *[F.col(c) for c in cols])


class DirectionStudy:
    """4-hour direction classifier: up-move of the high from text dimensions."""

    def __init__(self, spark: SparkSession, tables_dir: str, features: list[str] | None = None):
        self.features = features or OLS_FEATURES
        grid, changes = high_study_parts(spark, tables_dir, self.features)
        if grid.count() > shared_rows.MOST_ROWS:
            rows = panel.high_to_high_frame(grid, changes, ["x"]).where(F.col("up").isNotNull())
            self._classify(rows.select("symbol", "x", F.col("up").alias("label"),
                                       _hash_order("block_start", "article_number").alias("_order")))
        else:
            self.fits = self._classify_shared(grid, changes)

    @staticmethod
    def _classify_shared(grid: DataFrame, changes: DataFrame) -> Classifiers:
        """Like :func:`classify_per_symbol`, without a row for every symbol and article."""
        block = F.col("time_block_count").alias("block")
        firsts = grid.groupBy("block_start", "time_block_count").agg(F.min("article_number").alias("_first"))
        rows = grid.join(firsts.select("block_start", "_first"), "block_start").select(
            block, (F.col("article_number") == F.col("_first")).alias("first"), "article_number", "x",
            _hash_order("block_start", "article_number").alias("_order"))
        up = lambda change: (change > 0).cast("int")
        labels = changes.join(firsts, "block_start").select(
            "symbol", block, up(F.col("first_change")).alias("first_label"), up(panel.later_change()).alias("later_label"))
        fits = shared_rows.fit_shared(rows, labels, rounds=100, depth=4, eta=0.1, patience=10,
                                      min_rows=MIN_CLASSIFIER_ROWS, train_share=TRAIN_SHARE)
        scored = fits.select("symbol", F.inline("tested")).withColumn("prediction", (F.col("prob") > 0.5).cast("int"))
        return Classifiers(fits.drop("tested"), scored)

    def _classify(self, rows: DataFrame) -> None:
        self.fits = classify_per_symbol(rows, rounds=100, depth=4, eta=0.1, patience=10, min_rows=MIN_CLASSIFIER_ROWS)

    def metrics(self) -> DataFrame:
        return self.fits.metrics().select("symbol", "n_train", "n_test", "accuracy", "auc", "best_round")

    def gains(self) -> DataFrame:
        """Per symbol and feature used, its shares of gain, cover and splits."""
        names = F.array(*[F.lit(n) for n in self.features])
        ex = self.fits.models.select("symbol", F.explode("importances").alias("g"))
        return ex.select("symbol", F.element_at(names, F.col("g.feature") + 1).alias("feature"),
                         "g.gain", "g.cover", "g.frequency")

    def confusion(self) -> DataFrame:
        """Test rows per symbol, prediction and true label, empty cells included."""
        cells = confusion_metrics(self.fits.scored, ["symbol"], "prediction", "label")
        return cells.select("symbol", F.expr("stack(4, 0, 0, tn, 0, 1, fn, 1, 0, fp, 1, 1, tp)"
                                             " AS (prediction, reference, freq)"))

    def roc(self) -> DataFrame:
        """ROC points of the symbols whose test rows hold both classes."""
        return roc_points(self.fits.scored, ["symbol"], "label", "prob")

    def directed_roc(self) -> DataFrame:
        """ROC points whose direction follows the class medians; see :func:`directed_roc`."""
        return directed_roc(self.fits.scored)

    def metrics_long(self) -> DataFrame:
        """Accuracy and AUC as (symbol, Metric, Value) rows."""
        return self.metrics().select("symbol", F.expr("stack(2, 'Accuracy', accuracy, 'AUC', auc) AS (Metric, Value)"))

    def write(self, base: str) -> None:
        self.directed_roc().write.mode("overwrite").parquet(f"{base}/roc")
        self.gains().write.mode("overwrite").parquet(f"{base}/gains")
        self.confusion().write.mode("overwrite").parquet(f"{base}/confusion")
        self.metrics_long().write.mode("overwrite").parquet(f"{base}/metrics")


def direction_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DirectionStudy(spark, tables_dir).metrics()


def directed_roc(scored: DataFrame) -> DataFrame:
    """ROC points per symbol of ``prob`` for ``label``; symbols need rows of both labels.

    If the median probability of label 1 is below that of label 0, low probabilities call
    a row up (``higher_is_up`` false) and thresholds rise from -infinity.
    """
    counts = score_counts(scored, ["symbol"], "label", "prob")
    medians = counts.groupBy("symbol").agg(
        F.percentile("score", 0.5, F.col("pos")).alias("_up"), F.percentile("score", 0.5, F.col("neg")).alias("_down"))
    ways = medians.select("symbol", (F.col("_up") >= F.col("_down")).alias("higher_is_up"))

    def turned(x: str) -> Column:
        return F.when(F.col("higher_is_up"), F.col(x)).otherwise(-F.col(x))

    points = roc_points(scored.join(ways, "symbol").withColumn("_score", turned("prob")), ["symbol"], "label", "_score")
    return points.join(ways, "symbol").select(
        "symbol", "point", turned("threshold").alias("threshold"), "fpr", "tpr", "higher_is_up")


def direction_roc_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the ROC points of the 4-hour direction model on its test rows."""
    return DirectionStudy(spark, tables_dir).directed_roc()


def direction_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and feature that its direction model splits on: shares of gain, cover
    and splits."""
    return DirectionStudy(spark, tables_dir).gains()


def importance_summary(gains: DataFrame, k: int = 5) -> DataFrame:
    """Each symbol's top ``k`` features by gain (ties kept) with the
    feature's mean gain over the symbols whose model uses it."""
    mean = gains.groupBy("feature").agg(F.avg("gain").alias("mean_gain"))
    ranked = gains.withColumn("rank", F.rank().over(Window.partitionBy("symbol").orderBy(F.col("gain").desc())).cast("int"))
    return ranked.where(F.col("rank") <= k).join(mean, "feature").select("symbol", "feature", "gain", "rank", "mean_gain")


def feature_importance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return importance_summary(DirectionStudy(spark, tables_dir).gains())


def pooled(confusion: DataFrame) -> DataFrame:
    """Confusion counts summed over symbols, all four cells present."""
    grid = confusion.sparkSession.createDataFrame([(p, r) for p in (0, 1) for r in (0, 1)], "prediction int, reference int")
    sums = confusion.groupBy("prediction", "reference").agg(F.sum("freq").alias("freq"))
    return grid.join(sums, ["prediction", "reference"], "left").select(
        "prediction", "reference", F.coalesce("freq", F.lit(0)).cast("long").alias("freq"))


def pooled_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pooled(DirectionStudy(spark, tables_dir).confusion())


# ---------------------------------------------------------------- minute study

def match_minutes(articles: DataFrame, bars: DataFrame) -> DataFrame:
    """Articles (``scrape_id, ts, text``) with each symbol's return of their minute, the
    stand-in vector of the text (zeros without one) and that of the row ``MINUTE_LAG``
    earlier, where a symbol's rows are in (minute, scrape) order.

    Articles are numbered and meet their earlier ones once for all symbols. Only the first
    ``MINUTE_LAG`` of a minute depend on the minutes that a symbol has, whose last vectors
    come with the symbol's return. So pairs of article and symbol are never shuffled.
    """
    vec = F.coalesce(length_share_vector("text", VEC_WIDTH), F.array_repeat(F.lit(0.0), VEC_WIDTH))
    moves = bars.where(F.col("ret").isNotNull()).select("symbol", "minute_ts", "ret")
    arts = articles.select("scrape_id", floor_minute("ts").alias("minute_ts"), vec.alias("vec"))
    arts = number_rows(arts.join(moves.select("minute_ts").distinct(), "minute_ts", "left_semi"),
                       [F.col("minute_ts"), F.col("scrape_id")], "_at")
    minutes = arts.groupBy("minute_ts").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    last = arts.join(minutes, "minute_ts").where(F.col("_at") > F.col("_last") - MINUTE_LAG).groupBy("minute_ts", "_first").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_at", "vec"))), lambda row: row["vec"]).alias("_ends"))
    earlier = Window.partitionBy("symbol").orderBy("minute_ts").rowsBetween(-MINUTE_LAG, -1)
    before = F.reverse(F.flatten(F.collect_list("_ends").over(earlier)))
    moves = moves.join(last, "minute_ts").select("symbol", "minute_ts", "ret", "_first", F.slice(before, 1, MINUTE_LAG).alias("_before"))
    place = F.col("_at") - F.col("_first")
    lagged = F.when(place >= MINUTE_LAG, F.col("_near")).otherwise(F.get("_before", (MINUTE_LAG - 1 - place).cast("int")))
    return with_lag(arts, "_at", "vec", MINUTE_LAG, "_near", zeros=False).join(moves, "minute_ts").select(
        "symbol", "minute_ts", "scrape_id", "ret", "vec", lagged.alias("vec_lag5"))


def minute_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute-panel rows with a usable return and their text vectors."""
    scrapes = timed_scrapes(read_table(spark, tables_dir, "scraped_articles"))
    return match_minutes(scrapes, market.minute_bars(spark, tables_dir))


class MinuteLassoStudy(LassoStudy):
    """The minute study's LASSO: minute return on current and lagged text vectors."""

    row_key = ("scrape_id",)

    def __init__(self, matched: DataFrame):
        """``matched`` are the rows of :func:`match_minutes`."""
        lagged = F.coalesce("vec_lag5", F.array_repeat(F.lit(0.0), VEC_WIDTH))
        self.matched = matched.select("symbol", "scrape_id", "ret", F.concat("vec", lagged).alias("x"),
                                      fold_of("symbol", "scrape_id").alias("fold"))

    def targets(self) -> DataFrame:
        return self.matched

    def mean_errors(self) -> DataFrame:
        error = F.abs(F.col("actual") - F.col("predicted"))
        return self.predictions().groupBy("symbol").agg(F.avg(error).alias("mae"))

    @cached_property
    def fits(self) -> DataFrame:
        return cut_lineage(solve_lasso(moment_sums(self.matched, ["symbol", "fold"], F.col("x"), F.col("ret"))))


def minute_lasso_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute symbol, the summary of its cross-validated LASSO."""
    return MinuteLassoStudy(minute_rows(spark, tables_dir)).summary()


def lasso_path_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute symbol, its LASSO coefficients at every penalty of the grid.

    Bars come from ``price_bars`` and ``minute_bars`` together; articles without text take
    part with zero vectors.
    """
    scrapes = timed_scrapes(read_table(spark, tables_dir, "scraped_articles"))
    bars = market.minute_bars(spark, tables_dir, ("price_bars", "minute_bars"))
    return MinuteLassoStudy(match_minutes(scrapes, bars)).path()


class MinuteDirectionStudy(DirectionStudy):
    """The minute study's classifier: did the minute bar rise, from text dimensions."""

    def __init__(self, spark: SparkSession, tables_dir: str, features: list[str] | None = None):
        self.features = features or MINUTE_FEATURES

        def col_for(name: str) -> Column:
            parts = name.split("_")
            return F.element_at(F.col("vec_lag5" if len(parts) == 3 else "vec"), int(parts[1]))

        self._classify(minute_rows(spark, tables_dir).select(
            "symbol", F.array(*[col_for(f) for f in self.features]).alias("x"),
            (F.col("ret") > 0).cast("int").alias("label"), _hash_order("symbol", "scrape_id").alias("_order")))

    def write(self, base: str, run_id: str | None = None) -> None:
        """ROC points and gains per symbol (overwritten), and this run's confusion
        counts appended under its own ``run_id``, so reruns never add up."""
        import uuid

        run_id = run_id or uuid.uuid4().hex
        self.roc().write.mode("overwrite").parquet(f"{base}/roc")
        self.gains().write.mode("overwrite").parquet(f"{base}/gains")
        (self.confusion().withColumn("run_id", F.lit(run_id)).write.mode("append")
         .partitionBy("run_id").parquet(f"{base}/confusion"))


def minute_direction_study(spark: SparkSession, tables_dir: str, features: list[str] | None = None) -> DataFrame:
    """The minute study's classifier metrics per symbol."""
    return MinuteDirectionStudy(spark, tables_dir, features).metrics()


# ---------------------------------------------------------------- daily fund study

def etf_direction_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fund: boosted trees (50 rounds, depth 3) on the scaled daily features,
    evaluated on the later 30% of days with a coin-flip significance test."""
    rows = market.etf_split_scale(spark, tables_dir).select(
        "symbol", "split", F.col("features").alias("x"), F.col("direction").alias("label"),
        _hash_order("date").alias("_order"))
    fits = classify_per_symbol(rows, rounds=50, depth=3, eta=0.1)
    return fits.metrics().select("symbol", "n_train", "n_test", "accuracy", "precision", "recall", "f1", "auc",
                                 "rmse", "r2", "p_value")
