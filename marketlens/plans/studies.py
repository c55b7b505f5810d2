"""The 4-hour and minute studies: text vectors with lags, per-symbol LASSO and
least squares, and the trace from a model's top feature back to its articles.

Design matrices are never built.  Features are grid-level (one vector per grid
row, shared by all symbols), targets are block-level, so the LASSO moments are
summed per (block, fold) first and lifted to (symbol, fold) with the block's
return; only the per-symbol solve runs in Python, on p x p moments.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.finance import sentiment_category
from marketlens.functions.snowball import SNOWBALL_ENGLISH_STOPWORDS
from marketlens.models.lasso import cross_validated_path
from marketlens.models.moments import Moments, cross_moments, lift_block_moments, moment_sums
from marketlens.operators.lags import with_earlier
from marketlens.plans.panel import PanelParts, per_symbol
from marketlens.session import cut_lineage

VEC_WIDTH = 16
N_FOLDS = 5
FOLD_SEED = 123
LAG_STORED = 5
LASSO_FEATURES = [f"vec_{i}" for i in range(1, VEC_WIDTH + 1)] + [f"vec_{i}_lag1" for i in range(1, VEC_WIDTH + 1)]
OLS_FEATURES = ["vec_1", "vec_2", "vec_3", "vec_4_lag1", "vec_5_lag1", "time_block_count"]
TOP_ROWS = 5


# ---------------------------------------------------------------- vectors and lags

def with_lag(df: DataFrame, pos: str, col: str, lag: int, name: str, zeros: bool,
             by: list[str] | None = None, width: int = VEC_WIDTH) -> DataFrame:
    """Add ``name`` = vector ``col`` of the row ``lag`` positions earlier; with ``zeros``,
    rows without one get zeros instead of null."""
    out = with_earlier(df, pos, col, lag, name, by)
    if zeros:
        none = F.array_repeat(F.lit(0.0), width).cast(df.schema[col].dataType)
        out = out.withColumn(name, F.coalesce(F.col(name), none))
    return out


def store_lag_features(spark: SparkSession, tables_dir: str, lag: int = LAG_STORED) -> DataFrame:
    """Each grid row's stand-in vector next to the vector ``lag`` rows earlier."""
    g = PanelParts(spark, tables_dir, columns=(), vectors=True).grid
    out = with_lag(g, "grid_pos", "vec", lag, "vec_lag", zeros=False)
    return out.select("block_start", "article_number", "vec", "vec_lag")


def write_lag_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def fold_of(*cols: str) -> Column:
    """Fold 0..4 from a seeded hash of the row key: the same row always lands in the
    same fold, on any partitioning and after any retry."""
    return F.pmod(F.xxhash64(F.lit(FOLD_SEED), *[F.col(c) for c in cols]), F.lit(N_FOLDS)).cast("int")


def lasso_grid_rows(parts: PanelParts) -> DataFrame:
    """Grid rows with the 32 LASSO features (current vector and previous row's vector)."""
    g = with_lag(parts.grid, "grid_pos", "vec", 1, "vec_lag1", zeros=True)
    return g.select("block_start", "article_number", "grid_pos", "time_block_count",
                    F.concat("vec", "vec_lag1").alias("x"), fold_of("block_start", "article_number").alias("fold"))


# ---------------------------------------------------------------- LASSO

FIT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("lambdas", T.ArrayType(T.DoubleType())),
    T.StructField("coefs", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("cv_mean", T.ArrayType(T.DoubleType())),
    T.StructField("cv_se", T.ArrayType(T.DoubleType())),
    T.StructField("nonzero", T.ArrayType(T.LongType())),
    T.StructField("best", T.IntegerType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("mse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])


def fit_row(symbol: str, folds: list[np.ndarray], solve: Callable[[list[Moments]], dict] = cross_validated_path) -> pd.DataFrame:
    """Cross-validate one symbol's path from the moments of its folds."""
    fit = solve([Moments(np.asarray(m)) for m in folds])
    return pd.DataFrame([{
        "symbol": symbol,
        "lambdas": fit["lambdas"].tolist(),
        "coefs": fit["coefs"].tolist(),
        "cv_mean": fit["cv_mean"].tolist(),
        "cv_se": [None if np.isnan(v) else float(v) for v in fit["cv_se"]],
        "nonzero": [int(v) for v in fit["nonzero"]],
        "best": fit["best"],
        "total_rows": int(round(fit["n"])),
        "mse": float(fit["mse"]),
        "r2": None if fit["r2"] is None else float(fit["r2"]),
    }])


def _solve_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
    return fit_row(pdf["symbol"].iloc[0], list(pdf["m"]))


def solve_lasso(fold_moments: DataFrame) -> DataFrame:
    """One fitted path per symbol from its (symbol, fold, m) moments: 5 small rows in,
    one row out, so each Python group holds O(p^2) numbers."""
    return fold_moments.groupBy("symbol").applyInPandas(_solve_symbol, FIT_SCHEMA)


def block_fold_moments(rows: DataFrame, block_prices: DataFrame, daily: bool = False) -> DataFrame:
    """Moments per (symbol, fold) for targets constant within a block: grid rows are
    reduced per (block, fold) once, then lifted to each symbol with its block return.
    With ``daily`` they are kept apart per ``date`` too."""
    per_block = cross_moments(rows, ["block_start", "fold"], F.concat(F.array(F.lit(1.0)), F.col("x")))
    targets = block_prices.select("symbol", "block_start", F.col("ret").alias("y"))
    return lift_block_moments(per_block, targets, ["block_start"], ["fold"], daily)


def linear_prediction(coef: str, x: str) -> Column:
    """Intercept plus the products of ``x`` with the other elements of ``coef``."""
    return F.element_at(coef, 1) + F.aggregate(
        F.zip_with(x, F.slice(coef, 2, F.size(x)), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)


#: Rows of a block, and symbols, that are predicted together at most.
ROWS_TOGETHER = 8192
SYMBOLS_TOGETHER = 256


def _absolute_errors(rows: pd.DataFrame, models: pd.DataFrame) -> pd.DataFrame:
    """Per symbol of one block, the sum of absolute errors of its model over the ``rows``."""
    found = []
    x = np.stack(rows["x"].to_numpy()) if len(rows) and len(models) else None
    for start in range(0, len(models) if x is not None else 0, SYMBOLS_TOGETHER):
        own = models.iloc[start : start + SYMBOLS_TOGETHER]
        c = np.stack(own["c"].to_numpy())
        errors = np.abs(x @ c[:, 1:].T + (c[:, 0] - own["ret"].to_numpy())).sum(axis=0)
        found.append(pd.DataFrame({"symbol": own["symbol"], "error": errors, "n": len(x)}))
    return pd.concat(found) if found else pd.DataFrame(columns=["symbol", "error", "n"])


class LassoStudy:
    """The 4-hour LASSO study, shared by its summary, curve, path and trace jobs."""

    #: Names of the features, in the order of the rows' ``x``.
    features = LASSO_FEATURES

    def __init__(self, spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ()):
        """``columns`` are the article columns that the study's grid keeps."""
        self.parts = PanelParts(spark, tables_dir, columns, vectors=True)

    @cached_property
    def rows(self) -> DataFrame:
        """Grid-level rows (one per grid row, not per symbol), materialised once and
        shared by the moments, the predictions and the trigger trace."""
        return cut_lineage(lasso_grid_rows(self.parts))

    @cached_property
    def fits(self) -> DataFrame:
        """One small row per symbol, materialised once so that the summary, curve, path
        and predictions never repeat the solve."""
        return cut_lineage(solve_lasso(block_fold_moments(self.rows, self.parts.block_prices)))

    row_key = ("block_start", "article_number")

    def targets(self) -> DataFrame:
        """Every row of the fits: ``symbol``, its key, ``ret`` and the features ``x``."""
        prices = self.parts.block_prices.where(F.col("ret").isNotNull()).select("symbol", "block_start", "ret")
        return per_symbol(self.rows, prices).select("symbol", *self.row_key, "ret", "x")

    def predictions(self) -> DataFrame:
        coef = self.fits.select("symbol", F.element_at("coefs", F.col("best") + 1).alias("c"))
        return self.targets().join(F.broadcast(coef), "symbol").select(
            "symbol", *self.row_key, F.col("ret").alias("actual"), linear_prediction("c", "x").alias("predicted"))

    def mean_errors(self) -> DataFrame:
        """``symbol, mae``: the mean absolute error of :meth:`predictions`.

        All symbols of a block are predicted from its rows by one matrix product, without a
        row for each symbol and article.
        """
        coef = self.fits.select("symbol", F.element_at("coefs", F.col("best") + 1).alias("c"))
        returns = self.parts.block_prices.where(F.col("ret").isNotNull()).select("symbol", "block_start", "ret")
        rows = self.rows.select("block_start", F.expr(f"article_number div {ROWS_TOGETHER}").alias("piece"), "x")
        pieces = rows.select("block_start", "piece").distinct().toDF("block_start", "piece")
        models = returns.join(coef, "symbol").join(pieces, "block_start")
        keys = ["block_start", "piece"]
        sums = rows.groupBy(*keys).cogroup(models.groupBy(*keys)).applyInPandas(_absolute_errors, "symbol string, error double, n long")
        return sums.groupBy("symbol").agg((F.sum("error") / F.sum("n")).alias("mae"))

    def coefficients(self) -> DataFrame:
        best = self.fits.select("symbol", F.slice(F.element_at("coefs", F.col("best") + 1), 2, len(self.features)).alias("c"))
        names = F.array(*[F.lit(n) for n in self.features])
        ex = best.select("symbol", F.posexplode("c").alias("i", "coefficient")).where(F.col("coefficient") != 0)
        return ex.select("symbol", F.element_at(names, F.col("i") + 1).alias("feature"),
                         (F.col("i") + 1).cast("int").alias("position"), "coefficient")

    def top_features(self) -> DataFrame:
        """``symbol, top_feature``: the largest absolute coefficient, first feature on ties."""
        coefs = self.coefficients()
        top = coefs.groupBy("symbol").agg(
            F.max_by(F.col("feature"), F.struct(F.abs("coefficient"), -F.col("position"))).alias("top_feature"))
        return self.fits.select("symbol").join(top, "symbol", "left")

    def summary(self) -> DataFrame:
        coefs = self.coefficients()
        top = coefs.groupBy("symbol").agg(
            F.max_by(F.struct("feature", "coefficient"), F.struct(F.abs("coefficient"), -F.col("position"))).alias("_t"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "feature"))), lambda s: s["feature"]),
                         ", ").alias("nonzero_features"),
        )
        out = self.fits.join(top, "symbol", "left").join(self.mean_errors(), "symbol", "left")
        return out.select(
            "symbol",
            F.element_at("lambdas", F.col("best") + 1).alias("lambda_min"),
            F.col("_t.feature").alias("top_feature"),
            F.col("_t.coefficient").alias("top_coefficient"),
            F.coalesce("nonzero_features", F.lit("")).alias("nonzero_features"),
            "total_rows", "mse", F.sqrt("mse").alias("rmse"), "mae", "r2",
        )

    def cv_curve(self) -> DataFrame:
        z = F.arrays_zip("lambdas", "cv_mean", "cv_se", "nonzero")
        ex = self.fits.select("symbol", F.posexplode(z).alias("i", "v"))
        return ex.select("symbol", (F.col("i") + 1).cast("int").alias("step"), F.col("v.lambdas").alias("lambda"),
                         F.col("v.cv_mean").alias("cv_mean"), F.col("v.cv_se").alias("cv_se"),
                         F.col("v.nonzero").cast("long").alias("nonzero"))

    def path(self) -> DataFrame:
        names = F.array(F.lit("(Intercept)"), *[F.lit(n) for n in self.features])
        ex = self.fits.select("symbol", F.posexplode(F.arrays_zip("lambdas", "coefs")).alias("i", "v"))
        ex = ex.select("symbol", (F.col("i") + 1).cast("int").alias("step"), F.col("v.lambdas").alias("lambda"),
                       F.posexplode("v.coefs").alias("j", "coefficient"))
        ex = ex.where((F.col("j") == 0) | (F.col("coefficient") != 0))
        return ex.select("symbol", "step", "lambda", F.element_at(names, F.col("j") + 1).alias("feature"), "coefficient")


def lasso_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: cross-validated LASSO of the block return on text vectors."""
    return LassoStudy(spark, tables_dir).summary()


def lasso_cv_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LassoStudy(spark, tables_dir).cv_curve()


def lasso_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LassoStudy(spark, tables_dir).path()


def lasso_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LassoStudy(spark, tables_dir).coefficients()


def lasso_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LassoStudy(spark, tables_dir).predictions()


def write_lasso_summary(summary: DataFrame, path: str) -> None:
    summary.write.mode("overwrite").parquet(path)


def leaderboard(summary: DataFrame) -> DataFrame:
    """Ranks by fit, by top-coefficient strength and by penalty; ties share a rank.

    One row per symbol: the unpartitioned windows run over the symbol list only.
    """
    return summary.select(
        "symbol", "r2", F.rank().over(Window.orderBy(F.col("r2").desc_nulls_last())).cast("int").alias("r2_rank"),
        "top_feature", "top_coefficient",
        F.rank().over(Window.orderBy(F.abs("top_coefficient").desc_nulls_last())).cast("int").alias("coef_rank"),
        F.when(F.col("top_coefficient").isNotNull(), F.col("top_coefficient") > 0).alias("positive"),
        "lambda_min", F.rank().over(Window.orderBy(F.col("lambda_min").asc_nulls_last())).cast("int").alias("lambda_rank"),
    )


def lasso_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard(lasso_study(spark, tables_dir))


def frequent_features(summary: DataFrame, k: int = 10) -> DataFrame:
    """Features that are most often a symbol's top feature, ties kept."""
    counts = summary.where(F.col("top_feature").isNotNull()).groupBy("top_feature").agg(
        F.count(F.lit(1)).alias("n_symbols"))
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.col("n_symbols").desc())).cast("int"))
    return ranked.where(F.col("rank") <= k)


def frequent_top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_features(lasso_study(spark, tables_dir))


# ---------------------------------------------------------------- explanation

class Triggers:
    """The articles of the blocks of the ``k`` grid rows scoring highest on a feature.

    The panel's rows for a symbol are the grid rows, so a feature has the same trigger
    articles for every symbol that chose it: they are found, and summarised, once a feature.
    """

    def __init__(self, study: LassoStudy, top: DataFrame, k: int = TOP_ROWS):
        """``top`` holds each symbol's ``top_feature``, which may be null."""
        chosen = top.select("symbol", F.col("top_feature").alias("feature")).where(F.col("feature").isNotNull())
        #: ``symbol, feature``
        self.chosen = cut_lineage(chosen.join(study.parts.block_prices.select("symbol").distinct(), "symbol", "left_semi"))
        names = F.array(*[F.lit(n) for n in LASSO_FEATURES])
        long = study.rows.select("block_start", "article_number", F.posexplode("x").alias("_i", "value"))
        long = long.select("block_start", "article_number", "value",
                           F.element_at(names, F.col("_i") + 1).alias("feature")).where(F.col("value").isNotNull())
        w = Window.partitionBy("feature").orderBy(F.col("value").desc(), "block_start", "article_number")
        best = long.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
        blocks = best.join(self.chosen.select("feature").distinct(), "feature").select("feature", "block_start").distinct()
        arts = study.parts.grid.where(F.col("article_number") > 0)
        #: A row per feature and article.
        self.articles = arts.join(F.broadcast(blocks), "block_start").select(
            "feature", "block_start", "article_number", "title", "text", "sentiment",
            sentiment_category("sentiment").alias("sentiment_category"))

    def per_symbol(self, rows: DataFrame) -> DataFrame:
        """``rows`` of features for each symbol that chose the feature."""
        return rows.join(F.broadcast(self.chosen), "feature").select("symbol", *[c for c in rows.columns if c != "feature"])

    def summarised(self, summary: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``summary`` of each symbol's trigger articles, computed once a feature."""
        found = summary(self.articles.withColumnRenamed("feature", "symbol"))
        return self.per_symbol(found.withColumnRenamed("symbol", "feature"))


def find_triggers(spark: SparkSession, tables_dir: str, top_features: DataFrame | None = None) -> Triggers:
    """``top_features`` is an optional (symbol, top_feature) table; by default the LASSO
    study's choice."""
    study = LassoStudy(spark, tables_dir, ("title", "text", "sentiment"))
    return Triggers(study, top_features if top_features is not None else study.top_features())


def explain_triggers(spark: SparkSession, tables_dir: str, top_features: DataFrame | None = None) -> DataFrame:
    """Trigger articles of each symbol's top feature; see :func:`find_triggers`."""
    triggers = find_triggers(spark, tables_dir, top_features)
    return triggers.per_symbol(triggers.articles)


_STOP_ALTERNATION = "|".join(SNOWBALL_ENGLISH_STOPWORDS)


def clean_corpus(text: Column) -> Column:
    """Lower-case; delete ASCII punctuation and symbols, then digits, then whole
    stop words; collapse white space."""
    t = F.lower(text)
    t = F.regexp_replace(t, r"\p{Punct}", "")
    t = F.regexp_replace(t, r"\p{Nd}", "")
    t = F.regexp_replace(t, r"(?U)\b(?:" + _STOP_ALTERNATION + r")\b", "")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def top_words(triggers: DataFrame, min_n: int = 2, k: int = 100) -> DataFrame:
    """The most frequent cleaned words of each symbol's trigger articles."""
    docs = triggers.select("symbol", "article_number", "text").dropDuplicates(["symbol", "article_number"])
    words = docs.select("symbol", F.explode(F.split(clean_corpus(F.coalesce("text", F.lit(""))), " ")).alias("word"))
    counts = words.where(F.length("word") >= 3).groupBy("symbol", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("symbol").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.where(F.col("n") >= min_n).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def trigger_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_triggers(spark, tables_dir).summarised(top_words)


def sentiment_mix(triggers: DataFrame) -> DataFrame:
    """Trigger articles counted per sentiment category and per 0.1-wide centred bin."""
    cats = triggers.groupBy("symbol", F.col("sentiment_category").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("category"))
    k = F.ceil(F.col("sentiment") * 10.0 - 0.5).cast("long")
    bins = triggers.where(F.col("sentiment").isNotNull()).groupBy(
        "symbol", F.format_string("%.1f", k / 10.0).alias("bucket")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "kind", F.lit("bin"))
    return cats.unionByName(bins).select("symbol", "kind", "bucket", "n")


def trigger_sentiment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_triggers(spark, tables_dir).summarised(sentiment_mix)
