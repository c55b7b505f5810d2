"""LASSO: solver optimality on planted data, and the 4-hour study checked against
its own design matrix rebuilt from the panel rows (small tables only)."""

import numpy as np
import pytest
from marketlens.models.moments import Moments
from marketlens.plans.studies import LASSO_FEATURES, LassoStudy


def moments_of(X, y):
    Z = np.hstack([np.ones((len(y), 1)), X, y[:, None]])
    return Moments((Z.T @ Z).ravel())


def objective(X, y, b0, beta, lam, mean, sd):
    r = y - b0 - X @ beta
    return (r @ r) / (2 * len(y)) + lam * np.abs(beta * sd).sum()


def kkt_violation(X, y, b0, beta, lam):
    mean, sd = X.mean(0), X.std(0)
    Zs = (X - mean) / np.where(sd > 0, sd, 1)
    r = y - b0 - X @ beta
    grad = Zs.T @ r / len(y)
    bs = beta * sd
    viol = np.where(bs != 0, np.abs(grad - lam * np.sign(bs)), np.maximum(np.abs(grad) - lam, 0))
    return viol[sd > 0].max()


@pytest.fixture(scope="module")
def study(spark, small_dir):
    return LassoStudy(spark, small_dir)


@pytest.fixture(scope="module")
def design(study):
    rows = study.rows.join(study.parts.block_prices.where("ret IS NOT NULL"), "block_start")
    return rows.select("symbol", "x", "ret", "fold").toPandas()


def test_moments_match_design(study, design):
    from marketlens.plans.studies import block_fold_moments

    got = {(r.symbol, r.fold): np.asarray(r.m) for r in block_fold_moments(study.rows, study.parts.block_prices).collect()}
    for (sym, fold), grp in design.groupby(["symbol", "fold"]):
        X = np.vstack(grp.x.to_numpy())
        Z = np.hstack([np.ones((len(grp), 1)), X, grp.ret.to_numpy()[:, None]])
        assert np.allclose(got[(sym, fold)], (Z.T @ Z).ravel(), rtol=1e-9, atol=1e-12)


def test_summary_laws_and_optimality(study, design):
    summary = study.summary().toPandas().set_index("symbol")
    fits = {r.symbol: r for r in study.fits.collect()}
    coefs = study.coefficients().toPandas()
    preds = study.predictions().toPandas()
    for sym, grp in design.groupby("symbol"):
        s = summary.loc[sym]
        X, y = np.vstack(grp.x.to_numpy()), grp.ret.to_numpy()
        fit = fits[sym]
        c = np.asarray(fit.coefs[fit.best])
        assert kkt_violation(X, y, c[0], c[1:], s.lambda_min) < 1e-3 * s.lambda_min + 1e-9
        assert s.total_rows == len(y)
        assert np.isclose(s.rmse ** 2, s.mse)
        assert s.r2 <= 1 + 1e-12
        p = preds[preds.symbol == sym]
        assert np.isclose(((p.actual - p.predicted) ** 2).mean(), s.mse, rtol=1e-6)
        assert np.isclose((p.actual - p.predicted).abs().mean(), s.mae, rtol=1e-6)
        mine = coefs[coefs.symbol == sym].sort_values("position")
        assert ", ".join(mine.feature) == s.nonzero_features
        if len(mine):
            assert mine.loc[mine.coefficient.abs().idxmax(), "feature"] == s.top_feature
        assert set(mine.feature) <= set(LASSO_FEATURES)


def test_cv_curve_laws(study):
    curve = study.cv_curve().toPandas()
    summary = study.summary().toPandas().set_index("symbol")
    for sym, c in curve.groupby("symbol"):
        c = c.sort_values("step")
        assert len(c) <= 100 and c.nonzero.iloc[0] == 0
        assert np.all(np.diff(c["lambda"]) < 0)
        ratios = np.log(c["lambda"].to_numpy())
        assert np.allclose(np.diff(ratios), np.diff(ratios)[0])
        assert np.isclose(c.loc[c.cv_mean.idxmin(), "lambda"], summary.loc[sym, "lambda_min"])


def test_predictions_are_dealt_by_their_number(spark, small_dir, monkeypatch):
    """Each grid row is predicted for every symbol, so no task may get too many of them."""
    from marketlens.plans import panel, studies

    monkeypatch.setattr(panel, "PAIRS_PER_TASK", 50)
    rows = studies.LassoStudy(spark, small_dir).targets().selectExpr("spark_partition_id() AS task").toPandas()
    assert rows["task"].nunique() >= len(rows) // 100 > 1


def test_mean_errors_are_those_of_the_predictions(spark, small_dir):
    from pyspark.sql import functions as F

    study = LassoStudy(spark, small_dir)
    error = F.abs(F.col("actual") - F.col("predicted"))
    expected = {r.symbol: r.mae for r in study.predictions().groupBy("symbol").agg(F.avg(error).alias("mae")).collect()}
    assert expected and {r.symbol: r.mae for r in study.mean_errors().collect()} == pytest.approx(expected)


@pytest.mark.parametrize("daily", [False, True])
def test_lifted_moments_are_those_of_the_rows(spark, monkeypatch, daily):
    import datetime as dt

    from pyspark.sql import functions as F

    from marketlens.models import moments

    monkeypatch.setattr(moments, "LIFT_SYMBOLS", 2)
    monkeypatch.setattr(moments, "LIFT_BLOCKS", 3)
    rng = np.random.default_rng(2)
    blocks = [dt.datetime(2025, 1, 1 + i // 2, 4 * (i % 2)) for i in range(10)]
    rows = [(blocks[i % 10], i % 3, rng.random(2).tolist()) for i in range(60)]
    targets = [(s, b, None if rng.random() < 0.3 else float(rng.random())) for s in "ABCDE" for b in blocks]
    df = spark.createDataFrame(rows, "block_start timestamp_ntz, fold int, x array<double>")
    returns = spark.createDataFrame(targets, "symbol string, block_start timestamp_ntz, y double")
    sums = moments.cross_moments(df, ["block_start", "fold"], F.concat(F.array(F.lit(1.0)), F.col("x")))
    lifted = moments.lift_block_moments(sums, returns, ["block_start"], ["fold"], daily).collect()
    expected = {}
    for symbol, start, y in targets:
        for block, fold, x in rows:
            if block == start and y is not None:
                z = np.array([1.0, *x, y])
                key = (symbol, start.date(), fold) if daily else (symbol, fold)
                expected[key] = expected.get(key, 0.0) + np.outer(z, z).ravel()
    got = {tuple(r)[:-1]: r.m for r in lifted}
    assert len(got) == len(lifted) and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in expected)
