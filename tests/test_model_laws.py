"""Laws that tie the model outputs together (their values depend on the fits)."""

import math

from pyspark.sql import functions as F

from marketlens.plans import direction, market, studies


def test_minute_lasso_laws(spark, sf_dir):
    got = direction.minute_lasso_study(spark, sf_dir).toPandas()
    rows = market.minute_panel(spark, sf_dir).where(F.col("ret").isNotNull()).groupBy("symbol").count().toPandas()
    counts = dict(zip(rows.symbol, rows["count"]))
    assert set(got.symbol) == set(counts)
    for r in got.itertuples():
        assert r.total_rows == counts[r.symbol]
        assert math.isclose(r.rmse ** 2, r.mse, rel_tol=1e-9)
        assert r.r2 is None or r.r2 <= 1 + 1e-12


def test_direction_outputs_agree(spark, sf_dir):
    study = direction.DirectionStudy(spark, sf_dir)
    metrics = study.metrics().toPandas()
    confusion = study.confusion().toPandas()
    pooled = direction.pooled(study.confusion()).toPandas()
    summary = direction.importance_summary(study.gains()).toPandas()
    gains = study.gains().toPandas()
    assert len(pooled) == 4 and pooled.freq.sum() == metrics.n_test.sum()
    for r in metrics.itertuples():
        c = confusion[confusion.symbol == r.symbol]
        assert c.freq.sum() == r.n_test
        hits = c[c.prediction == c.reference].freq.sum()
        assert math.isclose(hits / r.n_test, r.accuracy, rel_tol=1e-12)
        assert gains[gains.symbol == r.symbol].gain.sum() <= 1 + 1e-9
    assert (summary["rank"] <= 5).all()
    for feat, grp in gains.groupby("feature"):
        in_summary = summary[summary.feature == feat]
        if len(in_summary):
            assert math.isclose(in_summary.mean_gain.iloc[0], grp.gain.mean(), rel_tol=1e-9)


def test_leaderboard_ranks(spark):
    rows = [("A", 0.3, "vec_1", -0.5, 0.01), ("B", 0.3, None, None, 0.02), ("C", 0.1, "vec_2", 0.7, 0.01)]
    summary = spark.createDataFrame(rows, "symbol string, r2 double, top_feature string, top_coefficient double, "
                                          "lambda_min double")
    got = {r.symbol: r for r in studies.leaderboard(summary).collect()}
    assert (got["A"].r2_rank, got["B"].r2_rank, got["C"].r2_rank) == (1, 1, 3)
    assert (got["C"].coef_rank, got["A"].coef_rank, got["B"].coef_rank) == (1, 2, 3)
    assert (got["A"].positive, got["B"].positive, got["C"].positive) == (False, None, True)
    assert (got["A"].lambda_rank, got["C"].lambda_rank, got["B"].lambda_rank) == (1, 1, 3)
    top = {r.top_feature: (r.n_symbols, r.rank) for r in studies.frequent_features(summary).collect()}
    assert top == {"vec_1": (1, 1), "vec_2": (1, 1)}
