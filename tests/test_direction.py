"""Sentiment-as-signal jobs, grid roll-ups and the approximate scaler."""

import math

import numpy as np
import pytest

from marketlens.plans import direction, market, panel
from marketlens.sqlref import reference_sql
from tests import exact_trees
from tests.conftest import assert_same_rows

EXACT = [
    (direction.sentiment_auc, "sentiment_auc", ["symbol"]),
    (direction.sentiment_roc_curve, "sentiment_roc_curve", ["symbol", "point"]),
    (direction.sentiment_direction_hit_rate, "sentiment_direction_hit_rate", ["symbol"]),
    (direction.block_category_mix, "block_category_mix", ["block_start"]),
    (panel.return_coverage, "return_coverage", ["symbol"]),
    (panel.high_to_high_returns, "high_to_high_returns", ["symbol", "block_start", "article_number"]),
]


@pytest.mark.parametrize("fn,name,key", EXACT, ids=[e[1] for e in EXACT])
def test_matches_sql(spark, sf_dir, duck, fn, name, key):
    assert_same_rows(fn(spark, sf_dir), duck.sql(reference_sql(name)).df(), key)


def test_roc_area_equals_auc(spark, sf_dir):
    roc = direction.sentiment_roc_curve(spark, sf_dir).toPandas()
    auc = direction.sentiment_auc(spark, sf_dir).toPandas().set_index("symbol")
    for sym, pts in roc.groupby("symbol"):
        pts = pts.sort_values("point")
        area = np.sum(np.diff(pts.fpr) * (pts.tpr.to_numpy()[1:] + pts.tpr.to_numpy()[:-1]) / 2)
        assert math.isclose(area, auc.loc[sym, "auc"], rel_tol=1e-9)
        assert (pts.fpr.iloc[-1], pts.tpr.iloc[-1]) == (1.0, 1.0)


def test_booster_auc_matches_pair_counting():
    rng = np.random.default_rng(1)
    y = rng.integers(0, 2, 200).astype(float)
    p = np.round(rng.random(200), 1)  # many ties
    pos, neg = p[y == 1], p[y == 0]
    pairs = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert math.isclose(exact_trees.auc(y, p), pairs, rel_tol=1e-12)
    assert exact_trees.auc(np.ones(5), np.arange(5.0)) is None


def test_booster_learns_a_threshold_and_stops_early():
    rng = np.random.default_rng(2)
    X = rng.random((300, 3))
    X[rng.random(300) < 0.1, 1] = np.nan  # missing values are allowed
    y = (X[:, 0] > 0.6).astype(float)
    model, best = exact_trees.fit(X[:200], y[:200], 100, 4, 0.1, X[200:], y[200:], patience=10)
    assert best < 100 and len(model.trees) <= best + 10
    assert np.mean((model.proba(X[200:], best) > 0.5) == y[200:]) > 0.95
    shares = model.gain_shares(best)
    assert max(shares, key=shares.get) == 0 and sum(shares.values()) <= 1 + 1e-12


def test_binomial_tail_example():
    assert math.isclose(exact_trees.binomial_tail(8, 10), 0.0546875, rel_tol=1e-12)


def test_etf_direction_laws(spark, sf_dir):
    res = direction.etf_direction_study(spark, sf_dir).toPandas()
    split = market.etf_split_scale(spark, sf_dir).toPandas()
    for r in res.itertuples():
        rows = split[split.symbol == r.symbol]
        assert r.n_train == (rows.split == "train").sum() and r.n_test == (rows.split == "test").sum()
        correct = round(r.accuracy * r.n_test)
        assert math.isclose(r.p_value, exact_trees.binomial_tail(correct, r.n_test), rel_tol=1e-9)
        assert math.isclose(r.rmse ** 2, 1 - r.accuracy, abs_tol=1e-9)


def test_approx_robust_scale_within_rank_bound(spark, sf_dir):
    exact = market.etf_split_scale(spark, sf_dir).toPandas().set_index(["symbol", "date"])
    approx = market.approx_robust_scale(spark, sf_dir).toPandas().set_index(["symbol", "date"])
    assert set(exact.index) == set(approx.index)
    assert (exact.loc[approx.index, "split"] == approx.split).all()
    assert (exact.loc[approx.index, "direction"] == approx.direction).all()
    train = approx[approx.split == "train"]
    for _, own in train.groupby(level="symbol"):
        for values in np.array([list(f) for f in own.features], dtype=float).T:
            v = np.sort(values[~np.isnan(values)])
            slack = 0.01 * len(v) + 1

            def near(q):
                return v[max(0, math.floor(q * (len(v) - 1) - slack)):math.ceil(q * (len(v) - 1) + slack) + 1]

            # the centre is a training value near the median's rank; the quartiles are one apart
            assert np.isclose(near(0.5), 0, atol=1e-9).any()
            apart = near(0.75)[None, :] - near(0.25)[:, None]
            assert np.isclose(apart, 1, atol=1e-6).any() or np.isclose(apart, 0, atol=1e-9).any()


def test_every_row_counts_however_a_symbol_is_spread(spark):
    """A large symbol is fitted and scored in many blocks; all of its test rows count."""
    from pyspark.sql import functions as F

    rng = np.random.default_rng(4)
    rows = []
    for sym, n in (("SMALL", 40), ("LARGE", 400), ("TINY", 9)):
        for i in range(n):
            a, b = float(rng.random()), (None if i % 9 == 0 else float(rng.random()))
            rows.append((sym, [a, b], int(a > 0.5), i))
    df = spark.createDataFrame(rows, "symbol string, x array<double>, label int, _order long")
    df = df.withColumn("_order", F.xxhash64(F.lit(1), "_order"))
    fits = direction.classify_per_symbol(df, rounds=20, depth=2, eta=0.3, patience=5, min_rows=30, block_rows=50)
    metrics = {r.symbol: r for r in fits.metrics().collect()}
    scored = fits.scored.toPandas()
    assert set(metrics) == {"SMALL", "LARGE"}
    for sym, n in (("SMALL", 40), ("LARGE", 400)):
        r, own = metrics[sym], scored[scored.symbol == sym]
        assert r.n_train == math.ceil(0.7 * n) and r.n_train + r.n_test == n
        assert len(own) == r.n_test == r.tp + r.fp + r.tn + r.fn
        assert r.accuracy == (own.label == own.prediction).mean() > 0.8
        assert math.isclose(r.auc, exact_trees.auc(own.label.to_numpy(), own.prob.to_numpy()), rel_tol=1e-9)
        for share in ("gain", "cover", "frequency"):
            assert math.isclose(sum(g[share] for g in r.importances), 1.0, rel_tol=1e-9)


@pytest.mark.parametrize("patience,block_rows", [(None, 1000), (4, 1000), (None, 100), (4, 40)])
def test_histogram_trees_equal_exact_greedy_trees(spark, patience, block_rows):
    """With fewer different values than bins, both learners must find the same trees. Test
    rows repeat values of training rows: between two of them, either side of a cut is right."""
    rng = np.random.default_rng(8)
    rows, plain = [], {}
    for sym, n in (("A", 230), ("B", 90)):
        x = np.round(rng.normal(size=(n, 3)), 1)
        x[rng.random((n, 3)) < 0.1] = np.nan
        y = (np.nan_to_num(x[:, 0]) * np.nan_to_num(x[:, 1]) + rng.normal(size=n) / 2 > 0).astype(int)
        late = np.arange(n) >= 0.6 * n
        x[late] = x[rng.integers(0, (~late).sum(), late.sum())]
        rows += [(sym, [None if np.isnan(v) and i % 2 else float(v) for v in row], int(label), i, "test" if t else "train")
                 for i, (row, label, t) in enumerate(zip(x, y, late))]
        model, best = exact_trees.fit(x[~late], y[~late], 12, 3, 0.3, x[late], y[late], patience)
        plain[sym] = best, sorted(zip(y[late].tolist(), np.round(model.proba(x[late], best), 9))), model.importances(best)
    df = spark.createDataFrame(rows, "symbol string, x array<double>, label int, _order long, split string")
    fits = direction.classify_per_symbol(df, rounds=12, depth=3, eta=0.3, patience=patience, block_rows=block_rows)
    scored = fits.scored.toPandas()
    for r in fits.models.collect():
        best, probabilities, importances = plain[r.symbol]
        own = scored[scored.symbol == r.symbol]
        assert r.best_round == best
        assert np.allclose(sorted(zip(own.label, own.prob)), probabilities, atol=1e-6)
        assert np.allclose([[g.feature, g.gain, g.cover, g.frequency] for g in r.importances],
                           [[f, *shares] for f, shares in sorted(importances.items())])


def test_given_split_is_kept(spark):
    rows = [("F", [float(i)], int(i % 2), i, "train" if i < 7 else "test") for i in range(10)]
    df = spark.createDataFrame(rows, "symbol string, x array<double>, label int, _order long, split string")
    fits = direction.classify_per_symbol(df, rounds=3, depth=2, eta=0.1)
    r = fits.models.first()
    assert (r.n_train, r.n_test, r.best_round) == (7, 3, 3)
    assert sorted(x.label for x in fits.scored.collect()) == [0, 1, 1]


def test_ols_matches_direct_least_squares(spark, sf_dir):
    rows = direction.high_study_rows(spark, sf_dir, direction.OLS_FEATURES).toPandas()
    got = direction.ols_study(spark, sf_dir).toPandas()
    complete = np.array([not np.isnan(np.array(list(x), dtype=float)).any() for x in rows.x])
    rows = rows[rows.high_ret.notna() & complete]
    assert len(got) == len(rows)
    for sym, own in rows.groupby("symbol"):
        X = np.column_stack([np.ones(len(own)), np.array([list(x) for x in own.x], dtype=float)])
        y = own.high_ret.to_numpy()
        own = own.assign(fitted=X @ np.linalg.lstsq(X, y, rcond=None)[0])
        both = own.merge(got[got.symbol == sym], on=["block_start", "article_number"])
        assert len(both) == len(own)
        assert np.allclose(both.fitted, both.predicted, atol=1e-6 * max(1.0, np.abs(y).max()))
        r2 = both.r_squared.iloc[0]
        if np.std(y) > 1e-9 and np.std(own.fitted) > 1e-6:
            assert math.isclose(r2, np.corrcoef(y, own.fitted)[0, 1] ** 2, abs_tol=1e-6)


def test_minute_direction_counts(spark, sf_dir):
    from pyspark.sql import functions as F

    got = direction.minute_direction_study(spark, sf_dir).toPandas().set_index("symbol")
    rows = market.minute_panel(spark, sf_dir).where(F.col("ret").isNotNull()).groupBy("symbol").count().collect()
    assert set(got.index) == {r.symbol for r in rows if r["count"] >= 30}
    for r in rows:
        if r["count"] >= 30:
            assert got.loc[r.symbol, "n_train"] == math.ceil(0.7 * r["count"])
            assert got.loc[r.symbol, "n_test"] == r["count"] - math.ceil(0.7 * r["count"])


def test_least_squares_from_sums_of_shared_rows(spark):
    """Rows are summed by block, not for each symbol: a block's later rows have no change."""
    x = [0.5, 2.0, 1.0, 4.0, 3.5]
    grid = spark.createDataFrame([(1, 1, [x[0]]), (1, 2, [x[1]]), (2, 3, [x[2]]), (2, 4, [x[3]]), (3, 5, [x[4]])],
                                 "block_start int, article_number long, x array<double>")
    changes = spark.createDataFrame([("A", 1, 9.0, None), ("A", 2, 9.5, 5.0), ("A", 3, 9.0, -4.0)],
                                    "symbol string, block_start int, high double, first_change double")
    fit = direction.ols_fit(grid, changes).first()
    y, used = np.array([0.0, 5.0, 0.0, -4.0]), np.array(x[1:])
    want = np.linalg.lstsq(np.column_stack([np.ones(4), used]), y, rcond=None)[0]
    assert np.allclose(fit.coef, want)
    assert math.isclose(fit.r_squared, np.corrcoef(used, y)[0, 1] ** 2)


def test_minute_rows_without_numbering_pairs(spark, monkeypatch):
    """Made-up articles and bars: symbols miss minutes, and one minute has many articles."""
    from marketlens.plans import direction

    numbered = []
    number_rows = direction.number_rows
    monkeypatch.setattr(direction, "number_rows", lambda df, *args: numbered.append(df.count()) or number_rows(df, *args))
    minute = [0] * 2 + [1] * 9 + [2] + [3] * 3 + [5] * 12 + [6] * 4
    arts = spark.createDataFrame([(i, m, "x" * (i % 14 + 1) + " yy" * (i % 5)) for i, m in enumerate(minute)], "scrape_id long, m int, text string")
    arts = arts.selectExpr("scrape_id", "text", "timestampadd(SECOND, 60 * m + 7, timestamp_ntz'2025-04-14 09:30:00') AS ts")
    moves = [(s, m, None if (s, m) == ("B", 2) else m / 8 + 1) for s, missing in (("A", {9}), ("B", {1}), ("C", {0, 2, 3})) for m in range(8) if m not in missing]
    bars = spark.createDataFrame(moves, "symbol string, m int, ret double").selectExpr(
        "symbol", "ret", "timestampadd(MINUTE, m, timestamp_ntz'2025-04-14 09:30:00') AS minute_ts")
    found = {(r.symbol, r.scrape_id): r for r in direction.match_minutes(arts, bars).collect()}
    vectors = {r.scrape_id: r.vec for r in found.values()}
    n = 0
    for symbol in "ABC":
        returns = {m: ret for s, m, ret in moves if s == symbol and ret is not None}
        own = [i for i, m in enumerate(minute) if m in returns]
        for at, i in enumerate(own):
            row, n = found[symbol, i], n + 1
            assert row.ret == returns[minute[i]] and row.vec_lag5 == (vectors[own[at - 5]] if at >= 5 else None)
    assert n == len(found) > len(minute) and numbered == [len(minute)]
