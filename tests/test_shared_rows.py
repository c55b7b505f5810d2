"""The 4-hour direction models, fitted without a row for every symbol and article."""

import numpy as np
import pandas as pd
import pytest

from marketlens.models import shared_rows
from marketlens.plans import direction


@pytest.fixture(scope="module")
def study(spark, sf_dir):
    return direction.DirectionStudy(spark, sf_dir)


@pytest.fixture(scope="module")
def plain(spark, sf_dir):
    """The same models from the table of all symbols' rows."""
    from pyspark.sql import functions as F

    rows = direction.high_study_rows(spark, sf_dir, direction.OLS_FEATURES).where("up IS NOT NULL").select(
        "symbol", "x", F.col("up").alias("label"), direction._hash_order("block_start", "article_number").alias("_order"))
    return direction.classify_per_symbol(rows, rounds=100, depth=4, eta=0.1, patience=10, min_rows=30)


def test_models_equal_those_of_separate_rows(study, plain):
    got, want = (f.metrics().toPandas().set_index("symbol").sort_index() for f in (study.fits, plain))
    assert len(got) and list(got.index) == list(want.index)
    for name in ("n_train", "n_test", "best_round", "tp", "fp", "tn", "fn"):
        assert (got[name] == want[name]).all(), name
    assert np.allclose(got["auc"].astype(float), want["auc"].astype(float), equal_nan=True)


def test_test_rows_are_kept_as_counts(study):
    """No row is written for a pair of symbol and article: equal scores share one."""
    scored = study.fits.scored.toPandas()
    assert not scored.duplicated(["symbol", "label", "prob"]).any()
    sizes = study.fits.models.toPandas().set_index("symbol")["n_test"]
    assert scored.groupby("symbol")["n"].sum().to_dict() == sizes.to_dict()


def test_roc_points_equal_those_of_separate_rows(study, plain):
    got, want = (points.toPandas().sort_values(["symbol", "point"]).reset_index(drop=True)
                 for points in (study.directed_roc(), direction.directed_roc(plain.scored)))
    assert len(got)
    pd.testing.assert_frame_equal(got, want)


def test_importances_equal_those_of_separate_rows(spark):
    """Made-up labels that follow from the features, missing for some rows of a symbol."""
    rng = np.random.default_rng(3)
    rows = [(b, i == 0, 10 * b + i, [float(b % 7), None if i == 3 else float(np.round(rng.random(), 2))], int(rng.integers(1 << 40)))
            for b in range(1, 31) for i in range(10)]
    labels = [(s, b, None if b % 5 == 0 else int(b % 7 > k), None if b % 11 == 0 else int(b % 7 > k))
              for k, s in ((2, "A"), (4, "B")) for b in range(1, 31)] + [("FEW", 1, 1, 0), ("FEW", 2, 0, 1)]
    rows = spark.createDataFrame(rows, "block int, first boolean, article_number long, x array<double>, _order long")
    labels = spark.createDataFrame(labels, "symbol string, block int, first_label int, later_label int")
    how = dict(rounds=10, depth=3, eta=0.3, patience=5, min_rows=30)
    got = {r.symbol: r for r in shared_rows.fit_shared(rows, labels, train_share=0.7, **how).collect()}
    pairs = rows.join(labels, "block").selectExpr("symbol", "x", "_order", "if(first, first_label, later_label) AS label")
    want = {r.symbol: r for r in direction.classify_per_symbol(pairs.where("label IS NOT NULL"), **how).models.collect()}
    assert set(got) == set(want) == {"A", "B"}
    for s in ("A", "B"):
        assert all(got[s][name] == want[s][name] for name in ("n_train", "n_test", "best_round"))
        assert got[s].importances and np.allclose(got[s].importances, want[s].importances)


def test_pooled_confusion_counts_every_test_row(study, plain):
    cells = direction.pooled(study.confusion()).toPandas().set_index(["prediction", "reference"])["freq"]
    scored = plain.scored.toPandas()
    assert len(cells) == 4 and cells.sum() == len(scored)
    for (prediction, label), freq in cells.items():
        assert freq == ((scored.prediction == prediction) & (scored.label == label)).sum()


def test_rare_values_are_told_apart(spark):
    """Made-up rows: one value is common, and a thousand others occur once each."""
    x = "array(if(id < 1000, id + 0.5D, 0D), if(id = 7, double('NaN'), CAST(NULL AS double)))"
    common, missing = shared_rows._value_edges(spark.range(200_000).selectExpr(f"{x} AS x"), 2)
    assert common.tolist() == [0.0] + [i + 0.5 for i in range(1000)] and not len(missing)
