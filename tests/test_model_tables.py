"""Tables behind the model plots: R² labels, directed ROC points, importances, minute paths."""

import datetime as dt

import numpy as np
import pytest

from marketlens.plans import direction


def test_r2_labels_drop_trailing_zeros(spark):
    df = spark.createDataFrame([("A", 0.1), ("B", 0.001), ("C", None), ("D", 1.0), ("E", 0.256)],
                               "symbol string, r_squared double")
    labels = {r[0] for r in df.select(direction.r2_label()).collect()}
    assert labels == {"A (R²=0.1)", "B (R²=0)", "C (R²=NA)", "D (R²=1)", "E (R²=0.26)"}


def test_r2_table_agrees_with_the_study(spark, small_dir):
    table = {r.symbol: (r.r_squared, r.label) for r in direction.ols_r2_table(spark, small_dir).collect()}
    study = direction.ols_study(spark, small_dir).groupBy("symbol").agg({"actual": "count"}).collect()
    fitted = direction.ols_study(spark, small_dir).toPandas()
    assert set(table) == {r.symbol for r in study}
    for symbol, rows in fitted.groupby("symbol"):
        r = np.corrcoef(rows.actual, rows.predicted)[0, 1]
        assert table[symbol][0] == pytest.approx(r * r, rel=1e-4)


def test_roc_turns_with_the_class_medians(spark):
    up = [("up", 1, 0.9), ("up", 1, 0.6), ("up", 0, 0.6), ("up", 0, 0.2)]
    down = [("down", 1 - label, p) for _, label, p in up]
    rows = spark.createDataFrame(up + down + [("one class", 1, 0.5)], "symbol string, label int, prob double")
    got = {s: p.sort_values("point") for s, p in direction.directed_roc(rows).toPandas().groupby("symbol")}
    assert set(got) == {"up", "down"}
    assert got["up"].threshold.tolist() == [np.inf, 0.9, 0.6, 0.2] and got["up"].higher_is_up.all()
    assert got["down"].threshold.tolist() == [-np.inf, 0.2, 0.6, 0.9] and not got["down"].higher_is_up.any()
    for points in got.values():
        assert np.trapezoid(points.tpr, points.fpr) == pytest.approx(0.875)


def test_minutes_match_articles_without_text(spark):
    minute = dt.datetime(2025, 1, 1, 9, 30)
    arts = spark.createDataFrame([(1, minute + dt.timedelta(seconds=5), None), (2, minute, "ab cd"),
                                  (3, minute + dt.timedelta(minutes=1), "ab")], "scrape_id long, ts timestamp_ntz, text string")
    bars = spark.createDataFrame([("A", minute, 0.5), ("B", minute, None)], "symbol string, minute_ts timestamp_ntz, ret double")
    got = {r.scrape_id: sum(r.vec) for r in direction.match_minutes(arts, bars).collect()}
    assert got == {1: 0.0, 2: 1.0}
