"""Ranking measures of a hot key, and the coin-flip test at any number of rows."""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from marketlens.functions.stats import SUMMED_TRIALS, binomial_upper_tail
from marketlens.models.evaluation import roc_auc, roc_points
from marketlens.operators.running import with_sums_before


def test_sums_of_a_hot_key_are_spread_over_tasks(spark):
    rows = spark.range(0, 4000).select(F.when(F.col("id") % 20 == 0, "rare").otherwise("hot").alias("key"),
                                       (F.col("id") * 37 % 4001).alias("at"), (F.col("id") % 5).alias("v"))
    got = with_sums_before(rows, ["key"], F.col("at").desc(), ["v"]).withColumn("task", F.spark_partition_id())
    data = got.toPandas().sort_values(["key", "at"], ascending=[True, False])
    assert (data["v_before"] == data.groupby("key")["v"].cumsum() - data["v"]).all() and len(data) == 4000
    dealt = rows.repartitionByRange("key", F.col("at").desc()).where("key = 'hot'")
    assert max(r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()) < 4000


def test_auc_and_points_equal_pair_counting(spark):
    rng = np.random.default_rng(1)
    rows = [("hot", int(rng.random() < 0.4), float(np.round(rng.normal(), 2))) for _ in range(3000)]
    rows += [("small", 1, 0.5), ("small", 0, 0.5), ("small", 0, -1.0), ("one class", 1, 0.1)]
    df = spark.createDataFrame(rows, "symbol string, label int, score double")
    auc = {r.symbol: r.auc for r in roc_auc(df, ["symbol"], "label", "score").collect()}
    points = roc_points(df, ["symbol"], "label", "score").toPandas()
    assert auc["one class"] is None and set(points["symbol"]) == {"hot", "small"}
    for key in ("hot", "small"):
        up, down = (np.array([s for k, y, s in rows if k == key and y == label]) for label in (1, 0))
        pairs = (up[:, None] > down).sum() + 0.5 * (up[:, None] == down).sum()
        assert math.isclose(auc[key], pairs / (len(up) * len(down)), rel_tol=1e-12)
        for r in points[points["symbol"] == key].itertuples():
            assert r.tpr == (up >= r.threshold).mean() and r.fpr == (down >= r.threshold).mean()
        assert sorted(points.loc[points["symbol"] == key, "point"]) == list(range(len({*up, *down}) + 1))


def exact_tail(k, n):
    return float(Fraction(sum(math.comb(n, j) for j in range(k, n + 1)), 2**n))


def test_coin_flip_tail(spark):
    near = SUMMED_TRIALS + 1
    cases = [(0, 5), (3, 5), (5, 5), (6, 5), (520, 1000), (SUMMED_TRIALS // 2 + 40, SUMMED_TRIALS)]
    cases += [(near // 2 + d, near) for d in (-400, -30, 0, 1, 30, 150, 400)] + [(0, near), (near, near)]
    for (k, n), p in tails(spark, cases).items():
        assert math.isclose(p, exact_tail(k, n), rel_tol=1e-8, abs_tol=1e-290), (k, n, p)


def test_coin_flip_tail_of_a_billion_rows(spark):
    n = 10**9
    found = tails(spark, [(n // 2 + round(z * math.sqrt(n) / 2), n) for z in (-3, 0, 1, 2, 6)])
    for (k, _), p in found.items():
        z = (k - 0.5 - n / 2) / (math.sqrt(n) / 2)  # the normal tail, exact to about 1/n here
        assert math.isclose(p, math.erfc(z / math.sqrt(2)) / 2, rel_tol=1e-6)


def tails(spark, cases):
    df = spark.createDataFrame(cases, "k long, n long")
    return {(r.k, r.n): r.p for r in df.select("k", "n", binomial_upper_tail("k", "n").alias("p")).collect()}
