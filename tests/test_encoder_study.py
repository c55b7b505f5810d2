"""The LASSO study on wide vectors: moments, screening and whole results against direct computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from marketlens.models.moments import Moments
from marketlens.operators.lags import with_earlier
from marketlens.tables import read_table


def made_up_folds(rng, n, p, k=5):
    """Rows of one common mood and noise, and a target that three features carry."""
    x = rng.normal(size=(n, p)) + 2 * rng.normal(size=(n, 1))
    x[:, 3] = 1.0
    y = x[:, 0] - 0.5 * x[:, 1] + 0.2 * x[:, 2] + rng.normal(size=n)
    z = np.column_stack([np.ones(n), x, y])
    return [Moments(part.T @ part) for part in np.array_split(z, k)]


def test_earlier_rows_across_stretches(spark):
    rows = spark.range(1, 101).select(F.col("id").alias("pos"), F.when(F.col("id") % 7 > 0, F.col("id") * 10).alias("value"),
                                      (F.col("id") > 40).alias("late"))
    for stretch in (2, 10, 1000):
        got = {r.pos: r.old for r in with_earlier(rows, "pos", "value", 3, "old", stretch=stretch).collect()}
        assert got == {p: (p - 3) * 10 if p > 3 and (p - 3) % 7 else None for p in range(1, 101)}
    keyed = {r.pos: r.old for r in with_earlier(rows, "pos", "value", 3, "old", by=["late"], stretch=10).collect()}
    assert all(keyed[p] is None for p in (41, 42, 43)) and keyed[44] == 410
    plan = with_earlier(rows, "pos", "value", 3, "old")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


@pytest.fixture(scope="module")
def narrow(spark, small_dir):
    """Stored vectors cut to four values, with odd ones put in for the test."""
    stored = read_table(spark, small_dir, "article_vectors").select("scrape_id", F.slice("embedding", 1, 4).alias("embedding"))
    odd = F.when(F.col("scrape_id") % 50 == 1, F.array(F.lit(None).cast("float"), F.lit(float("nan")), F.lit(float("inf")), F.lit(1.0)))
    odd = odd.when(F.col("scrape_id") % 50 == 2, F.lit(None)).when(F.col("scrape_id") % 50 == 3, F.slice("embedding", 1, 2))
    return stored.withColumn("embedding", odd.otherwise(F.col("embedding")).cast("array<float>")).cache()
