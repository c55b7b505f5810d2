"""News against prices: the reaction jobs match their reference SQL and keep their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.plans import reactions
from marketlens.sqlref import reference_sql
from tests.conftest import assert_same_rows, data_root, duck_for

JOBS = [
    (reactions.sentiment_lead_lag, ["symbol", "block_offset"]),
    (reactions.outlet_hit_rate, ["source_title", "symbol"]),
    (reactions.company_news_impact, ["symbol"]),
    (reactions.market_news_beta, ["symbol"]),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,key", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_sql(spark, tables, job, key):
    folder = str(data_root() / tables)
    expected = duck_for(folder).sql(reference_sql(job.__name__)).df()
    assert_same_rows(job(spark, folder), expected, key)


def test_tags_name_whole_symbols_only(spark):
    arts = spark.createDataFrame(
        [(1, "$ABCD rose, $abc fell"), (2, "buy $ABC, sell $ABC.B!"), (3, "$ABC$XY"), (4, None), (5, "ABC $ $ABCé")],
        "article int, text string").select("article", reactions.cashtags(F.col("text")).alias("tags"))
    symbols = spark.createDataFrame([("ABC",), ("ABC.B",), ("XY",)], "symbol string")
    got = {(r.article, r.symbol) for r in reactions.named_symbols(arts, symbols).collect()}
    assert got == {(2, "ABC"), (2, "ABC.B"), (3, "ABC"), (3, "XY")}


def test_lead_lag_skips_blocks_without_a_return(spark):
    start = dt.datetime(2025, 1, 1)
    sentiment, ret = [0.1, 0.2, None, 0.5, 0.4], [1.0, None, None, 2.0, 5.0]
    rows = [("A", start + dt.timedelta(hours=4 * i), s, r) for i, (s, r) in enumerate(zip(sentiment, ret))]
    rows.append(("B", start, None, None))
    blocks = spark.createDataFrame(rows, "symbol string, block_start timestamp_ntz, mean_sentiment double, ret double")
    got = {(r.symbol, r.block_offset): (r.n, r.correlation) for r in reactions.lead_lag(blocks).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        ("A", -1): 3, ("A", 0): 3, ("A", 1): 3, ("B", -1): 0, ("B", 0): 0, ("B", 1): 0}
    # next returns of 0.1, 0.2 and 0.5 are 2, 2 and 5
    assert got["A", 1][1] == pytest.approx(0.970725, abs=1e-6)
    assert got["B", 0][1] is None


def test_constant_sides_have_no_line(spark):
    rows = [("flat news", 0.1, r) for r in (0.1, 0.2, 0.3)] + [("flat price", s, 0.1) for s in (0.1, 0.2, 0.3)]
    got = {r.symbol: r for r in reactions.sentiment_line(
        spark.createDataFrame(rows, "symbol string, sentiment_mean double, return double")).collect()}
    assert (got["flat news"].beta, got["flat news"].intercept, got["flat news"].r_squared) == (None, None, None)
    assert got["flat price"].beta == pytest.approx(0) and got["flat price"].r_squared is None
