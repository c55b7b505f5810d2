"""Scalar rules on edge values built here."""

from marketlens.functions.finance import bar_return, sentiment_category
from marketlens.functions.text import word_count


def test_sentiment_category_edges(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0500001,), (-0.0500001,), (None,), (float("nan"),)], "s double")
    got = [r.c for r in df.select(sentiment_category("s").alias("c")).collect()]
    assert got == ["Neutral", "Neutral", "Positive", "Negative", "Neutral", "Neutral"]
    none = [r.c for r in df.select(sentiment_category("s", null_as=None).alias("c")).collect()]
    assert none[-2:] == [None, None]


def test_word_count_edges(spark):
    df = spark.createDataFrame([(" a b",), ("a b ",), ("",), (None,), ("a\tb\nc",), ("   ",)], "t string")
    assert [r.n for r in df.select(word_count("t").alias("n")).collect()] == [3, 2, 0, None, 3, 1]


def test_bar_return_edges(spark):
    df = spark.createDataFrame([(10.0, 11.0), (0.0, 1.0), (None, 1.0), (2.0, None)], "o double, c double")
    assert [r.r for r in df.select(bar_return("o", "c").alias("r")).collect()] == [0.1, None, None, None]
