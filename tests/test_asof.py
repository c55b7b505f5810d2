"""As-of join edge cases on rows built here."""

import datetime as dt

from marketlens.operators.asof import asof_join_days

D = dt.date(2025, 3, 10)


def run(spark, right_days, tolerance=1):
    left = spark.createDataFrame([("S", D)], "symbol string, date date")
    right = spark.createDataFrame([(D + dt.timedelta(days=k), float(k)) for k in right_days],
                                  "sentiment_date date, v double")
    return [(r.sentiment_date, r.v) for r in asof_join_days(left, right, "date", "sentiment_date", tolerance).collect()]


def test_same_day_wins_over_yesterday(spark):
    assert run(spark, [-1, 0]) == [(D, 0.0)]


def test_exactly_one_day_old_matches(spark):
    assert run(spark, [-1]) == [(D - dt.timedelta(days=1), -1.0)]


def test_two_days_old_or_only_future_news_drops_the_row(spark):
    assert run(spark, [-2]) == []
    assert run(spark, [1, 2]) == []


def test_empty_side_and_wider_tolerance(spark):
    assert run(spark, []) == []
    assert run(spark, [-3, -2], tolerance=3) == [(D - dt.timedelta(days=2), -2.0)]
