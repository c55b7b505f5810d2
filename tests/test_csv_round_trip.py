"""CSV written by the jobs comes back unchanged, and ragged cells are kept."""

import datetime

from marketlens.functions.timefns import combine_timestamp
from marketlens.operators.asof import asof_join_days
from marketlens.sources.transcripts import csv_text


def test_cells_beyond_the_header_are_kept():
    assert csv_text(b"a,b\n1,2,3\n4,5\n", "/x/hearing.csv") == "1 2 3\n4 5"


def test_seconds_above_59_do_not_parse(spark):
    df = spark.createDataFrame([(datetime.date(2025, 3, 1), t) for t in ("09:15:60", "09:15:59", "9:15")], "d date, t string")
    assert [r.ts and r.ts.second for r in df.select(combine_timestamp("d", "t").alias("ts")).collect()] == [None, 59, 0]


def test_equal_left_rows_stay_apart(spark):
    day = datetime.date(2025, 3, 1)
    left = spark.createDataFrame([(day, 1), (day, 1)], "date date, v int")
    right = spark.createDataFrame([(day, 0.5)], "seen date, score double")
    assert asof_join_days(left, right, "date", "seen").count() == 2
