"""Small helpers on rows built here: CSV round trip, vendor bars, column
resolution, vector reshaping, tagged unions, block keys, clocks and p-values."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions.formatting import format_p
from marketlens.functions.timefns import block_key, floor_hours, split_block_key, to_wall_clock
from marketlens.operators.reshape import collect_vector, expand_vector, stack
from marketlens.sources.files import normalise_vendor_bars, read_csv, resolve_sentiment_columns, write_csv
from marketlens.tables import SCRAPED_ARTICLES


def test_csv_round_trip_keeps_quotes_commas_and_newlines(spark, tmp_path):
    rows = [(1, 'He said "yes", then\nleft', None, "T", "S", dt.date(2025, 3, 3), "09:00", 0.5, "en",
             dt.datetime(2025, 3, 3, 10))]
    df = spark.createDataFrame(rows, SCRAPED_ARTICLES)
    write_csv(df, str(tmp_path / "a"))
    back = read_csv(spark, str(tmp_path / "a"), SCRAPED_ARTICLES).collect()
    assert back[0].article_text == 'He said "yes", then\nleft' and back[0].body_partial is None


def test_vendor_columns_and_sentiment_columns(spark):
    df = spark.createDataFrame([("2025-03-03 10:00:00", "1.5", "2", "1", "1.8", "100")],
                               "Timestamp string, `1. open` string, `2. high` string, `3. low` string, "
                               "`4. close` string, `5. volume` string")
    out = normalise_vendor_bars(df, "AAA", ts_col="Timestamp").collect()[0]
    assert (out.symbol, out.open, out.close, out.volume) == ("AAA", 1.5, 1.8, 100)
    s = spark.createDataFrame([(dt.date(2025, 3, 3), 0.1)], "`Local date` date, `Sentiment score` double")
    assert resolve_sentiment_columns(s) == ("Local date", "Sentiment score")


def test_vectors_and_stack(spark):
    df = spark.createDataFrame([(1, [0.5, 0.25, 0.25])], "id int, v array<double>")
    wide = expand_vector(df, "v", "dim", 3)
    assert wide.columns == ["id", "dim_1", "dim_2", "dim_3"]
    assert collect_vector(wide, "dim", 3, "v").collect()[0].v == [0.5, 0.25, 0.25]
    both = stack({"a": df.select("id"), "b": df.select("id", F.lit(2).alias("extra"))}, "source")
    got = sorted((r.source, r.extra) for r in both.collect())
    assert got == [("a", None), ("b", 2)]


def test_block_keys_and_clocks(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 3, 23, 59, 59),), (dt.datetime(2025, 3, 3, 4, 0),)],
                               "ts timestamp_ntz")
    keys = [r.k for r in df.select(block_key(floor_hours("ts")).alias("k")).collect()]
    assert keys == ["2025-03-03 20:00–00:00", "2025-03-03 04:00–08:00"]
    d, label = split_block_key(F.lit(keys[0]))
    r = df.limit(1).select(d, label).collect()[0]
    assert r.date == dt.date(2025, 3, 3) and r.interval_4h == "20:00–00:00"
    z = spark.createDataFrame([("2025-04-25T17:25:58Z",), ("2025-04-25 09:30:00-04:00",)], "s string")
    assert [r.t for r in z.select(to_wall_clock("s").alias("t")).collect()] == [
        dt.datetime(2025, 4, 25, 17, 25, 58), dt.datetime(2025, 4, 25, 9, 30)]


def test_format_p(spark):
    df = spark.createDataFrame([(0.0546875,), (0.00001234,)], "p double")
    assert [r.f for r in df.select(format_p("p").alias("f")).collect()] == ["0.0547", "1.23e-05"]
