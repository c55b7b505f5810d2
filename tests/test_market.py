"""Market-data jobs against their reference SQL."""

import pytest

from marketlens.plans import market
from marketlens.sqlref import reference_sql
from tests.conftest import assert_same_rows

EXACT = [
    ("load_price_bars", ["symbol", "bar_interval", "ts"]),
    ("upsert_price_bars", ["symbol", "bar_interval", "ts"]),
    ("bar_quality_report", ["symbol", "bar_interval"]),
    ("resample_bars_4h", ["symbol", "bar_interval", "block_start"]),
    ("daily_bars", ["symbol", "date"]),
    ("asof_sentiment", ["symbol", "date"]),
    ("etf_daily_features", ["symbol", "date"]),
    ("etf_split_scale", ["symbol", "date"]),
    ("company_hourly_bars", ["ts", "symbol"]),
    ("bars_to_long", ["ts", "symbol"]),
    ("world_index_bars", ["date", "index_name"]),
    ("sector_return_panel", ["sector", "date"]),
    ("minute_panel", ["scrape_id", "symbol"]),
]


@pytest.mark.parametrize("name,key", EXACT)
def test_matches_sql(spark, sf_dir, duck, name, key):
    got = getattr(market, name)(spark, sf_dir)
    assert_same_rows(got, duck.sql(reference_sql(name)).df(), key)


def test_load_price_bars_with_parameters(spark, sf_dir, duck):
    import datetime as dt

    got = market.load_price_bars(spark, sf_dir, symbols=["IVE", "NOPE"], start=dt.date(2025, 3, 10),
                                 end=dt.date(2025, 3, 20), intervals=["60min"])
    exp = duck.sql(f"""SELECT * FROM ({reference_sql('current_bars')})
                      WHERE symbol IN ('IVE', 'NOPE') AND bar_interval = '60min'
                        AND ts >= TIMESTAMP '2025-03-10' AND ts < TIMESTAMP '2025-03-20'""").df()
    assert len(exp) > 0
    assert_same_rows(got, exp, ["symbol", "bar_interval", "ts"])
