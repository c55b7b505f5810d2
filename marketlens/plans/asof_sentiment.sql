-- Each daily price row with the latest daily sentiment at most one day old.
SELECT symbol, date, close, ret, direction, sentiment_date, sentiment_mean, sentiment_std, sentiment_count
FROM (${asof_rows})
