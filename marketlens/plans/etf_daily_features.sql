-- The daily study's 17 features per fund and day; windows run over the as-of rows only.
WITH a AS (SELECT * FROM (${asof_rows}) WHERE symbol IN (SELECT symbol FROM listings WHERE asset_class = 'etf')),
w AS (
  SELECT *,
    CASE WHEN open <> 0 THEN (high - low) / open END AS pr,
    CASE WHEN open <> 0 THEN (close - open) / open END AS pc,
    count(*) OVER w3 AS n3, count(*) OVER w5 AS n5,
    avg(close) OVER w3 AS ma3, stddev_samp(ret) OVER w3 AS vol3, avg(volume) OVER w3 AS av3,
    avg(sentiment_mean) OVER w3 AS sm3, stddev_samp(sentiment_mean) OVER w3 AS sv3,
    avg(close) OVER w5 AS ma5, stddev_samp(ret) OVER w5 AS vol5, avg(volume) OVER w5 AS av5,
    avg(sentiment_mean) OVER w5 AS sm5, stddev_samp(sentiment_mean) OVER w5 AS sv5,
    sentiment_mean - lag(sentiment_mean) OVER (PARTITION BY symbol ORDER BY date) AS mom
  FROM a
  WINDOW w3 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date, direction, coalesce(sentiment_mean, 0) AS sentiment_mean, coalesce(sentiment_std, 0) AS sentiment_std,
  coalesce(sentiment_count, 0) AS sentiment_count, coalesce(pr, 0) AS price_range, coalesce(pc, 0) AS price_change,
  coalesce(CASE WHEN n3 = 3 THEN ma3 END, 0) AS ma_3, coalesce(CASE WHEN n3 = 3 THEN vol3 END, 0) AS volatility_3,
  coalesce(CASE WHEN n3 = 3 AND av3 <> 0 THEN volume / av3 END, 0) AS volume_change_3,
  coalesce(CASE WHEN n3 = 3 THEN sm3 END, 0) AS sentiment_ma_3, coalesce(CASE WHEN n3 = 3 THEN sv3 END, 0) AS sentiment_volatility_3,
  coalesce(CASE WHEN n5 = 5 THEN ma5 END, 0) AS ma_5, coalesce(CASE WHEN n5 = 5 THEN vol5 END, 0) AS volatility_5,
  coalesce(CASE WHEN n5 = 5 AND av5 <> 0 THEN volume / av5 END, 0) AS volume_change_5,
  coalesce(CASE WHEN n5 = 5 THEN sm5 END, 0) AS sentiment_ma_5, coalesce(CASE WHEN n5 = 5 THEN sv5 END, 0) AS sentiment_volatility_5,
  coalesce(mom, 0) AS sentiment_momentum, coalesce(sentiment_mean * pr, 0) AS sentiment_price_impact
FROM w
