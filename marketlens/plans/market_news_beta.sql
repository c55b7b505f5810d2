-- Per symbol with daily bars: its daily return regressed on the latest daily sentiment at most one day old.
WITH c AS (
  SELECT symbol, ts, close, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev
  FROM (${current_bars}) WHERE bar_interval = '1day' AND close IS NOT NULL
), r AS (SELECT symbol, ts::DATE AS date, close / prev - 1 AS ret FROM c WHERE prev <> 0),
d AS (${daily_sentiment}),
x AS (
  SELECT r.symbol, r.ret AS y, coalesce(d0.sentiment_mean, d1.sentiment_mean) AS x
  FROM r LEFT JOIN d d0 ON d0.date = r.date LEFT JOIN d d1 ON d1.date = r.date - 1
  WHERE d0.date IS NOT NULL OR d1.date IS NOT NULL
), f AS (
  SELECT symbol, count(*) AS n, avg(x) AS mx, avg(y) AS my,
    CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS beta,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN covar_pop(x, y) ^ 2 / (var_pop(x) * var_pop(y)) END AS r_squared
  FROM x GROUP BY symbol
)
SELECT f.symbol, coalesce(l.index_name, s.sector_name) AS market, n, beta, my - beta * mx AS intercept, r_squared
FROM f LEFT JOIN listings l USING (symbol) LEFT JOIN sectors s USING (sector_id)
