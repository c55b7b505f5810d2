-- Time-ordered 70/30 split of the daily features, robust-scaled with training-row medians and quartiles.
WITH f AS (SELECT * FROM (${etf_daily_features})),
n AS (SELECT *, count(*) OVER (PARTITION BY symbol) AS n, row_number() OVER (PARTITION BY symbol ORDER BY date) AS r FROM f),
s AS (SELECT * EXCLUDE (n, r), CASE WHEN r <= floor(n * 0.7) THEN 'train' ELSE 'test' END AS split FROM n WHERE n >= 5),
u AS (UNPIVOT s ON COLUMNS(* EXCLUDE (symbol, date, direction, split)) INTO NAME feature VALUE x),
q AS (
  SELECT symbol, feature, quantile_cont(x, 0.5) AS m, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
  FROM u WHERE split = 'train' GROUP BY ALL
),
o AS (SELECT * FROM (VALUES ('sentiment_mean', 1), ('sentiment_std', 2), ('sentiment_count', 3), ('price_range', 4),
  ('price_change', 5), ('ma_3', 6), ('volatility_3', 7), ('volume_change_3', 8), ('sentiment_ma_3', 9),
  ('sentiment_volatility_3', 10), ('ma_5', 11), ('volatility_5', 12), ('volume_change_5', 13), ('sentiment_ma_5', 14),
  ('sentiment_volatility_5', 15), ('sentiment_momentum', 16), ('sentiment_price_impact', 17)) t(feature, k))
SELECT symbol, date, split, direction,
  list((x - m) / CASE WHEN iqr = 0 THEN 1 ELSE iqr END ORDER BY k) AS features
FROM u JOIN q USING (symbol, feature) JOIN o USING (feature) GROUP BY symbol, date, split, direction
