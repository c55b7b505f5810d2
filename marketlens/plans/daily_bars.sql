-- Daily OHLCV from a symbol's 60min bars (else its daily bars) with forward-filled close-to-close return.
WITH c AS (SELECT * FROM (${current_bars}) WHERE bar_interval IN ('60min', '1day')),
h AS (SELECT DISTINCT symbol FROM c WHERE bar_interval = '60min'),
b AS (SELECT * FROM c WHERE bar_interval = '60min' OR (bar_interval = '1day' AND symbol NOT IN (SELECT symbol FROM h))),
d AS (
  SELECT symbol, CAST(ts AS DATE) AS date,
    first(open ORDER BY ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY ts) FILTER (WHERE close IS NOT NULL) AS close, coalesce(sum(volume), 0)::BIGINT AS volume
  FROM b GROUP BY ALL
), f AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cc
  FROM d
), r AS (
  SELECT *, lag(cc) OVER (PARTITION BY symbol ORDER BY date) AS pc FROM f
)
SELECT symbol, date, open, high, low, close, volume,
  CASE WHEN pc IS NULL OR cc IS NULL OR pc = 0 OR cc = 0 THEN 0.0 ELSE cc / pc - 1 END AS ret,
  CASE WHEN (CASE WHEN pc IS NULL OR cc IS NULL OR pc = 0 OR cc = 0 THEN 0.0 ELSE cc / pc - 1 END) > 0 THEN 1 ELSE 0 END AS direction
FROM r
