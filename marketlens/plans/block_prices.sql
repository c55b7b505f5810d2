-- 4-hour OHLCV of every 60min symbol at every calendar block of the grid.
WITH v AS (
  SELECT symbol, ts, open, high, low, close, volume FROM (${current_bars}) WHERE bar_interval = '60min'
), b AS (
  SELECT symbol, date_trunc('day', ts) + INTERVAL 4 HOUR * (hour(ts) // 4) AS block_start,
    first(open ORDER BY ts) FILTER (WHERE open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low,
    last(close ORDER BY ts) FILTER (WHERE close IS NOT NULL) AS close,
    CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
  FROM v GROUP BY ALL
), cal AS (SELECT DISTINCT block_start FROM (${grid})), s AS (SELECT DISTINCT symbol FROM v)
SELECT s.symbol, cal.block_start, b.open, b.high, b.low, b.close, b.volume,
       CASE WHEN b.open <> 0 THEN (b.close - b.open) / b.open END AS ret
FROM cal CROSS JOIN s LEFT JOIN b ON b.symbol = s.symbol AND b.block_start = cal.block_start
