-- 4-hour OHLCV per symbol and interval from current 60min and 1min bars.
SELECT symbol, bar_interval, date_trunc('day', ts) + INTERVAL 4 HOUR * (hour(ts) // 4) AS block_start,
  first(open ORDER BY ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
  last(close ORDER BY ts) FILTER (WHERE close IS NOT NULL) AS close, coalesce(sum(volume), 0)::BIGINT AS volume,
  count(*) AS n_bars,
  CASE WHEN first(open ORDER BY ts) FILTER (WHERE open IS NOT NULL) <> 0 THEN
    (last(close ORDER BY ts) FILTER (WHERE close IS NOT NULL) - first(open ORDER BY ts) FILTER (WHERE open IS NOT NULL))
    / first(open ORDER BY ts) FILTER (WHERE open IS NOT NULL) END AS ret
FROM (${current_bars}) WHERE bar_interval IN ('60min', '1min') GROUP BY ALL
