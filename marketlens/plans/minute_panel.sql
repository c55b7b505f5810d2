-- Every timed scrape against each minute symbol's bar of its minute.
WITH a AS (SELECT * FROM (${clean_scrapes}) WHERE ts IS NOT NULL),
g AS (SELECT DISTINCT block_start, time_block_count FROM (${article_grid})),
b AS (SELECT * FROM (${current_bars}) WHERE bar_interval = '1min'),
s AS (SELECT DISTINCT symbol FROM b)
SELECT a.scrape_id, s.symbol, date_trunc('minute', a.ts) AS minute_ts, g.time_block_count, a.sentiment, b.open, b.close,
  CASE WHEN b.open <> 0 THEN (b.close - b.open) / b.open END AS ret
FROM a CROSS JOIN s
LEFT JOIN g ON g.block_start = date_trunc('day', a.ts) + INTERVAL 4 HOUR * (hour(a.ts) // 4)
LEFT JOIN b ON b.symbol = s.symbol AND b.ts = date_trunc('minute', a.ts)
