-- Per equity: block returns with news that names it ($ and its symbol) against its other blocks.
WITH e AS (SELECT symbol FROM listings WHERE asset_class = 'equity'),
m AS (
  SELECT e.symbol, a.sentiment, date_trunc('day', a.ts) + INTERVAL 4 HOUR * (hour(a.ts) // 4) AS block_start
  FROM (${articles}) a JOIN e
    ON regexp_matches(coalesce(a.title, '') || chr(10) || a.text, '\$' || regexp_escape(e.symbol) || '([^\p{L}\p{Nd}]|$)')
  WHERE a.ts IS NOT NULL
), s AS (SELECT symbol, count(*) AS n_articles, avg(sentiment) AS mean_sentiment FROM m GROUP BY symbol),
r AS (
  SELECT symbol, ret, (symbol, block_start) IN (SELECT (symbol, block_start) FROM m) AS named
  FROM (${resample_bars_4h}) WHERE bar_interval = '60min' AND ret IS NOT NULL AND symbol IN (SELECT symbol FROM e)
), b AS (
  SELECT symbol, count(*) FILTER (WHERE named) AS named_blocks, count(*) FILTER (WHERE NOT named) AS other_blocks,
    avg(ret) FILTER (WHERE named) AS named_ret, avg(ret) FILTER (WHERE NOT named) AS other_ret,
    avg(abs(ret)) FILTER (WHERE named) AS named_move, avg(abs(ret)) FILTER (WHERE NOT named) AS other_move
  FROM r GROUP BY symbol
)
SELECT b.symbol, coalesce(n_articles, 0) AS n_articles, mean_sentiment, named_blocks, other_blocks,
       named_ret, other_ret, named_move, other_move
FROM b LEFT JOIN s USING (symbol)
