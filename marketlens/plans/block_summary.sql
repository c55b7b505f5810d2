-- Per symbol and calendar block: article count, mean sentiment and the block's prices.
WITH g AS (${grid}), p AS (${block_prices}),
agg AS (SELECT block_start, count(ts) AS article_count, avg(sentiment) AS mean_sentiment FROM g GROUP BY block_start)
SELECT p.symbol, p.block_start, agg.article_count, agg.mean_sentiment, p.open, p.close, p.volume, p.ret
FROM p JOIN agg USING (block_start)
