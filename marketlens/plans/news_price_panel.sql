-- The grid times the 60min symbols, with each block's prices and return.
WITH g AS (${grid}), p AS (${block_prices})
SELECT p.symbol, g.block_start, g.article_number, g.time_block, g.time_block_count, g.article_count, g.sentiment,
       p.open, p.high, p.low, p.close, p.volume, p.ret, p.ret * 100 AS ret_pct
FROM g JOIN p USING (block_start)
