-- Percent change of the block high from the previous panel row, per symbol.
WITH p AS (SELECT symbol, block_start, article_number, high,
                  lag(high) OVER (PARTITION BY symbol ORDER BY block_start, article_number) AS prev
           FROM (${news_price_panel}))
SELECT symbol, block_start, article_number, high,
       CASE WHEN prev <> 0 THEN (high - prev) / prev * 100 END AS high_ret,
       CASE WHEN prev <> 0 AND high IS NOT NULL THEN CASE WHEN (high - prev) / prev * 100 > 0 THEN 1 ELSE 0 END END AS up
FROM p
