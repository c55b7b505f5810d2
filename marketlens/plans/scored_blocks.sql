-- Blocks with a return and a mean sentiment: label = up-block, score = mean sentiment.
SELECT symbol, block_start, mean_sentiment AS score, CASE WHEN ret > 0 THEN 1 ELSE 0 END AS label
FROM (${block_summary}) WHERE ret IS NOT NULL AND mean_sentiment IS NOT NULL
