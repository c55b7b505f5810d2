-- Per calendar block: articles per sentiment category (null sentiment is Neutral).
SELECT block_start, time_block, count(*) FILTER (WHERE article_number > 0) AS n_articles,
  count(*) FILTER (WHERE article_number > 0 AND sentiment > 0.05) AS n_positive,
  count(*) FILTER (WHERE article_number > 0 AND sentiment < -0.05) AS n_negative,
  count(*) FILTER (WHERE article_number > 0 AND (sentiment IS NULL OR sentiment BETWEEN -0.05 AND 0.05)) AS n_neutral
FROM (${article_grid}) GROUP BY block_start, time_block
