-- Ingested rows per sentiment category (null score is Neutral).
WITH c AS (
  SELECT CASE WHEN sentiment > 0.05 THEN 'Positive' WHEN sentiment < -0.05 THEN 'Negative' ELSE 'Neutral' END AS category
  FROM (${ingest_scraped_articles})
)
SELECT category, count(*) AS n, round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct FROM c GROUP BY category
