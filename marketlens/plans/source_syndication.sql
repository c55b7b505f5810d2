-- Per outlet: rows, distinct texts, and texts that other outlets carried too.
WITH s AS (
  SELECT source_title, coalesce(article_text, body_partial) AS text
  FROM (SELECT DISTINCT ON (scrape_id) * FROM scraped_articles)
  WHERE source_title IS NOT NULL AND coalesce(article_text, body_partial) IS NOT NULL
), p AS (SELECT DISTINCT text, source_title FROM s),
spread AS (SELECT text, count(*) AS k FROM p GROUP BY text),
o AS (SELECT source_title, count(*) AS n_texts, count(*) FILTER (WHERE k > 1) AS n_shared FROM p JOIN spread USING (text) GROUP BY 1)
SELECT source_title, n_rows, n_texts, n_shared, n_shared / n_texts AS shared_share
FROM o JOIN (SELECT source_title, count(*) AS n_rows FROM s GROUP BY 1) USING (source_title)
