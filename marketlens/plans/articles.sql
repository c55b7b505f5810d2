-- Deduplicated, numbered articles: one row per exact text.
WITH s AS (
  SELECT DISTINCT ON (scrape_id) * FROM scraped_articles
), r AS (
  SELECT scrape_id, scraped_at, publish_date, publish_time, article_title AS title, source_title,
         CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS sentiment,
         coalesce(article_text, body_partial) AS text
  FROM s WHERE coalesce(article_text, body_partial) IS NOT NULL
), g AS (
  SELECT text,
    first(publish_date ORDER BY scraped_at, scrape_id) FILTER (WHERE publish_date IS NOT NULL) AS publish_date,
    first(publish_time ORDER BY scraped_at, scrape_id) FILTER (WHERE publish_time IS NOT NULL) AS publish_time,
    first(title ORDER BY scraped_at, scrape_id) FILTER (WHERE title IS NOT NULL) AS title,
    avg(sentiment) AS sentiment,
    coalesce(array_to_string(list_sort(list_distinct(list(source_title) FILTER (WHERE source_title IS NOT NULL))), '; '), '') AS sources
  FROM r GROUP BY text
), t AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(publish_time), '^\d{1,2}:\d{2}(:\d{2})?$') AND publish_date IS NOT NULL
         THEN try_strptime(strftime(publish_date, '%Y-%m-%d') || ' ' || trim(publish_time)
                || CASE WHEN length(trim(publish_time)) <= 5 THEN ':00' ELSE '' END, '%Y-%m-%d %H:%M:%S')
    END AS ts
  FROM g
)
SELECT row_number() OVER (ORDER BY ts NULLS LAST, text) AS article_number,
       ts, publish_date, publish_time, title, text, sources, sentiment
FROM t
