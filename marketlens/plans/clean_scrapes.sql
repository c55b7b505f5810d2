-- Every scrape once: text = body else teaser (null without either), ts = date + trimmed time.
WITH s AS (SELECT DISTINCT ON (scrape_id) * FROM scraped_articles)
SELECT scrape_id, coalesce(article_text, body_partial) AS text, article_title AS title, source_title, publish_date,
  CASE WHEN regexp_matches(trim(publish_time), '^\d{1,2}:\d{2}(:\d{2})?$') AND publish_date IS NOT NULL
       THEN try_strptime(strftime(publish_date, '%Y-%m-%d') || ' ' || trim(publish_time)
              || CASE WHEN length(trim(publish_time)) <= 5 THEN ':00' ELSE '' END, '%Y-%m-%d %H:%M:%S')
  END AS ts,
  CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS sentiment, lang, scraped_at
FROM s
