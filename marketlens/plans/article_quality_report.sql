-- Per scrape date: repeats, blank, textless, teaser-only, untitled, undated, unscored and late rows.
WITH t AS (
  SELECT CAST(scraped_at AS DATE) AS scrape_date, count(*) AS n_rows, count(*) - count(DISTINCT scrape_id) AS n_repeats
  FROM scraped_articles GROUP BY 1
), s AS (
  SELECT *, CAST(scraped_at AS DATE) AS scrape_date,
    CASE WHEN regexp_matches(trim(publish_time), '^\d{1,2}:\d{2}(:\d{2})?$') AND publish_date IS NOT NULL
         THEN try_strptime(strftime(publish_date, '%Y-%m-%d') || ' ' || trim(publish_time)
                || CASE WHEN length(trim(publish_time)) <= 5 THEN ':00' ELSE '' END, '%Y-%m-%d %H:%M:%S')
    END AS ts
  FROM (SELECT DISTINCT ON (scrape_id) * FROM scraped_articles)
), f AS (
  SELECT scrape_date,
    count(*) FILTER (WHERE article_text IS NULL AND body_partial IS NULL AND article_title IS NULL AND source_title IS NULL
                     AND publish_date IS NULL AND publish_time IS NULL AND sentiment IS NULL AND lang IS NULL) AS n_blank,
    count(*) FILTER (WHERE article_text IS NULL AND body_partial IS NULL) AS n_no_text,
    count(*) FILTER (WHERE article_text IS NULL AND body_partial IS NOT NULL) AS n_partial_only,
    count(*) FILTER (WHERE article_title IS NULL) AS n_no_title,
    count(*) FILTER (WHERE ts IS NULL) AS n_no_ts,
    count(*) FILTER (WHERE isnan(sentiment)) AS n_nan_sentiment,
    count(*) FILTER (WHERE sentiment IS NULL) AS n_null_sentiment,
    count(*) FILTER (WHERE scraped_at > ts + INTERVAL 1 DAY) AS n_late
  FROM s GROUP BY scrape_date
)
SELECT t.*, f.* EXCLUDE (scrape_date) FROM t JOIN f USING (scrape_date)
