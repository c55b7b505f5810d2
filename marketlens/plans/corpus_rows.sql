-- Timed ingested scrapes with word counts and sentiment categories (null score: no category).
SELECT scrape_id, ts, sentiment,
  CASE WHEN text IS NULL THEN NULL WHEN text = '' THEN 0
       ELSE len(regexp_split_to_array(text, '\s+')) - CASE WHEN regexp_matches(text, '\s$') THEN 1 ELSE 0 END END AS words,
  CASE WHEN sentiment IS NULL THEN NULL WHEN sentiment > 0.05 THEN 'Positive' WHEN sentiment < -0.05 THEN 'Negative'
       ELSE 'Neutral' END AS category
FROM (${ingest_scraped_articles}) WHERE ts IS NOT NULL
