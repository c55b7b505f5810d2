-- Per 4-hour block of timed ingested scrapes: distinct scrapes, distinct texts, mean sentiment.
SELECT date_trunc('day', ts) + INTERVAL 4 HOUR * (hour(ts) // 4) AS block_start, count(*) AS n_rows,
       count(DISTINCT text) AS n_texts, avg(sentiment) AS mean_sentiment
FROM (${ingest_scraped_articles}) WHERE ts IS NOT NULL GROUP BY 1
