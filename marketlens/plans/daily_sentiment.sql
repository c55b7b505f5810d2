-- Per publication date: mean, sample deviation and count of non-null, non-NaN scores; nulls become 0.
WITH s AS (SELECT DISTINCT ON (scrape_id) * FROM scraped_articles),
x AS (SELECT publish_date, CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS v FROM s WHERE publish_date IS NOT NULL)
SELECT publish_date AS date, coalesce(avg(v), 0) AS sentiment_mean, coalesce(stddev_samp(v), 0) AS sentiment_std,
       count(v) AS sentiment_count
FROM x GROUP BY publish_date
