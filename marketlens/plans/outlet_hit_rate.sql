-- Per outlet and symbol: how often an article's sentiment sign calls the direction of its 4-hour block.
WITH s AS (
  SELECT DISTINCT ON (scrape_id) source_title, sentiment,
    CASE WHEN regexp_matches(trim(publish_time), '^\d{1,2}:\d{2}(:\d{2})?$') AND publish_date IS NOT NULL
         THEN try_strptime(strftime(publish_date, '%Y-%m-%d') || ' ' || trim(publish_time)
                || CASE WHEN length(trim(publish_time)) <= 5 THEN ':00' ELSE '' END, '%Y-%m-%d %H:%M:%S')
    END AS ts
  FROM scraped_articles
), a AS (
  SELECT source_title, sentiment > 0 AS up, date_trunc('day', ts) + INTERVAL 4 HOUR * (hour(ts) // 4) AS block_start
  FROM s WHERE source_title IS NOT NULL AND ts IS NOT NULL AND sentiment IS NOT NULL AND NOT isnan(sentiment)
), r AS (SELECT symbol, block_start, ret > 0 AS up FROM (${resample_bars_4h}) WHERE bar_interval = '60min' AND ret IS NOT NULL)
SELECT source_title, symbol, count(*) AS n, count(*) FILTER (WHERE a.up = r.up) AS hits,
       count(*) FILTER (WHERE a.up = r.up) / count(*) AS hit_rate
FROM a JOIN r USING (block_start) GROUP BY source_title, symbol
