-- Gap-filled 4-hour article grid over the deduplicated articles.
WITH a AS (
  SELECT *, date_trunc('day', ts) + INTERVAL 4 HOUR * (hour(ts) // 4) AS block_start
  FROM (${articles}) WHERE ts IS NOT NULL
), cal AS (
  SELECT d.day + INTERVAL 4 HOUR * k AS block_start
  FROM (SELECT DISTINCT CAST(ts AS DATE) AS day FROM a) d, range(0, 6) r(k)
), counts AS (
  SELECT block_start, count(*) AS n FROM a GROUP BY block_start
), c AS (
  SELECT cal.block_start,
         CAST(cal.block_start AS DATE) AS date,
         lpad(CAST(hour(cal.block_start) AS VARCHAR), 2, '0') || ':00–' || lpad(CAST((hour(cal.block_start) + 4) % 24 AS VARCHAR), 2, '0') || ':00' AS interval_4h,
         row_number() OVER (ORDER BY cal.block_start) AS time_block_count,
         coalesce(counts.n, 0) AS article_count
  FROM cal LEFT JOIN counts USING (block_start)
)
SELECT c.block_start, c.date, c.interval_4h, strftime(c.date, '%Y-%m-%d') || ' ' || c.interval_4h AS time_block,
       c.time_block_count, c.article_count,
       coalesce(a.article_number, 0) AS article_number, a.ts, a.title, a.text, a.sources, a.sentiment
FROM c LEFT JOIN a USING (block_start)
