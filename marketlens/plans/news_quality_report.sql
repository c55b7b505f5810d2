-- Per language and HTTP status: null, unparseable and error bodies, articles, distinct urls, capped responses.
WITH r AS (
  SELECT *, payload IS NOT NULL AND json_valid(payload) AS ok_json FROM news_responses
), a AS (SELECT response_id, count(*) AS n, count(url) AS nu FROM (${parse_news}) GROUP BY response_id),
u AS (SELECT lang, 200 AS http_status, count(DISTINCT url) AS n_distinct_urls FROM (${parse_news}) GROUP BY lang)
SELECT r.lang, r.http_status, count(*) AS n_responses, count(*) FILTER (WHERE payload IS NULL) AS n_null_payload,
  count(*) FILTER (WHERE payload IS NOT NULL AND NOT ok_json) AS n_unparseable,
  count(*) FILTER (WHERE ok_json AND coalesce(json_extract_string(payload, '$.status'), '') <> 'ok') AS n_error,
  coalesce(sum(a.n), 0)::BIGINT AS n_articles, coalesce(any_value(u.n_distinct_urls), 0) AS n_distinct_urls,
  count(*) FILTER (WHERE a.n = 100) AS n_capped
FROM r LEFT JOIN a USING (response_id) LEFT JOIN u ON u.lang = r.lang AND u.http_status = r.http_status
GROUP BY r.lang, r.http_status
