-- One row per article of each status-200 response whose body is valid JSON with status "ok".
WITH r AS (
  SELECT response_id, lang, payload FROM news_responses
  WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload) AND json_extract_string(payload, '$.status') = 'ok'
), a AS (
  SELECT response_id, lang, unnest(json_extract(payload, '$.articles[*]')) AS j,
         unnest(range(1, CAST(json_array_length(payload, '$.articles') AS BIGINT) + 1)) AS pos
  FROM r
)
SELECT response_id, CAST(pos AS INTEGER) AS pos, lang, j ->> 'publishedAt' AS published_at, j -> 'source' ->> 'name' AS source_name,
       j ->> 'author' AS author, j ->> 'title' AS title, j ->> 'description' AS description, j ->> 'content' AS content,
       j ->> 'url' AS url
FROM a
