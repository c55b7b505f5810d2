-- Per language, the newest 100 distinct-url articles naming a topic and an impact phrase.
WITH p AS (SELECT * FROM (${parse_news})),
d AS (SELECT DISTINCT ON (lang, url) * FROM p ORDER BY lang, url, response_id, pos),
t AS (SELECT *, lower(concat_ws(chr(1), title, description, content)) AS x FROM d),
h AS (
  SELECT * FROM t
  WHERE (contains(x, 'tariff') OR contains(x, 'duties') OR contains(x, 'levies') OR contains(x, '关税')
         OR contains(x, 'aranceles') OR contains(x, 'tarifs'))
    AND (contains(x, 'market') OR contains(x, 'stock') OR contains(x, 'shares') OR contains(x, '市场')
         OR contains(x, 'mercado') OR contains(x, 'marché'))
), r AS (
  SELECT *, row_number() OVER (PARTITION BY lang ORDER BY try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') DESC NULLS LAST, url ASC NULLS LAST) AS rank
  FROM h
)
SELECT lang, CAST(rank AS INTEGER) AS rank, url, published_at, title, source_name FROM r WHERE rank <= 100
