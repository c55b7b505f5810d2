-- Articles per minute and sentiment category.
SELECT date_trunc('minute', ts) AS minute, category, count(*) AS n FROM (${corpus_rows}) GROUP BY ALL
