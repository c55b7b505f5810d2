-- Word counts in width-10 bins centred on multiples of 10, closed on the right.
SELECT CAST(ceil(words / 10.0 - 0.5) * 10 AS DOUBLE) AS centre, count(*) AS n
FROM (${corpus_rows}) WHERE words IS NOT NULL GROUP BY 1
