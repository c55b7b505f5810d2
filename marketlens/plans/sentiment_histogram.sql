-- Sentiment in width-0.1 bins centred on multiples of 0.1, closed on the right.
SELECT ceil(sentiment * 10 - 0.5) / 10 AS centre, count(*) AS n
FROM (${corpus_rows}) WHERE sentiment IS NOT NULL GROUP BY 1
