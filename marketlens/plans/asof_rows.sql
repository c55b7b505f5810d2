-- Daily price rows with the latest daily sentiment at most one day old, prices included.
WITH l AS (${daily_bars}), r AS (${daily_sentiment}),
m AS (
  SELECT l.symbol, l.date, max(r.date) AS sentiment_date FROM l JOIN r ON r.date BETWEEN l.date - 1 AND l.date GROUP BY ALL
)
SELECT l.symbol, l.date, l.close, l.ret, l.direction, m.sentiment_date, r.sentiment_mean, r.sentiment_std, r.sentiment_count,
       l.open, l.high, l.low, l.volume
FROM l JOIN m USING (symbol, date) JOIN r ON r.date = m.sentiment_date
