-- Per symbol with both classes: ROC points at +infinity and every distinct score.
WITH s AS (SELECT * FROM (${scored_blocks})),
n AS (SELECT symbol, count(*) FILTER (WHERE label = 1) AS np, count(*) FILTER (WHERE label = 0) AS nn FROM s GROUP BY symbol
      HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0),
t AS (SELECT DISTINCT symbol, score AS threshold FROM s WHERE symbol IN (SELECT symbol FROM n)),
pts AS (
  SELECT t.symbol, t.threshold,
    (SELECT count(*) FROM s WHERE s.symbol = t.symbol AND s.label = 0 AND s.score >= t.threshold) / any_value(n.nn) AS fpr,
    (SELECT count(*) FROM s WHERE s.symbol = t.symbol AND s.label = 1 AND s.score >= t.threshold) / any_value(n.np) AS tpr
  FROM t JOIN n USING (symbol) GROUP BY t.symbol, t.threshold
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY threshold DESC) AS INTEGER) AS point, threshold, fpr, tpr FROM pts
UNION ALL
SELECT symbol, 0, CAST('infinity' AS DOUBLE), 0.0, 0.0 FROM n
