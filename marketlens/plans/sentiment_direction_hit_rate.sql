-- Per symbol: sign of block sentiment as a call of block direction, with an exact coin-flip p-value.
WITH s AS (SELECT *, CASE WHEN score > 0 THEN 1 ELSE 0 END AS pred FROM (${scored_blocks})),
c AS (
  SELECT symbol, count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp, count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE pred = 0 AND label = 0) AS tn, count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn, count(*) AS n
  FROM s GROUP BY symbol
), p AS (
  SELECT symbol, sum(exp(lgamma(n + 1) - lgamma(j + 1) - lgamma(n - j + 1) - n * ln(2))) AS p_value
  FROM c, range(0, 100000) r(j) WHERE j >= tp + tn AND j <= n GROUP BY symbol
)
SELECT c.symbol, n, tp, fp, tn, fn, (tp + tn) / n AS accuracy,
  coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, least(coalesce(p.p_value, 0), 1.0) AS p_value
FROM c LEFT JOIN p USING (symbol)
