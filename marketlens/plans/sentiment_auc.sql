-- Per symbol: pair-counting ROC AUC of block sentiment for up-blocks, ties counting half.
WITH s AS (SELECT * FROM (${scored_blocks})),
pairs AS (
  SELECT a.symbol, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
  FROM s a JOIN s b ON a.symbol = b.symbol AND a.label = 1 AND b.label = 0 GROUP BY a.symbol
), n AS (SELECT symbol, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg FROM s GROUP BY symbol)
SELECT n.symbol, n.n_pos, n.n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc
FROM n LEFT JOIN pairs USING (symbol)
