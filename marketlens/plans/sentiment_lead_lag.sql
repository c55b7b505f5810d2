-- Per symbol: correlation of a block's mean sentiment with the previous, same and next block's return.
WITH b AS (${block_summary}),
o AS (SELECT unnest([-1, 0, 1])::INTEGER AS block_offset),
p AS (
  SELECT b.symbol, o.block_offset, b.mean_sentiment AS s, CASE o.block_offset
    WHEN 0 THEN b.ret
    WHEN 1 THEN (SELECT arg_min(c.ret, c.block_start) FROM b c WHERE c.symbol = b.symbol AND c.block_start > b.block_start AND c.ret IS NOT NULL)
    ELSE (SELECT arg_max(c.ret, c.block_start) FROM b c WHERE c.symbol = b.symbol AND c.block_start < b.block_start AND c.ret IS NOT NULL)
    END AS r
  FROM b CROSS JOIN o
), k AS (SELECT * FROM p WHERE s IS NOT NULL AND r IS NOT NULL),
c AS (
  SELECT symbol, block_offset, count(*) AS n,
    CASE WHEN min(s) < max(s) AND min(r) < max(r) THEN covar_pop(s, r) / (stddev_pop(s) * stddev_pop(r)) END AS correlation
  FROM k GROUP BY ALL
)
SELECT a.symbol, a.block_offset, coalesce(c.n, 0) AS n, c.correlation
FROM (SELECT DISTINCT symbol, block_offset FROM p) a LEFT JOIN c USING (symbol, block_offset)
