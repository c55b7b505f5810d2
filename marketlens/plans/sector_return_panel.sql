-- Daily close-to-close returns of the sector funds, the first kept bar giving no row.
WITH c AS (SELECT * FROM (${current_bars}) WHERE bar_interval = '1day' AND close IS NOT NULL
           AND symbol IN (SELECT fund_symbol FROM sectors)),
r AS (SELECT symbol, CAST(ts AS DATE) AS date, close, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM c)
SELECT r.date, s.sector_name AS sector, CASE WHEN prev <> 0 THEN close / prev - 1 END AS "return"
FROM r JOIN sectors s ON s.fund_symbol = r.symbol WHERE prev IS NOT NULL
