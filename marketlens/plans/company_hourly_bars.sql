-- Equity hourly bars on the shared axis of every bar hour, gaps as nulls.
WITH c AS (SELECT * FROM (${current_bars}) WHERE bar_interval = '60min'
           AND symbol IN (SELECT symbol FROM listings WHERE asset_class = 'equity')),
ax AS (SELECT DISTINCT ts FROM c), s AS (SELECT DISTINCT symbol FROM c)
SELECT ax.ts, s.symbol, c.open, c.high, c.low, c.close, c.volume, c.symbol IS NOT NULL AS present
FROM ax CROSS JOIN s LEFT JOIN c ON c.ts = ax.ts AND c.symbol = s.symbol
