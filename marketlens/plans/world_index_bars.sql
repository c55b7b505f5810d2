-- Daily index bars under display names on the union of their trading days.
WITH i AS (SELECT symbol, index_name FROM listings WHERE asset_class = 'index'),
c AS (SELECT *, CAST(ts AS DATE) AS date FROM (${current_bars}) WHERE bar_interval = '1day' AND symbol IN (SELECT symbol FROM i)),
ax AS (SELECT DISTINCT date FROM c)
SELECT ax.date, i.index_name, c.open, c.high, c.low, c.close, c.volume, c.symbol IS NOT NULL AS present
FROM ax CROSS JOIN i LEFT JOIN c ON c.date = ax.date AND c.symbol = i.symbol
