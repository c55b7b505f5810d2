-- Per symbol: panel rows and how many carry a non-null block return.
SELECT symbol, count(*) AS rows, count(ret) AS n_returns FROM (${news_price_panel}) GROUP BY symbol
