-- Current bars of the listed symbols.
SELECT * FROM (${current_bars}) WHERE symbol IN (SELECT symbol FROM listings)
