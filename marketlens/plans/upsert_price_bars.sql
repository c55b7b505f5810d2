-- Stored versions merged with the later batch: the latest version of every key.
SELECT * FROM (${current_bars})
