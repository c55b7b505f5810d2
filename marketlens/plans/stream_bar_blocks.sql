-- The streamed 4-hour bars equal the batch roll-up over the whole table.
SELECT * FROM (${resample_bars_4h})
