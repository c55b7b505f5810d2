-- The streamed daily sentiment equals the batch statistics over the whole table.
SELECT * FROM (${daily_sentiment})
