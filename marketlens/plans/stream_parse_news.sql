-- The streamed article rows equal the batch flattening over the whole table.
SELECT * FROM (${parse_news})
