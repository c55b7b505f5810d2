-- The streamed article table equals the batch deduplication, without numbers.
SELECT text, ts, publish_date, publish_time, title, sources, sentiment FROM (${articles})
