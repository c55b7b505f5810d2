-- One-row profile of the timed corpus.
SELECT count(*) AS n_rows, count(DISTINCT date_trunc('minute', ts)) AS n_minutes, round_even(avg(words), 1) AS mean_words,
  round_even(100.0 * count(*) FILTER (WHERE category = 'Positive') / count(*), 1) AS pct_positive,
  round_even(100.0 * count(*) FILTER (WHERE category = 'Negative') / count(*), 1) AS pct_negative,
  round_even(100.0 * count(*) FILTER (WHERE category = 'Neutral') / count(*), 1) AS pct_neutral
FROM (${corpus_rows})
