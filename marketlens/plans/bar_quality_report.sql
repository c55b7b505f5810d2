-- Per symbol and interval: repeats, corrections, missing and inconsistent values, late bars.
WITH v AS (
  SELECT symbol, bar_interval, ts, count(*) AS n_rows, count(DISTINCT (open, high, low, close, volume, ingested_at)) AS n_versions
  FROM price_bars GROUP BY ALL
), c AS (SELECT * FROM (${current_bars}))
SELECT symbol, bar_interval, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_bars, (sum(n_rows) - sum(n_versions))::BIGINT AS n_repeats,
  count(*) FILTER (WHERE n_versions > 1) AS n_corrected,
  count(*) FILTER (WHERE open IS NULL) AS n_null_open, count(*) FILTER (WHERE close IS NULL) AS n_null_close,
  count(*) FILTER (WHERE volume IS NULL) AS n_null_volume, count(*) FILTER (WHERE open = 0) AS n_zero_open,
  count(*) FILTER (WHERE high < greatest(open, close) OR low > least(open, close) OR high < low) AS n_inconsistent,
  count(*) FILTER (WHERE ingested_at > ts + INTERVAL 1 DAY) AS n_late,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM v JOIN c USING (symbol, bar_interval, ts) GROUP BY symbol, bar_interval
