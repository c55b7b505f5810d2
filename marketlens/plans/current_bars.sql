-- Current version of every bar: the whole row with the latest ingested_at per (symbol, bar_interval, ts).
WITH v AS (
  SELECT symbol, bar_interval, ts,
         arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume}, ingested_at) AS r,
         max(ingested_at) AS ingested_at
  FROM price_bars GROUP BY symbol, bar_interval, ts
)
SELECT symbol, bar_interval, ts, r.open AS open, r.high AS high, r.low AS low, r.close AS close, r.volume AS volume,
       ingested_at
FROM v
