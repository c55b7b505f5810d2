-- The wide hourly frame back in long form equals the aligned hourly bars.
SELECT * EXCLUDE (present) FROM (${company_hourly_bars})
