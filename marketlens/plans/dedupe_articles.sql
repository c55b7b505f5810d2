-- One numbered row per exact article text.
SELECT * FROM (${articles})
