SELECT count(*) AS days FROM (
  SELECT DISTINCT year(ts), CAST(ceil(dayofyear(CAST(ts AS DATE) + CAST(6 - dayofweek(ts) AS INTEGER)) / 7.0) AS INTEGER), isodow(ts) FROM fixes WHERE ts IS NOT NULL AND isodow(ts) <= 5)
