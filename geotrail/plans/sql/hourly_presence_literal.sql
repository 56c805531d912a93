SELECT DISTINCT object_id, CAST(year(ts) AS INTEGER) AS year, CAST(ceil(dayofyear(CAST(ts AS DATE) + CAST(6 - dayofweek(ts) AS INTEGER)) / 7.0) AS INTEGER) AS week,
       CAST(isodow(ts) AS INTEGER) AS dow, CAST(hour(ts) AS INTEGER) AS hour
FROM fixes
WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y) AND isodow(ts) <= 5 AND sqrt((x + 322357) * (x + 322357) + (y - 4463408) * (y - 4463408)) <= 2000
