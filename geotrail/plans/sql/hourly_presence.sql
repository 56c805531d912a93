SELECT DISTINCT object_id, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour
FROM fixes
WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y) AND isodow(ts) <= 5 AND sqrt((x + 322357) * (x + 322357) + (y - 4463408) * (y - 4463408)) <= 2000
