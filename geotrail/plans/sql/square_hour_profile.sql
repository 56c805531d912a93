WITH h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
     q AS (SELECT hour, count(*) AS object_days FROM (
             SELECT DISTINCT hour(ts) AS hour, object_id, CAST(ts AS DATE) FROM fixes
             WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y) AND isodow(ts) <= 5 AND sqrt((x + 322357) * (x + 322357) + (y - 4463408) * (y - 4463408)) <= 2000) GROUP BY hour),
     d AS (SELECT count(DISTINCT CAST(ts AS DATE)) AS n FROM fixes WHERE ts IS NOT NULL AND isodow(ts) <= 5)
SELECT h.hour, coalesce(q.object_days, 0) AS object_days,
       CASE WHEN d.n > 0 THEN coalesce(q.object_days, 0) / d.n END AS per_day
FROM h LEFT JOIN q ON h.hour = q.hour CROSS JOIN d
