WITH o AS (SELECT count(*) AS n FROM (
             SELECT DISTINCT object_id, CAST(ts AS DATE), hour(ts) FROM fixes
             WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y) AND isodow(ts) <= 5 AND sqrt((x + 322357) * (x + 322357) + (y - 4463408) * (y - 4463408)) <= 2000)),
     d AS (SELECT count(DISTINCT CAST(ts AS DATE)) AS n FROM fixes WHERE ts IS NOT NULL AND isodow(ts) <= 5)
SELECT o.n AS object_hours, d.n AS days, CASE WHEN d.n > 0 THEN o.n / (24.0 * d.n) END AS per_hour FROM o, d
