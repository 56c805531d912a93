WITH p AS (SELECT DISTINCT poi_id, x, y FROM pois WHERE isfinite(x) AND isfinite(y)),
     f AS (SELECT DISTINCT x, y, year(ts) AS year, CAST(month(ts) AS INTEGER) AS month
           FROM fixes WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y) AND isodow(ts) <= 5 AND year(ts) IN (2008, 2009)),
     r AS (SELECT unnest([50.0, 100.0, 200.0, 500.0])::DOUBLE AS radius),
     s AS (SELECT radius, poi_id, month, count(DISTINCT year) AS n_years FROM r, p JOIN f
           ON sqrt((p.x - f.x) * (p.x - f.x) + (p.y - f.y) * (p.y - f.y)) <= 500
           WHERE sqrt((p.x - f.x) * (p.x - f.x) + (p.y - f.y) * (p.y - f.y)) <= radius GROUP BY ALL)
SELECT radius, CAST(row_number() OVER (PARTITION BY radius ORDER BY n_years DESC, poi_id, month) AS INTEGER) AS rank, poi_id, month, n_years
FROM s QUALIFY rank <= 20
