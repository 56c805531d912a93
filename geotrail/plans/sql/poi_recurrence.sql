WITH p AS (SELECT DISTINCT poi_id, x, y FROM pois WHERE isfinite(x) AND isfinite(y)),
     f AS (SELECT object_id, x, y, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month
           FROM fixes WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y) AND isodow(ts) <= 5 AND year(ts) IN (2008, 2009)),
     v AS (SELECT p.poi_id, f.object_id, f.year, f.month FROM p JOIN f
           ON sqrt((p.x - f.x) * (p.x - f.x) + (p.y - f.y) * (p.y - f.y)) <= 500)
, s AS (SELECT poi_id, month, count(DISTINCT year) AS n_years FROM v GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_years DESC, poi_id, month) AS INTEGER) AS rank, poi_id, month, n_years
FROM s ORDER BY rank LIMIT 20
