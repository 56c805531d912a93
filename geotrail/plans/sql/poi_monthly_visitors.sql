WITH p AS (SELECT DISTINCT poi_id, x, y FROM pois WHERE isfinite(x) AND isfinite(y)),
     f AS (SELECT object_id, x, y, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month
           FROM fixes WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y) ),
     v AS (SELECT p.poi_id, f.object_id, f.year, f.month FROM p JOIN f
           ON sqrt((p.x - f.x) * (p.x - f.x) + (p.y - f.y) * (p.y - f.y)) <= 100)
SELECT poi_id, year, month, count(DISTINCT object_id) AS visitors, count(*) AS visits FROM v GROUP BY ALL
