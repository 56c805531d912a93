WITH b AS (SELECT trajectory_id, min(x) AS x0, min(y) AS y0, max(x) AS x1, max(y) AS y1
           FROM fixes WHERE isfinite(x) AND isfinite(y) GROUP BY trajectory_id),
     p AS (SELECT DISTINCT poi_id, x, y FROM pois)
SELECT poi_id, x, y FROM p
WHERE NOT coalesce(isfinite(x) AND isfinite(y), false)
   OR NOT EXISTS (SELECT 1 FROM b WHERE p.x BETWEEN b.x0 AND b.x1 AND p.y BETWEEN b.y0 AND b.y1)
