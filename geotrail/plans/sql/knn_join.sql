WITH p AS (SELECT DISTINCT poi_id, x, y FROM pois WHERE isfinite(x) AND isfinite(y)),
     f AS (SELECT * FROM fixes WHERE isfinite(x) AND isfinite(y)),
     r AS (
       SELECT p.poi_id, f.trajectory_id, f.object_id, f.x, f.y, f.ts,
              sqrt((p.x - f.x) * (p.x - f.x) + (p.y - f.y) * (p.y - f.y)) AS distance,
              row_number() OVER (PARTITION BY p.poi_id
                                 ORDER BY sqrt((p.x - f.x) * (p.x - f.x) + (p.y - f.y) * (p.y - f.y)),
                                          f.trajectory_id, f.ts NULLS LAST, f.x, f.y, f.object_id) AS rank
       FROM p CROSS JOIN f)
SELECT poi_id, CAST(rank AS INTEGER) AS rank, trajectory_id, object_id, x, y, ts, distance
FROM r WHERE rank <= 3
