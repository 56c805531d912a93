WITH t AS (SELECT trajectory_id, min(ts) AS t0, max(ts) AS t1 FROM fixes WHERE ts IS NOT NULL GROUP BY trajectory_id)
SELECT f.trajectory_id, f.object_id, f.x, f.y, f.ts
FROM fixes f JOIN t ON f.trajectory_id = t.trajectory_id AND (f.ts = t.t0 OR f.ts = t.t1)
WHERE isfinite(f.x) AND isfinite(f.y)
  AND f.x BETWEEN -339220 AND -309375 AND f.y BETWEEN 4444725 AND 4478070
