SELECT trajectory_id, object_id, x, y, ts
FROM fixes
WHERE isfinite(x) AND isfinite(y)
  AND x BETWEEN -339220 AND -309375 AND y BETWEEN 4444725 AND 4478070
