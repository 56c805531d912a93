SELECT trajectory_id, object_id, x, y, ts
FROM fixes
WHERE isfinite(x) AND isfinite(y)
  AND x BETWEEN -324000 AND -320000 AND y BETWEEN 4461000 AND 4466000
