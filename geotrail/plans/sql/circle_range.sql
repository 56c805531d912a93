SELECT trajectory_id, object_id, x, y, ts
FROM fixes
WHERE isfinite(x) AND isfinite(y)
  AND sqrt((x + 322357) * (x + 322357) + (y - 4463408) * (y - 4463408)) <= 2000
