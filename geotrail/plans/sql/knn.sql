SELECT CAST(row_number() OVER (ORDER BY d, trajectory_id, ts NULLS LAST, x, y, object_id) AS INTEGER) AS rank,
       trajectory_id, object_id, x, y, ts, d AS distance
FROM (
  SELECT *, sqrt((x + 322357) * (x + 322357) + (y - 4463408) * (y - 4463408)) AS d
  FROM fixes WHERE isfinite(x) AND isfinite(y)
)
ORDER BY rank
LIMIT 4
