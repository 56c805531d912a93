WITH d AS (SELECT DISTINCT trajectory_id, object_id, x, y, ts FROM fixes
           WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y)),
s AS (SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py FROM d
      WINDOW w AS (PARTITION BY object_id, trajectory_id ORDER BY ts, x, y))
SELECT object_id, CAST(ts AS DATE) AS day,
       sum(coalesce(sqrt((x - px) * (x - px) + (y - py) * (y - py)), 0)) AS distance
FROM s GROUP BY ALL
