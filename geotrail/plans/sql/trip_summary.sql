WITH d AS (SELECT DISTINCT trajectory_id, object_id, x, y, ts FROM fixes
           WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y)),
s AS (SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py FROM d
      WINDOW w AS (PARTITION BY trajectory_id ORDER BY ts, x, y))
SELECT trajectory_id, count(*) AS n_fixes, min(ts) AS start_ts, max(ts) AS end_ts,
       epoch_us(max(ts)) / 1e6 - epoch_us(min(ts)) / 1e6 AS duration_s,
       sum(coalesce(sqrt((x - px) * (x - px) + (y - py) * (y - py)), 0)) AS length,
       min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM s GROUP BY trajectory_id
