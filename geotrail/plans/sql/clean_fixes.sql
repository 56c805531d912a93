WITH d AS (SELECT DISTINCT trajectory_id, object_id, x, y, ts FROM fixes
           WHERE isfinite(x) AND isfinite(y) AND NOT (x = 0 AND y = 0) AND ts >= TIMESTAMP '2007-01-01'),
s AS (SELECT *, sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2) > 100 * greatest((epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6, 1) AS a,
             sqrt((x - lead(x) OVER w) ** 2 + (y - lead(y) OVER w) ** 2) > 100 * greatest((epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 1e6, 1) AS b
      FROM d WINDOW w AS (PARTITION BY object_id, trajectory_id ORDER BY ts, x, y))
SELECT trajectory_id, object_id, x, y, ts FROM s WHERE NOT coalesce(a AND b, false)
