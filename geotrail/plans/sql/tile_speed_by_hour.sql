WITH d AS (SELECT DISTINCT trajectory_id, object_id, x, y, ts FROM fixes
           WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y)),
s AS (SELECT *, lead(x) OVER w AS nx, lead(y) OVER w AS ny, (epoch_us(lead(ts) OVER w) - epoch_us(ts)) / 1e6 AS s FROM d
      WINDOW w AS (PARTITION BY object_id, trajectory_id ORDER BY ts, x, y)),
u AS (SELECT *, least(floor(6 * (x + 339220) / 29845), 5) AS c, least(floor(5 * (y - 4444725) / 33345), 4) AS r FROM s
      WHERE s <= 300 AND x BETWEEN -339220 AND -309375 AND nx BETWEEN -339220 AND -309375
        AND y BETWEEN 4444725 AND 4478070 AND ny BETWEEN 4444725 AND 4478070)
SELECT CAST(5 * c + r AS INTEGER) AS tile_id, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_steps,
       sum(sqrt((x - nx) * (x - nx) + (y - ny) * (y - ny))) / nullif(round(sum(s), 6), 0) AS speed
FROM u GROUP BY ALL
