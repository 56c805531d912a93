WITH u AS (SELECT * FROM fixes WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y)),
t AS (SELECT trajectory_id, count(*) AS n, min({'ts': ts, 'x': x, 'y': y}) AS s, max({'ts': ts, 'x': x, 'y': y}) AS e
      FROM u GROUP BY trajectory_id)
SELECT CAST(hour(s.ts) AS INTEGER) AS hour,
       CAST(5 * least(floor(6 * (s.x + 339220) / 29845), 5) + least(floor(5 * (s.y - 4444725) / 33345), 4) AS INTEGER) AS start_tile,
       CAST(5 * least(floor(6 * (e.x + 339220) / 29845), 5) + least(floor(5 * (e.y - 4444725) / 33345), 4) AS INTEGER) AS end_tile,
       count(*) AS trips
FROM t WHERE n >= 2 AND s.x BETWEEN -339220 AND -309375 AND s.y BETWEEN 4444725 AND 4478070
  AND e.x BETWEEN -339220 AND -309375 AND e.y BETWEEN 4444725 AND 4478070
GROUP BY ALL
