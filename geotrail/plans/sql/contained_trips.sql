WITH u AS (SELECT * FROM fixes WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y)),
s AS (SELECT *, row_number() OVER (PARTITION BY trajectory_id ORDER BY ts, x, y) AS a,
                row_number() OVER (PARTITION BY trajectory_id ORDER BY ts DESC, x DESC, y DESC) AS b,
                count(*) OVER (PARTITION BY trajectory_id) AS n
      FROM u),
e AS (SELECT s1.trajectory_id, s1.n AS n_fixes,
             s1.ts AS start_ts, s1.x AS start_x, s1.y AS start_y,
             s2.ts AS end_ts, s2.x AS end_x, s2.y AS end_y
      FROM s s1 JOIN s s2 ON s1.trajectory_id = s2.trajectory_id AND s1.a = 1 AND s2.b = 1)
SELECT * FROM e
WHERE n_fixes >= 2
  AND start_x BETWEEN -339220 AND -309375 AND start_y BETWEEN 4444725 AND 4478070
  AND end_x BETWEEN -339220 AND -309375 AND end_y BETWEEN 4444725 AND 4478070
