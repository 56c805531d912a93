WITH u AS (SELECT * FROM fixes WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y)),
s AS (SELECT *, row_number() OVER (PARTITION BY trajectory_id ORDER BY ts, x, y) AS a,
                row_number() OVER (PARTITION BY trajectory_id ORDER BY ts DESC, x DESC, y DESC) AS b,
                count(*) OVER (PARTITION BY trajectory_id) AS n
      FROM u),
e AS (SELECT s1.trajectory_id, s1.n AS n_fixes,
             s1.ts AS start_ts, s1.x AS start_x, s1.y AS start_y,
             s2.ts AS end_ts, s2.x AS end_x, s2.y AS end_y
      FROM s s1 JOIN s s2 ON s1.trajectory_id = s2.trajectory_id AND s1.a = 1 AND s2.b = 1),
p AS (SELECT DISTINCT poi_id, x, y FROM pois WHERE isfinite(x) AND isfinite(y)),
ns AS (SELECT e.trajectory_id,
              arg_min(p.poi_id, (sqrt((p.x - e.start_x) * (p.x - e.start_x) + (p.y - e.start_y) * (p.y - e.start_y)), p.poi_id)) AS poi_id,
              min(sqrt((p.x - e.start_x) * (p.x - e.start_x) + (p.y - e.start_y) * (p.y - e.start_y))) AS d
       FROM e CROSS JOIN p GROUP BY e.trajectory_id),
ne AS (SELECT e.trajectory_id,
              arg_min(p.poi_id, (sqrt((p.x - e.end_x) * (p.x - e.end_x) + (p.y - e.end_y) * (p.y - e.end_y)), p.poi_id)) AS poi_id,
              min(sqrt((p.x - e.end_x) * (p.x - e.end_x) + (p.y - e.end_y) * (p.y - e.end_y))) AS d
       FROM e CROSS JOIN p GROUP BY e.trajectory_id)
SELECT e.trajectory_id, ns.poi_id AS start_poi_id, ns.d AS start_distance, ne.poi_id AS end_poi_id, ne.d AS end_distance
FROM e LEFT JOIN ns USING (trajectory_id) LEFT JOIN ne USING (trajectory_id)
