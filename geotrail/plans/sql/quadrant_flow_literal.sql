WITH t AS (SELECT trajectory_id, min(ts) AS t0, max(ts) AS t1 FROM fixes WHERE ts IS NOT NULL GROUP BY trajectory_id),
e AS (
  SELECT f.trajectory_id, f.x, f.y
  FROM fixes f JOIN t ON f.trajectory_id = t.trajectory_id AND (f.ts = t.t0 OR f.ts = t.t1)
  WHERE isfinite(f.x) AND isfinite(f.y)
    AND f.x BETWEEN -339220 AND -309375 AND f.y BETWEEN 4444725 AND 4478070),
p AS (
  SELECT trajectory_id, count(*) AS n,
    count(*) FILTER (WHERE x BETWEEN -339220 AND -324297.5 AND y BETWEEN 4461397.5 AND 4478070) AS ul,
    count(*) FILTER (WHERE x BETWEEN -324297.5 AND -309375 AND y BETWEEN 4461397.5 AND 4478070) AS ur,
    count(*) FILTER (WHERE x BETWEEN -339220 AND -324297.5 AND y BETWEEN 4444725 AND 4461397.5) AS ll
  FROM e GROUP BY trajectory_id),
c AS (SELECT count(*) FILTER (WHERE n = 2) AS t, count(*) FILTER (WHERE ul = 2) AS ul,
             count(*) FILTER (WHERE ur = 2) AS ur, count(*) FILTER (WHERE ll = 2) AS ll FROM p)
SELECT t AS total, 2 * t - (2 * ul + ur + ll) AS same, (2 * ul + ur + ll) - t AS different FROM c
