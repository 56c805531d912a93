WITH u AS (SELECT * FROM fixes WHERE isfinite(x) AND isfinite(y)),
n AS (SELECT count(*) AS n FROM u),
a AS (SELECT u.*, (6 * (rank() OVER (ORDER BY x) - 1)) // n.n AS slab FROM u, n),
b AS (SELECT a.*, (5 * (rank() OVER (PARTITION BY slab ORDER BY y) - 1)) // (count(*) OVER (PARTITION BY slab)) AS cell FROM a),
t AS (SELECT trajectory_id, object_id, x, y, ts, CAST(slab * 5 + cell AS INTEGER) AS tile_id FROM b)
SELECT tile_id, count(*) AS n_fixes, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM t GROUP BY tile_id
