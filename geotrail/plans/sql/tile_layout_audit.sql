WITH u AS (SELECT * FROM fixes WHERE isfinite(x) AND isfinite(y)),
n AS (SELECT count(*) AS n FROM u),
a AS (SELECT u.*, (6 * (rank() OVER (ORDER BY x) - 1)) // n.n AS slab FROM u, n),
b AS (SELECT a.*, (5 * (rank() OVER (PARTITION BY slab ORDER BY y) - 1)) // (count(*) OVER (PARTITION BY slab)) AS cell FROM a),
t AS (SELECT trajectory_id, object_id, x, y, ts, CAST(slab * 5 + cell AS INTEGER) AS tile_id FROM b),
bx AS (SELECT tile_id, count(*) AS n, min(x) AS x0, min(y) AS y0, max(x) AS x1, max(y) AS y1 FROM t GROUP BY tile_id)
SELECT CAST((SELECT count(*) FROM bx) AS INTEGER) AS n_tiles,
       (SELECT count(*) FROM bx a JOIN bx b ON a.tile_id < b.tile_id
          AND a.x0 <= b.x1 AND b.x0 <= a.x1 AND a.y0 <= b.y1 AND b.y0 <= a.y1) AS overlapping_pairs,
       (SELECT count(*) FROM t JOIN bx USING (tile_id)
          WHERE NOT (t.x BETWEEN bx.x0 AND bx.x1 AND t.y BETWEEN bx.y0 AND bx.y1)) AS uncovered_fixes,
       (SELECT max(n) FROM bx) AS largest,
       (SELECT min(n) FROM bx) AS smallest
