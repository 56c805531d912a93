WITH RECURSIVE located AS (
  SELECT CAST(floor(x / 100) AS BIGINT) AS cx, CAST(floor(y / 100) AS BIGINT) AS cy, object_id FROM fixes
  WHERE x BETWEEN -339220 AND -309375 AND y BETWEEN 4444725 AND 4478070),
cells AS (SELECT cx, cy, count(*) AS n FROM located GROUP BY cx, cy),
busy AS (SELECT * FROM cells WHERE n * (SELECT count(*) FROM cells) >= 5 * (SELECT sum(n) FROM cells)),
reached AS (
  SELECT cx, cy, cx AS zx, cy AS zy FROM busy
  UNION
  SELECT b.cx, b.cy, r.zx, r.zy FROM reached r JOIN busy b ON abs(b.cx - r.cx) <= 1 AND abs(b.cy - r.cy) <= 1),
zones AS (SELECT cx, cy, min((zx, zy)) AS zone FROM reached GROUP BY cx, cy)
SELECT zone[1] AS cell_x, zone[2] AS cell_y, count(DISTINCT (cx, cy)) AS n_cells, count(*) AS n_fixes,
  count(DISTINCT object_id) AS n_objects
FROM zones JOIN located USING (cx, cy) GROUP BY zone
