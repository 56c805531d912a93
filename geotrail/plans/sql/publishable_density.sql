WITH RECURSIVE f AS (
  SELECT DISTINCT object_id, x, y FROM fixes WHERE x BETWEEN -339220 AND -309375 AND y BETWEEN 4444725 AND 4478070),
t AS (
  SELECT '' AS tile, -339220.0::DOUBLE AS min_x, 4444725.0::DOUBLE AS min_y, -309375.0::DOUBLE AS max_x, 4478070.0::DOUBLE AS max_y,
         (SELECT count(DISTINCT object_id) FROM f) AS people, true AS enough
  UNION ALL
  SELECT * FROM (
    SELECT tile || q, min_x, min_y, max_x, max_y, people, min(people) OVER (PARTITION BY tile) >= 10 AS enough
    FROM (SELECT tile, q, any_value(a.min_x) AS min_x, any_value(a.min_y) AS min_y, any_value(a.max_x) AS max_x, any_value(a.max_y) AS max_y,
                 count(DISTINCT object_id) AS people
          FROM (SELECT tile, q,
                       CASE WHEN q % 2 = 0 THEN min_x ELSE (min_x + max_x) / 2 END AS min_x, CASE WHEN q < 2 THEN min_y ELSE (min_y + max_y) / 2 END AS min_y,
                       CASE WHEN q % 2 = 0 THEN (min_x + max_x) / 2 ELSE max_x END AS max_x, CASE WHEN q < 2 THEN (min_y + max_y) / 2 ELSE max_y END AS max_y
                FROM t, (SELECT unnest([0, 1, 2, 3]) AS q) WHERE length(tile) < 12) a
          JOIN f ON f.x >= a.min_x AND f.y >= a.min_y AND (f.x < a.max_x OR a.max_x = -309375) AND (f.y < a.max_y OR a.max_y = 4478070)
          GROUP BY tile, q)) WHERE enough)
SELECT tile, min_x, min_y, max_x, max_y, people FROM t
WHERE people >= 10 AND NOT EXISTS (SELECT 1 FROM t c WHERE length(c.tile) = length(t.tile) + 1 AND starts_with(c.tile, t.tile))
