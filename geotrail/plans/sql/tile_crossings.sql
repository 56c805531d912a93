WITH d AS (
  SELECT DISTINCT trajectory_id, object_id, x, y, ts FROM fixes WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y)),
s AS (
  SELECT *, lead(x) OVER w AS bx, lead(y) OVER w AS b_y, lead(ts) OVER w AS bts FROM d
  WINDOW w AS (PARTITION BY object_id, trajectory_id ORDER BY ts, x, y)),
i AS (
  SELECT row_number() OVER () AS id, *,
         least(floor(6 * (x + 339220) / 29845), 5) AS c, least(floor(6 * (bx + 339220) / 29845), 5) AS bc,
         least(floor(5 * (y - 4444725) / 33345), 4) AS r, least(floor(5 * (b_y - 4444725) / 33345), 4) AS br
  FROM s WHERE date_diff('microsecond', ts, bts) <= 300000000
    AND x BETWEEN -339220 AND -309375 AND y BETWEEN 4444725 AND 4478070
    AND bx BETWEEN -339220 AND -309375 AND b_y BETWEEN 4444725 AND 4478070),
-- Each line that a step meets, and how far along.
m AS (
  SELECT id, (-339220 + k * 29845.0::DOUBLE / 6 - x) / (bx - x) AS t, sign(bc - c) * 5 AS move FROM i, range(1, 6) AS l(k) WHERE k > least(c, bc) AND k <= greatest(c, bc)
  UNION ALL
  SELECT id, (4444725 + k * 33345.0::DOUBLE / 5 - y) / (b_y - y), sign(br - r) FROM i, range(1, 5) AS l(k) WHERE k > least(r, br) AND k <= greatest(r, br)),
p AS (
  SELECT id, t, move, sum(move) OVER (PARTITION BY id ORDER BY t) AS upto FROM (SELECT id, t, sum(move) AS move FROM m GROUP BY ALL))
SELECT CAST(5 * c + r + upto - move AS INTEGER) AS from_tile, CAST(5 * c + r + upto AS INTEGER) AS to_tile,
       CAST(hour(ts) AS INTEGER) AS hour, count(*) AS crossings, count(DISTINCT trajectory_id) AS trips
FROM p JOIN i USING (id) GROUP BY ALL
