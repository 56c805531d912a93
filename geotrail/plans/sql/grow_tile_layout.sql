WITH c AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r\z', '') AS clean
  FROM fix_files),
f AS (
  SELECT *, string_split(clean, ',') AS parts FROM c),
g AS (
  SELECT *, trim(parts[1]) AS f1, trim(parts[2]) AS f2, trim(parts[3]) AS f3, trim(parts[4]) AS f4, trim(parts[5]) AS f5
  FROM f),
k AS (
  SELECT *,
    CASE
      WHEN trim(clean) = '' THEN 'blank'
      WHEN len(parts) <> 5 THEN 'field_count'
      WHEN lower(f1) = 'trajectoryidentification' THEN 'header'
      WHEN NOT (regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL
                AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL) THEN 'bad_id'
      WHEN NOT (regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(TRY_CAST(f3 AS DOUBLE)), false)
                AND regexp_full_match(f4, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(TRY_CAST(f4 AS DOUBLE)), false)) THEN 'bad_coordinate'
      WHEN NOT (regexp_full_match(f5, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                AND TRY_CAST(f5 AS TIMESTAMP) IS NOT NULL) THEN 'bad_time'
    END AS reason
  FROM g),
v AS (
  SELECT file_name, line_no, CAST(f1 AS BIGINT) AS trajectory_id, CAST(f2 AS BIGINT) AS object_id,
         CAST(f3 AS DOUBLE) AS x, CAST(f4 AS DOUBLE) AS y, CAST(f5 AS TIMESTAMP) AS ts
  FROM k WHERE reason IS NULL),
e AS (
  SELECT x, y, least(greatest(x, -339220), -309375) + 339220 AS u, least(greatest(y, 4444725), 4478070) - 4444725 AS w FROM v),
-- The quarters of every depth that hold a fix; a tile is the first that is not overfull.
q AS (
  SELECT e.*, d.depth,
         list_reduce(list_prepend('', list_transform(range(1, d.depth + 1), lambda i:
           CAST(least(CAST(floor(u * pow(2, i) / 29845) AS BIGINT), CAST(pow(2, i) AS BIGINT) - 1) % 2
              + 2 * (least(CAST(floor(w * pow(2, i) / 33345) AS BIGINT), CAST(pow(2, i) AS BIGINT) - 1) % 2) AS VARCHAR))), lambda a, b: a || b) AS tile,
  FROM e, range(0, 13) AS d(depth)),
n AS (
  SELECT tile, depth, count(*) AS n_fixes, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y FROM q GROUP BY ALL)
SELECT tile, n_fixes, min_x, min_y, max_x, max_y FROM n
WHERE (n_fixes <= 5000 OR depth = 12)
  AND NOT EXISTS (SELECT 1 FROM n AS o WHERE o.depth < n.depth AND o.n_fixes <= 5000 AND starts_with(n.tile, o.tile))
