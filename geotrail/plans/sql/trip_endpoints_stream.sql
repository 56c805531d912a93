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
s AS (SELECT *, row_number() OVER (PARTITION BY trajectory_id ORDER BY ts, x, y) AS a,
                row_number() OVER (PARTITION BY trajectory_id ORDER BY ts DESC, x DESC, y DESC) AS b,
                count(*) OVER (PARTITION BY trajectory_id) AS n
      FROM v)
SELECT s1.trajectory_id, s1.n AS n_fixes,
       s1.ts AS start_ts, s1.x AS start_x, s1.y AS start_y,
       s2.ts AS end_ts, s2.x AS end_x, s2.y AS end_y
FROM s s1 JOIN s s2 ON s1.trajectory_id = s2.trajectory_id AND s1.a = 1 AND s2.b = 1
