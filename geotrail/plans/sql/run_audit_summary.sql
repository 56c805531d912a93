WITH t AS (SELECT file_name, line_no, trim(line) AS s FROM mbr_lines),
i AS (SELECT *, CASE WHEN starts_with(s, 'mbr(') AND ends_with(s, ')') THEN s[5:-2] ELSE s END AS body FROM t),
p AS (SELECT file_name, line_no, list_filter(regexp_split_to_array(body, '[,\s]+'), lambda q: q <> '') AS pieces FROM i),
n AS (SELECT file_name, line_no, pieces,
             TRY_CAST(pieces[1] AS DOUBLE) AS min_x, TRY_CAST(pieces[2] AS DOUBLE) AS min_y,
             TRY_CAST(pieces[3] AS DOUBLE) AS max_x, TRY_CAST(pieces[4] AS DOUBLE) AS max_y
      FROM p WHERE len(pieces) = 4
        AND list_bool_and(list_transform(pieces, lambda q: regexp_full_match(q, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))),
all_boxes AS (SELECT * FROM n WHERE isfinite(min_x) AND isfinite(min_y) AND isfinite(max_x) AND isfinite(max_y)),
boxes AS (SELECT * FROM all_boxes WHERE min_x <= max_x AND min_y <= max_y),
pts AS (
  SELECT file_name, line_no, x_text, y_text, CAST(x_text AS DOUBLE) AS x, CAST(y_text AS DOUBLE) AS y FROM (
    SELECT file_name, line_no, len(string_split(line, '|')) AS nf,
           trim(string_split(line, '|')[4]) AS x_text, trim(string_split(line, '|')[5]) AS y_text
    FROM dump_lines)
  WHERE nf >= 5
    AND regexp_full_match(x_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(y_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(x_text AS DOUBLE)) AND isfinite(TRY_CAST(y_text AS DOUBLE))),
runs AS (SELECT DISTINCT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS run FROM mbr_lines
         UNION SELECT DISTINCT regexp_extract(file_name, '^(.*)/[^/]*$', 1) FROM dump_lines),
bc AS (SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS run,
              count(*) FILTER (WHERE min_x <= max_x AND min_y <= max_y) AS n_boxes,
              count(*) FILTER (WHERE min_x > max_x OR min_y > max_y) AS n_inverted
       FROM all_boxes GROUP BY 1),
ov AS (SELECT regexp_extract(a.file_name, '^(.*)/[^/]*$', 1) AS run, count(*) AS overlap_pairs
       FROM boxes a JOIN boxes b ON a.file_name = b.file_name AND a.line_no < b.line_no
        AND a.min_x <= b.max_x AND b.min_x <= a.max_x AND a.min_y <= b.max_y AND b.min_y <= a.max_y
       GROUP BY 1),
rb AS (SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS run, * FROM boxes),
pr AS (SELECT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS run, * FROM pts),
pc AS (SELECT run, count(*) AS n_points,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM rb WHERE rb.run = pr.run
                 AND pr.x BETWEEN rb.min_x AND rb.max_x AND pr.y BETWEEN rb.min_y AND rb.max_y)) AS uncovered_points
       FROM pr GROUP BY run)
SELECT runs.run, coalesce(n_boxes, 0) AS n_boxes, coalesce(n_inverted, 0) AS n_inverted,
       coalesce(overlap_pairs, 0) AS overlap_pairs, coalesce(n_points, 0) AS n_points,
       coalesce(uncovered_points, 0) AS uncovered_points
FROM runs LEFT JOIN bc USING (run) LEFT JOIN ov USING (run) LEFT JOIN pc USING (run)
