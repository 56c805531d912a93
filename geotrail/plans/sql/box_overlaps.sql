WITH t AS (SELECT file_name, line_no, trim(line) AS s FROM mbr_lines),
i AS (SELECT *, CASE WHEN starts_with(s, 'mbr(') AND ends_with(s, ')') THEN s[5:-2] ELSE s END AS body FROM t),
p AS (SELECT file_name, line_no, list_filter(regexp_split_to_array(body, '[,\s]+'), lambda q: q <> '') AS pieces FROM i),
n AS (SELECT file_name, line_no, pieces,
             TRY_CAST(pieces[1] AS DOUBLE) AS min_x, TRY_CAST(pieces[2] AS DOUBLE) AS min_y,
             TRY_CAST(pieces[3] AS DOUBLE) AS max_x, TRY_CAST(pieces[4] AS DOUBLE) AS max_y
      FROM p WHERE len(pieces) = 4
        AND list_bool_and(list_transform(pieces, lambda q: regexp_full_match(q, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))),
all_boxes AS (SELECT * FROM n WHERE isfinite(min_x) AND isfinite(min_y) AND isfinite(max_x) AND isfinite(max_y)),
boxes AS (SELECT * FROM all_boxes WHERE min_x <= max_x AND min_y <= max_y)
SELECT a.file_name, a.line_no AS line_no_a, b.line_no AS line_no_b
FROM boxes a JOIN boxes b ON a.file_name = b.file_name AND a.line_no < b.line_no
 AND a.min_x <= b.max_x AND b.min_x <= a.max_x AND a.min_y <= b.max_y AND b.min_y <= a.max_y
