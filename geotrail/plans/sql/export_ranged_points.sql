WITH pts AS (
  SELECT file_name, line_no, x_text, y_text, CAST(x_text AS DOUBLE) AS x, CAST(y_text AS DOUBLE) AS y FROM (
    SELECT file_name, line_no, len(string_split(line, '|')) AS nf,
           trim(string_split(line, '|')[4]) AS x_text, trim(string_split(line, '|')[5]) AS y_text
    FROM dump_lines)
  WHERE nf >= 5
    AND regexp_full_match(x_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(y_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(x_text AS DOUBLE)) AND isfinite(TRY_CAST(y_text AS DOUBLE)))
SELECT file_name, line_no, x_text || ' ' || y_text AS text FROM pts
