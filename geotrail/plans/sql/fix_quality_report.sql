SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS null_position,
       count(*) FILTER (WHERE (x IS NOT NULL AND NOT isfinite(x)) OR (y IS NOT NULL AND NOT isfinite(y))) AS non_finite,
       count(*) FILTER (WHERE x = 0 AND y = 0) AS at_origin,
       count(*) FILTER (WHERE isfinite(x) AND isfinite(y)
                        AND NOT (x BETWEEN -339220 AND -309375 AND y BETWEEN 4444725 AND 4478070)) AS outside_box,
       count(*) FILTER (WHERE ts IS NULL) AS null_time,
       count(*) FILTER (WHERE ts < TIMESTAMP '2007-01-01') AS early_time,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT trajectory_id, object_id, x, y, ts FROM fixes)) AS extra_copies
FROM fixes
