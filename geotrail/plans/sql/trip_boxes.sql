SELECT trajectory_id, count(*) AS n_fixes, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM fixes WHERE isfinite(x) AND isfinite(y)
GROUP BY trajectory_id
