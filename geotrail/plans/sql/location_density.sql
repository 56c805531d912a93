WITH u AS (SELECT x, y FROM fixes WHERE isfinite(x) AND isfinite(y)),
     l AS (SELECT DISTINCT x, y FROM u)
SELECT l.x, l.y, count(*) AS n_fixes
FROM l JOIN u ON sqrt((l.x - u.x) * (l.x - u.x) + (l.y - u.y) * (l.y - u.y)) <= 100
GROUP BY l.x, l.y
