WITH s AS (SELECT x, y FROM fixes WHERE ts IS NOT NULL AND isfinite(x) AND isfinite(y) AND month(ts) BETWEEN 2 AND 6),
     l AS (SELECT DISTINCT x, y FROM s),
     c AS (SELECT l.x, l.y, count(*) AS n_fixes FROM l JOIN s
           ON sqrt((l.x - s.x) * (l.x - s.x) + (l.y - s.y) * (l.y - s.y)) <= 100 GROUP BY l.x, l.y)
SELECT CAST(row_number() OVER (ORDER BY n_fixes DESC, x, y) AS INTEGER) AS rank, x, y, n_fixes
FROM c ORDER BY rank LIMIT 20
