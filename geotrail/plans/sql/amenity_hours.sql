WITH t AS (SELECT x, y, list_filter(list_transform(string_split(description, ';'),
                  lambda t: regexp_extract(t, '(?is)^ *(?:amenity|shop) *= *([^ ].*?) *$', 1)), lambda k: k != '')[1] AS kind
           FROM pois WHERE isfinite(x) AND isfinite(y)),
     v AS (SELECT lower(kind) AS kind, CAST(hour(ts) AS INTEGER) AS hour, object_id, CAST(ts AS DATE) AS day
           FROM t JOIN fixes f ON sqrt((t.x - f.x) * (t.x - f.x) + (t.y - f.y) * (t.y - f.y)) <= 100
           WHERE kind IS NOT NULL AND ts IS NOT NULL AND isfinite(f.x) AND isfinite(f.y))
SELECT kind, hour, count(DISTINCT (object_id, day)) AS presences, count(DISTINCT object_id) AS objects FROM v GROUP BY ALL
