SELECT count(DISTINCT CAST(ts AS DATE)) AS days FROM fixes WHERE ts IS NOT NULL AND isodow(ts) <= 5
