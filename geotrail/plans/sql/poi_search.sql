SELECT poi_id, description, x, y
FROM pois
WHERE isfinite(x) AND isfinite(y)
  AND x BETWEEN -339220 AND -309375 AND y BETWEEN 4444725 AND 4478070
  AND contains(description, 'restaurant')
