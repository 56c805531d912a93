SELECT DISTINCT poi_id, description, x, y FROM pois
