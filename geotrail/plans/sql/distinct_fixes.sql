SELECT DISTINCT trajectory_id, object_id, x, y, ts FROM fixes
