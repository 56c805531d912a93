"""Study-area constants of the trajectory analyses (planar metres)."""

# Study box: low corner and high corner.
STUDY_LOW = (-339220.0, 4444725.0)
STUDY_HIGH = (-309375.0, 4478070.0)

# Quadrant split: the exact centre of the study box.
QUADRANT_SPLIT = (-324297.5, 4461397.5)

# "The square": centre and radius of the disc used for occupancy.
SQUARE_CENTER = (-322357.0, 4463408.0)
SQUARE_RADIUS = 2000.0

# Visit radius for POI popularity, and the wider one for recurrence.
VISIT_RADIUS = 100.0
RECURRENCE_RADIUS = 500.0

# Years ranked by the POI popularity questions.
YEARS = (2008, 2009)

# Result sizes: hotspot top list and POIs per month.
HOTSPOT_COUNT = 20
POIS_PER_MONTH = 10

# Tile count of the spatial layout.
TILE_COUNT = 30
