"""geotrail: spatial and trajectory analytics on Spark DataFrames.

Every operator takes DataFrames and returns a DataFrame built from Spark's own
column expressions, joins, aggregates and windows, so plans stay inside the
JVM and scale with the cluster.

Subpackages:

- ``functions``: column helpers (geometry, calendar, strict text parsing).
- ``sources``:   readers and writers for fix tables, raw CSV lines, POIs,
                 box files and console point dumps.
- ``operators``: spatial search, distance and nearest-neighbour joins, box
                 audits, balanced tiling, trip endpoints.
- ``plans``:     the analyses (occupancy, hotspots, POI popularity, trip flows)
                 and runnable jobs over a folder of tables.
- ``streaming``: incremental versions of the ingest and trip jobs.
"""

__version__ = "0.1.0"
