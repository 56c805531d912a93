"""Counts of fixes around crowded places."""

import numpy as np
from geotrail.operators.joins import weighted_density


def test_density_joins_no_locations(spark):
    points = spark.range(2000).selectExpr("double(id % 50) * 20 AS x", "double(id div 50) * 20 AS y")
    found = weighted_density(points, 100.0)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    near = {(r.x, r.y): r.n for r in found.collect()}
    assert len(near) == 2000 and near[400.0, 400.0] == 81 and near[0.0, 0.0] == 26
