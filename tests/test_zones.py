"""Zones of busy cells on hand-built points."""

from geotrail.operators.zones import busy_zones

SCHEMA = "object_id bigint, x double, y double"


def zones(spark, rows):
    return sorted(tuple(r) for r in busy_zones(spark.createDataFrame(rows, SCHEMA), 10.0, 5, "object_id").collect())


def test_a_winding_zone_stays_whole(spark):
    # A staircase of 60 busy cells that touch at corners, a busy cell apart, and 1,000 quiet cells.
    stairs = [(i % 7, 10.0 * i + 1, -10.0 * i - 1) for i in range(60) for _ in range(40)]
    alone = [(None if i else 3, -995.0, 5.0) for i in range(40)]
    quiet = [(99, 10.0 * i, 9000.0) for i in range(1000)]
    odd = [(1, None, 1.0), (1, float("nan"), 1.0)]
    rows = stairs + alone + quiet + odd
    expected = [(-100, 0, 1, 40, 1), (0, -1, 60, 2400, 7)]
    assert zones(spark, rows) == expected
    assert zones(spark, rows * 2) == [(x, y, cells, 2 * n, objects) for x, y, cells, n, objects in expected]


def test_no_points_make_no_zones(spark):
    assert zones(spark, []) == []
