"""Encounters of objects, and the cells in which their fixes meet."""

import datetime as dt

from geotrail.operators.encounters import encounters, in_cells


def test_fixes_are_copied_only_to_cells_they_reach(spark):
    # In the middle of a cell, and close to its upper right edges.
    rows = spark.createDataFrame([(1, 200.0, 200.0, 120_000_000), (2, 399.0, 399.0, 120_000_000)], "object_id bigint, x double, y double, t bigint")
    copies = in_cells(rows, 100.0, 60)[1].groupBy("object_id").count().collect()
    assert {r.object_id: r["count"] for r in copies} == {1: 1, 2: 4}


def test_encounters_across_cells_and_long_gaps(spark):
    start = dt.datetime(2008, 1, 1, 0, 3, 59, 500_000)
    at = lambda s: start + dt.timedelta(seconds=s)
    # The pair meets for ten minutes, and again 301 seconds later.
    rows = [(o, 399.0 + 2 * o, -1.0 + o, at(s + o)) for s in (*range(0, 601, 100), 902) for o in (0, 1)]
    spark_rows = spark.createDataFrame(rows, "object_id bigint, x double, y double, ts timestamp_ntz")
    found = encounters(spark_rows).orderBy("start_ts").collect()
    assert [(r.object_a, r.object_b, r.start_ts, r.end_ts) for r in found] == [(0, 1, at(0), at(601)), (0, 1, at(902), at(903))]
    assert all(abs(r.min_distance - 5**0.5) < 1e-9 for r in found)
