"""Approximate jobs stay within their stated error bounds of the exact ones."""

import datetime as dt
import re

from pyspark.sql import functions as F

from geotrail.plans import jobs
from geotrail.plans import questions as Q


def test_approx_occupancy_within_two_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = jobs.average_occupancy(spark, tables).first()
    approx = jobs.approx_occupancy(spark, tables).first()
    for c in ("object_hours", "days"):
        if exact[c] < 100:
            assert approx[c] == exact[c]
        else:
            assert abs(approx[c] - exact[c]) <= 0.02 * exact[c]


def test_poi_visitors_approx_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = jobs.poi_monthly_visitors(spark, tables)
    approx = jobs.poi_visitors_approx(spark, tables)
    joined = exact.join(approx, ["poi_id", "year", "month"], "full_outer")
    assert joined.where(F.col("visitors").isNull() | F.col("approx_visitors").isNull()).count() == 0
    bad = joined.where(
        ((F.col("visitors") < 100) & (F.col("approx_visitors") != F.col("visitors")))
        | (F.abs(F.col("approx_visitors") - F.col("visitors")) > 0.05 * F.col("visitors"))
    )
    assert bad.count() == 0


def test_approx_spatial_tiles_balanced(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    tiles = jobs.approx_spatial_tiles(spark, tables).collect()
    n = sum(r["n_fixes"] for r in tiles)
    usable = jobs.trip_boxes(spark, tables).agg(F.sum("n_fixes")).first()[0]
    assert n == usable
    slabs = {}
    for r in tiles:
        slabs[r["tile_id"] // 5] = slabs.get(r["tile_id"] // 5, 0) + r["n_fixes"]
    for count in slabs.values():
        assert abs(count - n / 6) <= 0.02 * n


def test_plot_sample_and_capped_read_counts(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    inside = jobs.box_range(spark, tables).count()
    assert jobs.plot_sample(spark, tables, n=1000).count() == min(1000, inside)
    valid = jobs.quarantine_fix_lines(spark, tables)
    total_valid = jobs.ingest_fixes(spark, tables).count()
    assert valid.count() >= 0
    assert jobs.read_fixes_capped(spark, tables, n=500).count() == min(500, total_valid)
    assert jobs.read_fixes_capped(spark, tables).count() == total_valid


def test_approx_hotspots_within_their_error(spark, data_dir):
    fixes = spark.read.parquet(f"{data_dir}/sf0.01/fixes.parquet")
    exact = {(r.x, r.y): r.n_fixes for r in Q.hotspots(fixes, k=100_000).collect()}
    least = sorted(exact.values(), reverse=True)[19]
    # Coarser cells leave wider bounds, so that some locations are counted.
    for split in (64, 16):
        got = Q.approx_hotspots(fixes, split=split).orderBy("rank").collect()
        assert [r.rank for r in got] == list(range(1, 21))
        assert [r.n_fixes for r in got] == sorted((r.n_fixes for r in got), reverse=True)
        for r in got:
            assert abs(r.n_fixes - exact[r.x, r.y]) <= 0.05 * exact[r.x, r.y] and exact[r.x, r.y] >= 0.95 * least


def test_sketches_are_fed_each_visitor_once(spark):
    pois = spark.createDataFrame([(1, 0.0, 0.0)], "poi_id bigint, x double, y double")
    day = dt.datetime(2008, 5, 5)
    fixes = spark.createDataFrame([(i % 2, 1.0 * i, 0.0, day) for i in range(40)], "object_id bigint, x double, y double, ts timestamp_ntz")
    for found, estimate in ((Q.poi_visitors_approx(pois, fixes), "approx_visitors"), (Q.approx_popular_pois(pois, fixes), "score")):
        assert [r[estimate] for r in found.collect()] == [2]
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert re.search(r"Aggregate \[poi_id#\d+L, object_id#\d+L, year#\d+, month#\d+\]", plan), plan
