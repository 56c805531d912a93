"""Relations that must hold between related jobs."""

from pyspark.sql import functions as F

from geotrail.plans import jobs


def test_sweep_at_100_equals_hotspots(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    sweep = jobs.hotspot_radius_sweep(spark, tables).where(F.col("radius") == 100.0).drop("radius")
    assert sorted(sweep.collect()) == sorted(jobs.hotspots(spark, tables).collect())


def test_od_matrix_sums_to_flow(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    od = jobs.quadrant_od_matrix(spark, tables).collect()
    flow = jobs.quadrant_flow(spark, tables).first()
    assert len(od) == 16
    assert sum(r["trips"] for r in od) == flow["total"]
    assert sum(r["trips"] for r in od if r["start_quadrant"] == r["end_quadrant"]) == flow["same"]


def test_density_law(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    dens = jobs.location_density(spark, tables)
    assert dens.where(F.col("n_fixes") < 1).count() == 0
    pairs = jobs.distance_self_join(spark, tables).groupBy("loc_x", "loc_y").count()
    joined = dens.join(pairs, (dens.x == pairs.loc_x) & (dens.y == pairs.loc_y), "full_outer")
    assert joined.where(F.col("n_fixes").isNull() | F.col("count").isNull() | (F.col("n_fixes") != F.col("count"))).count() == 0
