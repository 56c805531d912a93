"""Searches for nearest positions over several tiles."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from geotrail.operators.joins import knn_join
from geotrail.plans import jobs
from geotrail.sources.tables import FIX_SCHEMA, POI_SCHEMA


def test_many_rows_at_one_position(spark):
    left = spark.range(50).select("id", F.col("id").cast("double").alias("x"), F.lit(0.0).alias("y"))
    right = spark.range(20_000).select(F.col("id").alias("j"), F.lit(7.0).alias("x"), F.lit(0.0).alias("y"))
    got = knn_join(left, right, 2, ["id"], tie_break=["j"])
    assert {(r.rank, r.j) for r in got.collect()} == {(1, 0), (2, 1)}
    assert got.count() == 100


def test_trip_ends_are_found_once(spark, tmp_path):
    start = dt.datetime(2008, 5, 5)
    fixes = [(1, 1, float(x), 0.0, start + dt.timedelta(minutes=x)) for x in range(10)]
    spark.createDataFrame(fixes, FIX_SCHEMA).write.parquet(f"{tmp_path}/fixes.parquet")
    spark.createDataFrame([(5, None, 1.0, 0.0), (6, None, 9.0, 1.0)], POI_SCHEMA).write.parquet(f"{tmp_path}/pois.parquet")
    found = jobs.trip_end_pois(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [(1, 5, 1.0, 6, 1.0)]
    # What is left to run reads the stored ends, not all fixes again.
    assert not [f for f in found.inputFiles() if "fixes.parquet" in f]
