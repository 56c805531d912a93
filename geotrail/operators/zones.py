"""Busy places as zones of neighbouring grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geometry import grid_cell, usable
from geotrail.operators.graphs import components
from geotrail.workspace import checkpoint_dir

# Half of a cell's neighbours; each pair of cells is met from one side.
AHEAD = [(0, 1), (1, -1), (1, 0), (1, 1)]


def busy_zones(points: DataFrame, cell_size: float, times_mean: float, member: str) -> DataFrame:
    """Zones of touching cells with ``times_mean`` times the mean rows of a cell.

    The mean is taken over occupied cells. Busy cells that share a side or a
    corner are in one zone, however far it winds. A zone is named after its
    cell of least ``cell_x``, then ``cell_y``, and has ``n_cells``, ``n_fixes``
    (rows) and ``n_objects`` (distinct values of ``member``, nulls left out).
    Rows without a finite position are ignored; repeated rows count.
    """
    checkpoint_dir(points.sparkSession)
    cell = F.struct(grid_cell("x", cell_size).alias("x"), grid_cell("y", cell_size).alias("y")).alias("cell")
    located = points.where(usable(["x", "y"])).select(cell, F.col(member).alias("member"))
    cells = located.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    rows, occupied = cells.agg(F.sum("n"), F.count(F.lit(1))).first()
    busy = cells.where(F.col("n") * F.lit(occupied) >= F.lit(times_mean * (rows or 0)))
    ahead = F.array(*(F.struct((F.col("cell.x") + dx).alias("x"), (F.col("cell.y") + dy).alias("y")) for dx, dy in AHEAD))
    touching = busy.select(F.col("cell").alias("a"), F.explode(ahead).alias("b")).join(busy.select(F.col("cell").alias("b")), "b")
    roots = components(touching).withColumnRenamed("v", "cell")
    zoned = busy.join(roots, "cell", "left").select("cell", "n", F.coalesce("root", "cell").alias("zone"))
    sizes = zoned.groupBy("zone").agg(F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_fixes"))
    # Distinct members first, so that the busiest zone is counted by many tasks.
    members = located.join(zoned.select("cell", "zone"), "cell").select("zone", "member").distinct()
    counted = members.groupBy("zone").agg(F.count("member").alias("n_objects"))
    return sizes.join(counted, "zone").select(
        F.col("zone.x").alias("cell_x"), F.col("zone.y").alias("cell_y"), "n_cells", "n_fixes", "n_objects"
    )
