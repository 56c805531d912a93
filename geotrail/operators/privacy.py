"""Maps that show no small group of people."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geometry import in_box
from geotrail.operators.quadtree import DEPTH, quarters


def publishable_tiles(fixes: DataFrame, low: Sequence[float], high: Sequence[float], least: int = 10, depth: int = DEPTH) -> DataFrame:
    """The finest tiles of a box that each show at least ``least`` people.

    A tile is split into equal quarters if every quarter with any row holds so
    many distinct ``object_id``. ``tile`` has one digit per split, as in
    :func:`quarters`; the edges are the tile's own.
    """
    cell = quarters(F.col("x"), F.col("y"), low, high, depth).alias("cell")
    seen = fixes.where(in_box(["x", "y"], low, high)).select("object_id", cell).distinct()
    above = F.explode(F.transform(F.sequence(F.lit(0), F.lit(depth)), lambda i: F.left("cell", i))).alias("tile")
    # Whoever is in a tile is counted once, in two steps, so that no busy tile gathers its people in one task.
    people = seen.select("object_id", above).distinct().groupBy("tile").agg(F.count("object_id").alias("people"))
    quarter = people.where("tile != ''").select(F.expr("left(tile, length(tile) - 1)").alias("tile"), "people")
    split = quarter.groupBy("tile").agg(F.min("people").alias("fewest")).where(F.col("fewest") >= least).select("tile")
    whole = people.select("tile").join(split, "tile", "left_anti").withColumn("whole", F.lit(True))
    # A tile is shown if it stays whole and everything around it was split.
    cells = seen.select("cell").distinct().select("cell", above)
    shown = cells.join(whole, "tile").groupBy("cell").agg(F.min(F.struct(F.length("tile"), "tile")).alias("t")).select("t.tile").distinct()

    def edge(axis: int, upper: int) -> Column:
        """Digits hold a column bit in their ones and a row bit in their twos."""
        bits = F.translate("tile", "0123", ("0101", "0011")[axis])
        index = F.coalesce(F.conv(F.when(bits != "", bits), 2, 10).cast("double"), F.lit(0.0)) + upper
        return F.lit(float(low[axis])) + index * (float(high[axis]) - float(low[axis])) / F.pow(F.lit(2.0), F.length("tile"))

    edges = [edge(a, u).alias(n) for n, a, u in (("min_x", 0, 0), ("min_y", 1, 0), ("max_x", 0, 1), ("max_y", 1, 1))]
    return shown.join(people.where(F.col("people") >= least), "tile").select("tile", *edges, "people")
