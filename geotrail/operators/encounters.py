"""Which objects were near each other, and from when to when."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.calendar import from_micros, micros
from geotrail.functions.geometry import distance, grid_cell, padded_cell_size
from geotrail.operators.trips import usable_fixes

SECOND = 1_000_000
# Width of a cell in radii, and its length in times that contacts can lie apart.
WIDTH = 4
CELL = ["_x", "_y", "_t"]
# A cell and one of every two opposite neighbours, so that two cells meet once.
AHEAD = [o for o in itertools.product((-1, 0, 1), repeat=3) if o >= (0, 0, 0)]


def in_cells(rows: DataFrame, radius: float, apart_s: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their cells, and again once for each offset ``_o`` to a cell that they can reach.

    ``rows`` have ``x``, ``y`` and ``t`` in microseconds. Offsets are the cell itself and those ahead of it.
    """
    size, lasts = padded_cell_size(radius * WIDTH), apart_s * WIDTH * SECOND
    reach = radius * (1 + 1e-6) + 1e-6
    cell = {
        "_x": lambda side: grid_cell(F.col("x") + side * reach, size),
        "_y": lambda side: grid_cell(F.col("y") + side * reach, size),
        "_t": lambda side: F.floor((F.col("t") + side * apart_s * SECOND) / lasts),
    }
    rows = rows.select("*", *(at(0).alias(c) for c, at in cell.items()))
    ahead = F.filter(
        F.array(*(F.struct(*(F.lit(o).alias(c) for c, o in zip(CELL, step))) for step in AHEAD)),
        lambda o: reduce(Column.__and__, [(F.col(c) + o[c]).between(at(-1), at(1)) for c, at in cell.items()]),
    )
    return rows, rows.select("*", F.explode(ahead).alias("_o"))


def encounters(fixes: DataFrame, radius: float = 100.0, apart_s: int = 60, gap_s: int = 300) -> DataFrame:
    """Encounters of two objects: ``object_a, object_b, start_ts, end_ts, min_distance``.

    Fixes of different objects are a contact if they lie within ``radius`` and
    ``apart_s`` seconds. The times of a pair's contacts form one encounter until
    over ``gap_s`` seconds pass without one. Trips don't matter, repeated rows
    change nothing, and rows without an object, a time or a finite position are
    ignored.

    Fixes meet in cells of space and time, never all with all. Cells are some
    radii wide, and a fix is copied only to those neighbours that it can reach.
    Times less than ``gap_s`` apart are never separated, so contacts are reduced to
    the first and last time per pair and ``gap_s`` seconds before they are shuffled.
    """
    rows = usable_fixes(fixes).where(F.col("object_id").isNotNull()).select("object_id", "ts", "x", "y").distinct()
    rows, near = in_cells(rows.withColumn("t", micros("ts")).drop("ts"), radius, apart_s)
    own = (F.col("_o._x") == 0) & (F.col("_o._y") == 0) & (F.col("_o._t") == 0)
    near = near.select(*(F.col(c).alias(f"{c}_1") for c in ("object_id", "x", "y", "t")), own.alias("own"), *((F.col(c) + F.col(f"_o.{c}")).alias(c) for c in CELL))
    a, b = F.col("object_id_1"), F.col("object_id")
    met = near.join(rows, CELL).where((F.abs(F.col("t") - F.col("t_1")) <= apart_s * SECOND) & F.when(F.col("own"), a < b).otherwise(a != b))
    contacts = met.withColumn("d", distance(["x", "y"], ["x_1", "y_1"])).where(F.col("d") <= radius)
    times = contacts.select(F.least(a, b).alias("object_a"), F.greatest(a, b).alias("object_b"), "d", F.explode(F.array("t", "t_1")).alias("t"))
    spell = F.floor(F.col("t") / max(gap_s * SECOND, 1)).alias("spell")
    spells = times.groupBy("object_a", "object_b", spell).agg(F.min("t").alias("first"), F.max("t").alias("last"), F.min("d").alias("d"))
    w = Window.partitionBy("object_a", "object_b").orderBy("spell")
    opens = F.coalesce(F.col("first") - F.lag("last").over(w) > gap_s * SECOND, F.lit(True)).cast("int")
    numbered = spells.withColumn("opens", opens).withColumn("n", F.sum("opens").over(w))
    found = numbered.groupBy("object_a", "object_b", "n").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("d").alias("min_distance"))
    return found.select("object_a", "object_b", from_micros("first").alias("start_ts"), from_micros("last").alias("end_ts"), "min_distance")
