"""Bounding boxes and box audits: overlaps, coverage, polygon vertices.

Box-against-box and point-against-box tests are equi-joins on grid cells,
never pairings of every box in a group. There is one grid per power of two, and
each box lies on the grid whose cells are just wider than itself, so it touches
at most 2x2 of them, whatever sizes the other boxes have. Points, and smaller
boxes, look into their own cells on every grid that holds boxes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geometry import grid_cell, usable
from geotrail.workspace import checkpoint_dir

BOX = ["min_x", "min_y", "max_x", "max_y"]


def bounding_boxes(df: DataFrame, by: Sequence[str] | str, cols: Sequence[str] = ("x", "y")) -> DataFrame:
    """Box and row count per group over rows with finite coordinates.

    Built-in min/max aggregate partially before the shuffle; an empty group
    simply has no row (no inverted placeholder box).
    """
    by = [by] if isinstance(by, str) else list(by)
    x, y = cols
    return (
        df.where(usable([x, y]))
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.min(x).alias("min_x"),
            F.min(y).alias("min_y"),
            F.max(x).alias("max_x"),
            F.max(y).alias("max_y"),
        )
    )


def box_vertices(boxes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Four corner rows per box in drawing order: 1 lower left, 2 upper left,
    3 upper right, 4 lower right."""
    corners = F.array(
        F.struct(F.col("min_x").alias("x"), F.col("min_y").alias("y")),
        F.struct(F.col("min_x").alias("x"), F.col("max_y").alias("y")),
        F.struct(F.col("max_x").alias("x"), F.col("max_y").alias("y")),
        F.struct(F.col("max_x").alias("x"), F.col("min_y").alias("y")),
    )
    return boxes.select(*keys, F.posexplode(corners).alias("_pos", "_v")).select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("vertex"),
        F.col("_v.x").alias("x"),
        F.col("_v.y").alias("y"),
    )


def _on_grids(boxes: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[int]]:
    """``columns`` of the boxes with ``_level``, and all levels that occur.

    Cells of a level are ``2 ** level`` wide. Boxes without finite corners and
    inverted ones hold nothing and are left out.
    """
    checkpoint_dir(boxes.sparkSession)
    # Half extents can't overflow, and cells far finer than the coordinates would have no exact numbers.
    half = F.greatest(F.col("max_x") / 2 - F.col("min_x") / 2, F.col("max_y") / 2 - F.col("min_y") / 2)
    finest = F.greatest(*(F.abs(c) for c in BOX)) * 2.0**-40
    level = F.coalesce(F.ceil(F.log2(F.greatest(half, finest))) + 1, F.lit(0)).cast("int")
    sound = boxes.where(usable(BOX) & (F.col("min_x") <= F.col("max_x")) & (F.col("min_y") <= F.col("max_y")))
    placed = sound.select(*columns, level.alias("_level")).checkpoint()
    return placed, sorted(r[0] for r in placed.select("_level").distinct().collect())


def _width(cells_per_box: int = 1) -> Column:
    return F.pow(F.lit(2.0), F.col("_level")) / cells_per_box


def _with_cells(df: DataFrame, x: tuple[Column, Column], y: tuple[Column, Column]) -> DataFrame:
    """One row per cell ``_cx, _cy`` between two numbers on each axis; none if they are inverted."""
    df = df.where((x[0] <= x[1]) & (y[0] <= y[1]))
    return df.select("*", F.explode(F.sequence(*x)).alias("_cx")).select("*", F.explode(F.sequence(*y)).alias("_cy"))


def _touched(boxes: DataFrame) -> DataFrame:
    cells = lambda axis: tuple(grid_cell(f"{end}_{axis}", _width()) for end in ("min", "max"))
    return _with_cells(boxes, cells("x"), cells("y"))


def box_pairs(boxes: DataFrame, group: Sequence[str], box_id: str, literal_corner_test: bool = False) -> DataFrame:
    """Pairs of boxes in the same group whose closed rectangles intersect.

    Reported once as (group..., ``<box_id>_a``, ``<box_id>_b``) with a < b.
    With ``literal_corner_test`` the pair must also pass the one-sided test
    "a corner coordinate of the earlier box lies in the later box on both
    axes", which misses containment of the later box and crossings.

    A pair meets on the grid of its larger box, and counts in the cell with the
    lower left corner of the intersection.
    """
    placed, levels = _on_grids(boxes, [*group, box_id, *BOX])
    box = F.struct(box_id, *BOX)
    keys = [*group, "_level", "_cx", "_cy"]
    wider = F.explode(F.filter(F.array(*map(F.lit, levels)).cast("array<int>"), lambda v: v >= F.col("_own")))
    smaller = placed.withColumnRenamed("_level", "_own").withColumn("_level", wider)
    smaller = _touched(smaller).select(*keys, "_own", box.alias("_p"))
    pairs = smaller.join(_touched(placed).select(*keys, box.alias("_q")), keys)
    # Structs compare by their first field, the id.
    pairs = pairs.select("*", F.least("_p", "_q").alias("a"), F.greatest("_p", "_q").alias("b"))
    a, b = ({c: F.col(f"{side}.{c}") for c in [box_id, *BOX]} for side in "ab")
    once = (F.col("_own") < F.col("_level")) | (F.col(f"_p.{box_id}") < F.col(f"_q.{box_id}"))
    cond = once & (a[box_id] < b[box_id])
    for axis in "xy":
        low, high = f"min_{axis}", f"max_{axis}"
        cond &= (a[low] <= b[high]) & (b[low] <= a[high])
        cond &= grid_cell(F.greatest(a[low], b[low]), _width()) == F.col(f"_c{axis}")
        if literal_corner_test:
            cond &= a[low].between(b[low], b[high]) | a[high].between(b[low], b[high])
    return pairs.where(cond).select(*group, a[box_id].alias(box_id + "_a"), b[box_id].alias(box_id + "_b"))


def points_outside_boxes(
    points: DataFrame, boxes: DataFrame, group: Sequence[str] = (), cols: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Points lying in no box of their own group (edges count as inside).

    Without ``group`` all boxes count for every point. A group without boxes
    leaves all its points uncovered; so does a point with a null or non-finite
    coordinate.

    Cells of a quarter of a box's grid that lie wholly inside it come first.
    They are the same for many boxes, so where boxes crowd, a few distinct
    cells settle most points, and only the others are compared with boxes.
    """
    x, y = cols
    boxes, levels = _on_grids(boxes, [*group, *BOX])
    if not levels:
        return points
    place, keys = [*group, x, y], [*group, "_level", "_cx", "_cy"]
    places = points.where(usable(cols)).select(*place).distinct()

    def looking(df: DataFrame, cells_per_box: int) -> DataFrame:
        df = df.withColumn("_level", F.explode(F.array(*map(F.lit, levels))))
        return df.withColumns({f"_c{a}": grid_cell(c, _width(cells_per_box)) for a, c in zip("xy", cols)})

    within = lambda a: (F.ceil(F.col(f"min_{a}") / _width(4)), F.floor(F.col(f"max_{a}") / _width(4)) - 1)
    full = _with_cells(boxes, within("x"), within("y")).select(*keys).distinct()
    settled = looking(places, 4).join(full, keys, "left_semi").select(*place).distinct()
    rest = looking(places.join(settled, place, "left_anti"), 1).join(_touched(boxes), keys)
    inside = F.col(x).between(F.col("min_x"), F.col("max_x")) & F.col(y).between(F.col("min_y"), F.col("max_y"))
    covered = settled.union(rest.where(inside).select(*place).distinct())
    return points.join(covered, place, "left_anti").select(*points.columns)
