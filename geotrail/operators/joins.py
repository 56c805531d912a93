"""Distance joins and k-nearest-neighbour joins.

Spark has no spatial join, and a bare distance predicate plans as a nested
loop or cartesian product. These operators turn it into an equi-join on grid
cells: cells are a little wider than the radius, one side is copied into its
3^d neighbouring cells, the other stays in its own cell, and the exact
distance test runs as a residual filter. Each qualifying pair meets in exactly
one cell, so nothing is deduplicated and repeated rows give repeated pairs.

The planner picks a broadcast hash join when the copied side is small (its
size is checked by Spark's statistics and, with AQE, again at run time) and a
shuffled join otherwise; AQE's skew handling splits hot cells.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geometry import distance, grid_cell, padded_cell_size, usable
from geotrail.operators.density import weights_around
from geotrail.operators.nearest import nearest_positions


def _rename_clashes(left: DataFrame, right: DataFrame, right_cols: Sequence[str], suffix: str):
    taken = set(left.columns)
    mapping = {}
    for c in right.columns:
        new = c
        while new in taken:
            new = new + suffix
        mapping[c] = new
        taken.add(new)
    renamed = right.select([F.col(c).alias(mapping[c]) for c in right.columns])
    return renamed, [mapping[c] for c in right_cols], mapping


def distance_join(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    left_cols: Sequence[str] = ("x", "y"),
    right_cols: Sequence[str] = ("x", "y"),
    replicate: str = "left",
    suffix: str = "_right",
    distance_col: str = "distance",
) -> DataFrame:
    """Every (left row, right row) pair at Euclidean distance <= ``radius``.

    Rows with a null or non-finite coordinate on either side are ignored.
    Right-hand columns whose names clash with left ones get ``suffix``.
    ``replicate`` names the side copied to neighbouring cells; pick the
    smaller one. ``radius = 0`` pairs identical positions through a plain
    equi-join on the coordinates.
    """
    if radius is None or radius < 0 or math.isnan(radius):
        raise ValueError("radius must be a number >= 0")
    if len(left_cols) != len(right_cols):
        raise ValueError("both sides need the same number of coordinates")
    if replicate not in ("left", "right"):
        raise ValueError("replicate must be 'left' or 'right'")
    left = left.where(usable(list(left_cols)))
    right, rcols, _ = _rename_clashes(left, right.where(usable(list(right_cols))), right_cols, suffix)
    out_cols = [*left.columns, *right.columns]
    dims = len(left_cols)

    if radius == 0:
        cond = [left[a] == right[b] for a, b in zip(left_cols, rcols)]
        return left.join(right, cond, "inner").select(*out_cols).withColumn(distance_col, F.lit(0.0))

    size = padded_cell_size(radius)
    lcell = [f"_lcell{i}" for i in range(dims)]
    rcell = [f"_rcell{i}" for i in range(dims)]
    lk = left.select("*", *[grid_cell(c, size).alias(n) for c, n in zip(left_cols, lcell)])
    rk = right.select("*", *[grid_cell(c, size).alias(n) for c, n in zip(rcols, rcell)])
    offsets = F.array(
        *[
            F.struct(*[F.lit(o).alias(f"o{i}") for i, o in enumerate(combo)])
            for combo in itertools.product((-1, 0, 1), repeat=dims)
        ]
    )
    if replicate == "left":
        lk = lk.withColumn("_off", F.explode(offsets)).select(
            *left.columns, *[(F.col(n) + F.col(f"_off.o{i}")).alias(n) for i, n in enumerate(lcell)]
        )
    else:
        rk = rk.withColumn("_off", F.explode(offsets)).select(
            *right.columns, *[(F.col(n) + F.col(f"_off.o{i}")).alias(n) for i, n in enumerate(rcell)]
        )
    cond = [lk[a] == rk[b] for a, b in zip(lcell, rcell)]
    dist = distance([lk[c] for c in left_cols], [rk[c] for c in rcols])
    joined = lk.join(rk, cond, "inner").select(*[lk[c] for c in left.columns], *[rk[c] for c in right.columns], dist.alias(distance_col))
    return joined.where(F.col(distance_col) <= F.lit(float(radius)))


def distance_self_join(
    df: DataFrame,
    radius: float,
    cols: Sequence[str] = ("x", "y"),
    location_prefix: str = "loc_",
) -> DataFrame:
    """Each distinct location against every row within ``radius``.

    The left side is ``select(cols).distinct()``, so a location always
    matches its own rows; the right side keeps repeats.
    """
    locs = df.where(usable(list(cols))).select(*[F.col(c).alias(location_prefix + c) for c in cols]).distinct()
    return distance_join(
        locs, df, radius, [location_prefix + c for c in cols], list(cols), replicate="left"
    )


def weighted_density(
    points: DataFrame,
    radius: float,
    cols: Sequence[str] = ("x", "y"),
    weight_col: str = "n",
    densest: int | None = None,
) -> DataFrame:
    """For every distinct location, the number of rows within ``radius``.

    Repeated positions are first collapsed into one weighted location (a
    standing object contributes one row, not thousands). Weights are then
    summed by blocks of space, see :mod:`geotrail.operators.density`, so that crowded
    places don't compare all their locations. With ``densest``, only locations
    that can be among so many densest ones are counted.
    """
    weighted = (
        points.where(usable(list(cols)))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(weight_col))
    )
    places = None if densest is None else dense_locations(weighted, radius, densest, cols, weight_col)
    if radius is not None and radius > 0 and len(cols) == 2:
        return weights_around(weighted, radius, cols, weight_col, places)
    other = weighted.select(*[F.col(c).alias("_o_" + c) for c in cols], F.col(weight_col).alias("_o_w"))
    weighted = weighted if places is None else places
    pairs = distance_join(weighted, other, radius, list(cols), ["_o_" + c for c in cols], replicate="left")
    return pairs.groupBy(*cols).agg(F.sum("_o_w").alias(weight_col))


def dense_locations(
    weighted: DataFrame,
    radius: float,
    k: int = 0,
    cols: Sequence[str] = ("x", "y"),
    weight_col: str = "n",
    split: int = 4,
    least: int | None = None,
) -> DataFrame:
    """The weighted locations that can be among the ``k`` densest, or hold ``least`` rows around them.

    Rows are counted per grid cell of a ``split``-th of the radius. Cells that
    lie wholly within the radius of a cell give every location in it a
    guaranteed count, and cells that the radius can reach give a highest
    possible one. Locations whose highest possible count is below the ``k``-th
    best guaranteed one are left out.
    """
    size = float(radius) / split
    cell = [grid_cell(c, size).alias(f"_c{i}") for i, c in enumerate(cols)]
    keys = ["_c0", "_c1"]
    cells = weighted.groupBy(*cell).agg(F.sum(weight_col).alias("_w"))
    reach = []
    for dx, dy in itertools.product(range(-split - 1, split + 2), repeat=2):
        nearest = max(abs(dx) - 1, 0) ** 2 + max(abs(dy) - 1, 0) ** 2
        farthest = (abs(dx) + 1) ** 2 + (abs(dy) + 1) ** 2
        if nearest <= split**2:
            reach.append(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(farthest < split**2).alias("inside")))
    spread = cells.select("*", F.explode(F.array(*reach)).alias("o")).select(
        (F.col("_c0") + F.col("o.dx")).alias("_c0"), (F.col("_c1") + F.col("o.dy")).alias("_c1"), "_w", "o.inside"
    )
    bounds = spread.groupBy(*keys).agg(
        F.sum("_w").alias("_most"), F.sum(F.when(F.col("inside"), F.col("_w")).otherwise(0)).alias("_least")
    )
    bounds = cells.select(*keys).join(bounds, keys)
    if least is None:
        best = bounds.select("_least").orderBy(F.desc("_least")).limit(k).agg(F.count("*"), F.min("_least")).first()
        least = best[1] if best[0] == k else 0
    kept = bounds.where(F.col("_most") >= F.lit(least)).select(*keys)
    return weighted.select("*", *cell).join(kept, keys, "left_semi").drop(*keys)


def knn_join(
    left: DataFrame,
    right: DataFrame,
    k: int,
    left_key: Sequence[str],
    left_cols: Sequence[str] = ("x", "y"),
    right_cols: Sequence[str] = ("x", "y"),
    tie_break: Sequence[str | Column] = (),
    suffix: str = "_right",
) -> DataFrame:
    """For each left row, the ``k`` nearest right rows, ranked 1..k.

    ``left_key`` must identify left rows. Rows with null or non-finite
    coordinates are ignored on both sides. The search runs on distinct
    positions, see :mod:`geotrail.operators.nearest`, and hardly passes on more than
    the nearest of each, however crowded a place is. Of right rows at one position, only
    the first ``k`` can be among the nearest, so no others are joined.

    Unlike most operators this one runs Spark jobs when called. Output: the left columns, ``rank``,
    the right columns (clashes suffixed) and ``distance``.
    """
    if k < 1:
        raise ValueError("k must be >= 1")
    from geotrail.workspace import checkpoint_dir

    checkpoint_dir(left.sparkSession)
    left_u = left.where(usable(list(left_cols)))
    right_u, rcols, mapping = _rename_clashes(left_u, right.where(usable(list(right_cols))), right_cols, suffix)
    tb = [(F.col(mapping[c]) if isinstance(c, str) else c).asc_nulls_last() for c in tie_break]
    out_cols = [*left_u.columns, "rank", *right_u.columns, "distance"]

    exact = lambda cols, names: [F.col(c).cast("double").alias(n) for c, n in zip(cols, names)]
    places, points = (df.select(*exact(cols, "xy")).distinct() for df, cols in ((left_u, left_cols), (right_u, rcols)))
    near = nearest_positions(places, points, k)
    near = near.select(*(F.col(c).alias(f"_{c}") for c in ("px", "py", "x", "y")))
    first = F.row_number().over(Window.partitionBy("_x", "_y").orderBy(*(tb or [F.lit(0)])))
    held = right_u.select("*", *exact(rcols, ["_x", "_y"])).withColumn("_first", first).where(F.col("_first") <= k)
    asked = left_u.select("*", *exact(left_cols, ["_px", "_py"]))
    pairs = near.join(held, ["_x", "_y"]).join(asked, ["_px", "_py"]).withColumn("distance", distance(left_cols, rcols))
    rank = F.row_number().over(Window.partitionBy(*left_key).orderBy(F.col("distance").asc(), *tb))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select(*out_cols)
