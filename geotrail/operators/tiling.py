"""Balanced spatial tiling (Sort-Tile-Recursive layout).

``n`` tiles are ``sx = ceil(sqrt(n))`` slabs on x, each cut into
``sy = ceil(n / sx)`` cells on y. With N rows, a row's slab is
``floor(sx * (rows with smaller x) / N)`` and, inside a slab of M rows, its
cell is ``floor(sy * (slab rows with smaller y) / M)``. Equal values never
split, so tile boxes are disjoint.

No global sort or window is needed: a slab is decided by comparing x with
the ``sx - 1`` boundary values, and each boundary is an exact order
statistic. Order statistics are found by refinement: a quantile sketch names
values around each wanted rank, and a count of the rows at and between them
leaves few to search. Some aggregate passes suffice, and a value held by
a third of all rows is just one value with a large count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geometry import usable

# Rows that are few enough to read their values.
READABLE = 100_000


def grid_shape(n: int) -> tuple[int, int]:
    if n < 1:
        raise ValueError("n must be >= 1")
    sx = math.ceil(math.sqrt(n))
    return sx, math.ceil(n / sx)


def exact_order_statistics(
    df: DataFrame,
    value: str,
    targets: Sequence[tuple[int, int]],
    group: Column | None = None,
    accuracy: int = 10000,
    sizes: dict[int, int] | None = None,
) -> dict[tuple[int, int], float]:
    """Exact values at 0-based sorted positions within groups.

    ``targets`` lists (group value, position); ``group`` is an integer
    column (None means one group, value 0). Positions must be valid. ``sizes``
    has the rows of each group, if they are known already.

    One quantile sketch per group names a value on either side of every
    target. Counting the rows at and between these values finds the few that
    can hold it. They are searched again in the same way until there are so
    few that their values can be read.
    """
    if not targets:
        return {}
    rows = df.select((group if group is not None else F.lit(0)).cast("int").alias("g"), F.col(value).alias("v"))
    if sizes is None:
        sizes = {r.g: r["count"] for r in rows.groupBy("g").count().collect()}
    wanted = defaultdict(list)
    for g, position in targets:
        wanted[g].append(position)
    if sum(sizes[g] for g in wanted) <= READABLE:
        counts = rows.where(F.col("g").isin(list(wanted))).groupBy("g", "v").count().orderBy("g", "v").collect()
        return dict(_at_positions(wanted, ((r.g, r.v, r["count"]) for r in counts)))
    # Twice the sketch's error to either side.
    shares = sorted({min(max((round((p + 1) / sizes[g] * accuracy) + side) / accuracy, 0.0), 1.0) for g, p in targets for side in (-3, 3)})
    sketch = rows.where(F.col("g").isin(list(wanted))).groupBy("g").agg(F.percentile_approx("v", shares, accuracy).alias("c"))
    near = {r.g: sorted(set(r.c)) for r in sketch.collect()}
    longest = max(map(len, near.values()))
    named = [(g, [*c, *[math.inf] * (longest - len(c))]) for g, c in near.items()]
    # Even places lie between two named values, odd ones at a value.
    passed = (test.cast("int") for i in range(longest) for test in (F.col("v") > F.col("named")[i], F.col("v") >= F.col("named")[i]))
    rows = rows.join(F.broadcast(df.sparkSession.createDataFrame(named, "g int, named array<double>")), "g").select("g", "v", sum(passed, F.lit(0)).alias("place"))
    counts = rows.groupBy("g", "place").count().orderBy("g", "place").collect()
    found, gaps, sizes = {}, {}, {}
    below = defaultdict(int)
    for r in counts:
        for position in wanted[r.g]:
            if below[r.g] <= position < below[r.g] + r["count"]:
                if r.place % 2:
                    found[r.g, position] = near[r.g][r.place // 2]
                else:
                    gap = r.g * 2 * (len(shares) + 1) + r.place
                    gaps[r.g, position] = gap, position - below[r.g]
                    sizes[gap] = r["count"]
        below[r.g] += r["count"]
    gap = F.col("g") * (2 * (len(shares) + 1)) + F.col("place")
    # Few rows are left. They are kept, so that no further search reads all rows again.
    few = rows.where(gap.isin(list(sizes))).persist()
    inner = exact_order_statistics(few, "v", list(gaps.values()), gap, accuracy, sizes)
    few.unpersist()
    return found | {target: inner[at] for target, at in gaps.items()}


def _at_positions(wanted: dict[int, list[int]], counts: Iterable[tuple[int, float, int]]) -> Iterator[tuple[tuple[int, int], float]]:
    """The values at wanted positions, from sorted groups, values and their counts."""
    below = defaultdict(int)
    for g, v, n in counts:
        yield from (((g, p), v) for p in wanted[g] if below[g] <= p < below[g] + n)
        below[g] += n


def _boundaries(sizes: dict[int, int], parts: int) -> list[tuple[int, int]]:
    """(group, position) of the value after which part ``i`` starts."""
    out = []
    for gv, m in sizes.items():
        for i in range(1, parts):
            t = -(-i * m // parts)  # ceil(i * m / parts)
            if 1 <= t <= m:
                out.append((gv, t - 1))
    return out


def _count_above(v: Column, bounds: list[float]) -> Column:
    expr = F.lit(0)
    for b in bounds:
        expr = expr + (v > F.lit(b)).cast("int")
    return expr


def spatial_tiles(
    df: DataFrame,
    n: int = 30,
    cols: Sequence[str] = ("x", "y"),
    tile_col: str = "tile_id",
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Label every row with finite coordinates with a balanced tile id.

    Rows with a null or non-finite coordinate are left out. The labelling
    itself is a projection with literal boundaries; the boundaries are found
    by a few aggregate jobs when this is called. With ``approximate`` the
    boundaries come straight from approximate quantiles (one pass per
    axis): tile boxes stay disjoint, counts are balanced within the sketch
    error.
    """
    sx, sy = grid_shape(n)
    x, y = cols
    rows = df.where(usable([x, y]))
    # The boundary search reads the coordinates several times; keep them.
    coords = rows.select(x, y).persist()
    if approximate:
        qx = coords.agg(F.percentile_approx(x, [i / sx for i in range(1, sx)], accuracy)).first()[0] if sx > 1 else []
        slab = _count_above(F.col(x), list(qx or []))
        qy = (
            coords.withColumn("_slab", slab).groupBy("_slab")
            .agg(F.percentile_approx(y, [j / sy for j in range(1, sy)], accuracy).alias("q"))
            .collect()
            if sy > 1
            else []
        )
        ybounds = {r["_slab"]: list(r["q"] or []) for r in qy}
    else:
        total = coords.count()
        xt = _boundaries({0: total}, sx)
        xs = exact_order_statistics(coords, x, xt, accuracy=accuracy, sizes={0: total})
        slab = _count_above(F.col(x), [xs[t] for t in sorted(xt, key=lambda t: t[1])])
        with_slab_xy = coords.withColumn("_slab", slab)
        sizes = {r["_slab"]: r["count"] for r in with_slab_xy.groupBy("_slab").count().collect()}
        yt = _boundaries(sizes, sy)
        ys = exact_order_statistics(with_slab_xy, y, yt, F.col("_slab"), accuracy, sizes)
        ybounds = {}
        for t in sorted(yt):
            ybounds.setdefault(t[0], []).append(ys[t])
    coords.unpersist()
    with_slab = rows.withColumn("_slab", slab)
    cell = F.lit(0)
    for s_id, bounds in ybounds.items():
        cell = F.when(F.col("_slab") == F.lit(s_id), _count_above(F.col(y), bounds)).otherwise(cell)
    return with_slab.withColumn(tile_col, (F.col("_slab") * F.lit(sy) + cell).cast("int")).drop("_slab")


def tile_boxes(tiled: DataFrame, tile_col: str = "tile_id", cols: Sequence[str] = ("x", "y")) -> DataFrame:
    """Row count and bounding box of each non-empty tile."""
    x, y = cols
    return tiled.groupBy(tile_col).agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.min(x).alias("min_x"),
        F.min(y).alias("min_y"),
        F.max(x).alias("max_x"),
        F.max(y).alias("max_y"),
    )
