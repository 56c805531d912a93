"""Planar geometry as Spark column expressions.

Coordinates are plain double columns; distance is Euclidean. Nothing here
leaves the JVM, so every helper composes into whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")

# Cells are clamped to this range so that neighbour arithmetic (cell +/- 1)
# can never overflow a long, whatever the coordinates.
_CELL_LIMIT = 2**60


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a finite double; false for null, NaN and +/-infinity."""
    return F.coalesce(F.abs(col(c)) < F.lit(_INF), F.lit(False))


def usable(cols: Sequence[str | Column]) -> Column:
    """All coordinates present and finite: the rows spatial operators use."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def dist2(a: Sequence[str | Column], b: Sequence[str | Column]) -> Column:
    """Squared Euclidean distance between two points given as column lists."""
    total = None
    for ca, cb in zip(a, b, strict=True):
        d = col(ca) - col(cb)
        total = d * d if total is None else total + d * d
    return total


def distance(a: Sequence[str | Column], b: Sequence[str | Column]) -> Column:
    """Euclidean distance between two points given as column lists."""
    return F.sqrt(dist2(a, b))


def point_distance(cols: Sequence[str | Column], point: Sequence[float]) -> Column:
    return distance(cols, [F.lit(float(v)) for v in point])


def in_box(cols: Sequence[str | Column], low: Sequence[float], high: Sequence[float]) -> Column:
    """Closed box test; null and NaN coordinates never qualify."""
    cond = F.lit(True)
    for c, lo, hi in zip(cols, low, high, strict=True):
        cond = cond & is_finite(c) & (col(c) >= F.lit(float(lo))) & (col(c) <= F.lit(float(hi)))
    return cond


def in_circle(cols: Sequence[str | Column], center: Sequence[float], radius: float) -> Column:
    """Closed disc test, with the enclosing box first so scans can prune."""
    low = [c - radius for c in center]
    high = [c + radius for c in center]
    return in_box(cols, low, high) & (point_distance(cols, center) <= F.lit(float(radius)))


def grid_cell(c: str | Column, size: float | Column) -> Column:
    """Index of the grid cell of width ``size`` holding the coordinate.

    ``floor`` (not a cast) keeps negative coordinates in the right cell. The
    result is clamped so that neighbouring-cell arithmetic stays in range;
    clamping is monotone, so points within one cell width still land in the
    same or adjacent cells.
    """
    raw = F.floor(col(c) / size)
    return F.least(F.greatest(raw, F.lit(-_CELL_LIMIT)), F.lit(_CELL_LIMIT)).cast("long")


def padded_cell_size(radius: float) -> float:
    """Cell width a little above ``radius`` so rounding never splits a pair
    by more than one cell."""
    return float(radius) * (1.0 + 1e-6) + 1e-6
