"""Simplified lines of tracks, and convex outlines of areas."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geometry import usable
from geotrail.operators.movement import FIX, TRACK
from geotrail.operators.trips import usable_fixes


def kept_points(x: np.ndarray, y: np.ndarray, bound: float) -> np.ndarray:
    """Which points of a line stay, so that no other lies over ``bound`` from it.

    Between two kept points, the farthest from the segment that joins them is
    kept, too, if it is over ``bound`` away.
    """
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    todo = [(0, len(x) - 1)]
    while todo:
        a, b = todo.pop()
        if b - a < 2:
            continue
        px, py = x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
        dx, dy = x[b] - x[a], y[b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0.0, 1.0) if length else 0.0
        away = np.hypot(px - along * dx, py - along * dy)
        k = int(away.argmax())
        if away[k] > bound:
            k += a + 1
            keep[k] = True
            todo += [(a, k), (k, b)]
    return keep


def simplified_tracks(fixes: DataFrame, bound: float = 10.0) -> DataFrame:
    """The fixes that draw every track to within ``bound``, numbered from 1 as ``point``.

    A track is one object's trip, in the order of time, then x, then y. Its
    first and last fix stay. Repeated rows count once; rows without a time or a
    finite position are ignored. A track is simplified by one task.
    """

    def simplify(track: pa.Table) -> pa.Table:
        track = track.sort_by([(c, "ascending") for c in ("ts", "x", "y")])
        kept = track.filter(pa.array(kept_points(track["x"].to_numpy(), track["y"].to_numpy(), bound)))
        return kept.append_column("point", pa.array(range(1, len(kept) + 1), pa.int32())).select([*TRACK, "point", "x", "y", "ts"])

    rows = usable_fixes(fixes).select(*FIX).distinct()
    return rows.groupBy(*TRACK).applyInArrow(simplify, "object_id bigint, trajectory_id bigint, point int, x double, y double, ts timestamp_ntz")


def _turn(a: tuple, b: tuple, c: tuple) -> float:
    """Over zero if a, b, c turn left, and zero if they lie on a straight line."""
    left, right = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
    if abs(left - right) > 1e-12 * (abs(left) + abs(right)):
        return left - right
    # Too close for rounded numbers.
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, p) for p in (a, b, c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def hull(points: Iterable[tuple[float, float]]) -> list[tuple[float, float]]:
    """Corners of the smallest convex polygon around some points, counter-clockwise from the least."""
    ordered = sorted(set(points))
    if len(ordered) < 3:
        return ordered
    sides = []
    for way in (ordered, ordered[::-1]):
        side: list[tuple[float, float]] = []
        for p in way:
            while len(side) > 1 and _turn(side[-2], side[-1], p) <= 0:
                side.pop()
            side.append(p)
        sides += side[:-1]
    return sides


def area(corners: list[tuple[float, float]]) -> float:
    """Area of a polygon, measured from its first corner."""
    if len(corners) < 3:
        return 0.0
    x, y = (np.array(c) - c[0] for c in zip(*corners))
    return float(abs(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))) / 2)


def convex_areas(points: DataFrame, member: str = "object_id") -> DataFrame:
    """The convex polygon around each member's positions, a row per corner, with its area.

    Corners are numbered from 1, counter-clockwise from the least x, then y. A
    single position is one corner and a straight line two; their area is 0.
    Repeated rows change nothing, and those without a finite position are
    ignored. Every task reduces its rows to outlines before they are shuffled, so
    that a member with many rows is no burden to one task.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas().groupby(member, dropna=False)
            corners = [(key, *p) for key, part in rows for p in hull(zip(part.x, part.y))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*corners) if corners else ([],) * 3, batch.schema)], schema=batch.schema)

    def whole(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        corners = hull(zip(rows["x"].to_pylist(), rows["y"].to_pylist()))
        n = len(corners)
        x, y = zip(*corners)
        columns = [pa.array([key[0].as_py()] * n, key[0].type), pa.array(range(1, n + 1), pa.int32()), pa.array(x), pa.array(y), pa.array([area(corners)] * n)]
        return pa.Table.from_arrays(columns, names=[member, "corner", "x", "y", "area"])

    rows = points.where(usable(["x", "y"]) & F.col(member).isNotNull()).select(member, "x", "y")
    outlines = rows.mapInArrow(partial, rows.schema)
    return outlines.groupBy(member).applyInArrow(whole, rows.select(member).schema.add("corner", "integer").add("x", "double").add("y", "double").add("area", "double"))
