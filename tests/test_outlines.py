"""Simplified tracks and convex areas against plain versions, and the growing layout."""

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction

from geotrail.operators import outlines

SCHEMA = "trajectory_id bigint, object_id bigint, x double, y double, ts timestamp_ntz"
START = dt.datetime(2008, 3, 9)


def off_segment(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    length = dx * dx + dy * dy
    t = min(max(((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length, 0), 1) if length else 0
    return math.dist(p, (a[0] + t * dx, a[1] + t * dy))


def plain_simplified(track, bound=10.0):
    if len(track) < 3:
        return track
    away = [off_segment(p[1:], track[0][1:], track[-1][1:]) for p in track[1:-1]]
    if max(away) <= bound:
        return [track[0], track[-1]]
    k = 1 + away.index(max(away))
    return plain_simplified(track[: k + 1], bound)[:-1] + plain_simplified(track[k:], bound)


def test_tracks_equal_plain_simplification(spark, data_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/odd/fixes.parquet").select("object_id", "trajectory_id", "ts", "x", "y").collect()]
    tracks = defaultdict(set)
    for obj, trip, ts, x, y in rows:
        if None not in (ts, x, y) and math.isfinite(x) and math.isfinite(y):
            tracks[obj, trip].add((ts, x, y))
    wanted = {(*key, i + 1, x, y, ts) for key, track in tracks.items() for i, (ts, x, y) in enumerate(plain_simplified(sorted(track)))}
    got = outlines.simplified_tracks(spark.read.parquet(f"{data_dir}/odd/fixes.parquet")).collect()
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)


def inside(p, corners):
    """Whether no side has the point on its right, by exact numbers."""
    sides = zip(corners, corners[1:] + corners[:1])
    turn = lambda a, b: (Fraction(b[0]) - Fraction(a[0])) * (Fraction(p[1]) - Fraction(a[1])) - (Fraction(b[1]) - Fraction(a[1])) * (Fraction(p[0]) - Fraction(a[0]))
    return all(turn(a, b) >= 0 for a, b in sides)


def test_areas_hold_all_positions_with_no_needless_corner(spark):
    rng = random.Random(7)
    rows = [(k, float(rng.randrange(9)) / 10, float(rng.randrange(9)) / 10) for k in range(30) for _ in range(rng.choice([1, 2, 5, 200]))]
    rows += [(90, 0.1 * i, 0.3 * i) for i in range(20)] + [(91, 1.0, 1.0)] * 5 + [(92, float("nan"), 0.0), (None, 1.0, 1.0)]
    got = defaultdict(list)
    df = spark.createDataFrame(rows, "object_id bigint, x double, y double").repartition(5)
    for r in sorted(outlines.convex_areas(df).collect(), key=lambda r: (r.object_id, r.corner)):
        got[r.object_id].append(r)
    assert set(got) == {r[0] for r in rows} - {92, None} and len(got[91]) == 1
    for key, found in got.items():
        corners, points = [(r.x, r.y) for r in found], {r[1:] for r in rows if r[0] == key}
        assert [r.corner for r in found] == list(range(1, len(found) + 1)) and corners[0] == min(points)
        assert set(corners) <= points
        if len(corners) > 2:
            assert all(inside(p, corners) for p in points)
            # Without any of its corners, the polygon would be smaller.
            assert not any(inside(c, [d for d in corners if d != c]) for c in corners)
            plain = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(corners, corners[1:] + corners[:1])) / 2
            assert abs(found[0].area - plain) < 1e-9
        else:
            assert found[0].area == 0
