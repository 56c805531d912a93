"""Operators on small hand-built inputs, against brute force."""

import datetime as dt
import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geotrail.operators import boxes as B
from geotrail.operators import tiling
from geotrail.operators.joins import distance_join, knn_join, weighted_density
from geotrail.operators.sampling import take_exactly
from geotrail.plans import questions as Q
from geotrail.sources import text_dumps

NAN = float("nan")


def six_points(spark):
    rows = [(1.0, 1.0, 3.0, "1"), (2.0, 2.0, 3.0, "2"), (2.0, 2.0, 3.0, "3"),
            (2.0, 2.0, 3.0, "4"), (3.0, 3.0, 3.0, "5"), (4.0, 4.0, 3.0, "6")]
    return spark.createDataFrame(rows, "x double, y double, z double, other string")


def diagonals(spark, n=10_000):
    left = spark.range(n).select(
        F.col("id").cast("double").alias("x"), (F.col("id") + 1).cast("double").alias("y"), F.col("id").alias("i")
    )
    right = spark.range(n).select(
        F.col("id").cast("double").alias("x"), F.col("id").cast("double").alias("y"), F.col("id").alias("j")
    )
    return left, right


def test_distance_join_diagonals(spark):
    left, right = diagonals(spark)
    pairs = distance_join(left, right, 3.0)
    assert pairs.count() == 39_996
    bad = pairs.where(~(F.col("j") - F.col("i")).between(-1, 2)).count()
    assert bad == 0


def test_knn_join_diagonals(spark):
    left, right = diagonals(spark)
    res = knn_join(left, right, 3, ["i"], tie_break=["j"])
    agg = res.agg(F.count(F.lit(1)), F.sum(F.round(F.col("distance") ** 2))).first()
    assert agg[0] == 30_000
    assert agg[1] == 70_012


def test_distance_join_rejects_negative_radius(spark):
    left, right = diagonals(spark, 10)
    try:
        distance_join(left, right, -1.0)
    except ValueError:
        return
    raise AssertionError("negative radius accepted")


def test_distance_join_zero_radius_pairs_identical_positions(spark):
    left = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (-0.0, 0.0)], "x double, y double")
    right = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0000001)], "x double, y double")
    assert distance_join(left, right, 0.0).count() == 2


points = st.lists(
    st.tuples(
        st.one_of(st.integers(-30, 30).map(float), st.floats(-30, 30, allow_nan=False), st.just(NAN), st.none()),
        st.one_of(st.integers(-30, 30).map(float), st.floats(-30, 30, allow_nan=False), st.none()),
    ),
    max_size=25,
)


def _brute_pairs(a, b, r):
    out = []
    for i, (x1, y1) in enumerate(a):
        for j, (x2, y2) in enumerate(b):
            if None in (x1, y1, x2, y2) or any(math.isnan(v) for v in (x1, y1, x2, y2)):
                continue
            if math.sqrt((x1 - x2) ** 2 + (y1 - y2) ** 2) <= r:
                out.append((i, j))
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=points, b=points, r=st.sampled_from([0.0, 1.0, 2.5, 10.0]))
def test_distance_join_equals_brute_force(spark, a, b, r):
    left = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(a)], "i long, x double, y double")
    right = spark.createDataFrame([(j, x, y) for j, (x, y) in enumerate(b)], "j long, x double, y double")
    got = sorted((r_["i"], r_["j"]) for r_ in distance_join(left, right, r).collect())
    assert got == _brute_pairs(a, b, r)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=points, b=points, k=st.integers(1, 4))
def test_knn_join_equals_brute_force(spark, a, b, k):
    left = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(a)], "i long, x double, y double")
    right = spark.createDataFrame([(j, x, y) for j, (x, y) in enumerate(b)], "j long, x double, y double")
    got = sorted((r_["i"], r_["rank"], r_["j"]) for r_ in knn_join(left, right, k, ["i"], tie_break=["j"]).collect())
    def ok(p):
        return p[0] is not None and p[1] is not None and not math.isnan(p[0])

    expected = []
    good_b = [(j, p) for j, p in enumerate(b) if ok(p)]
    for i, p in enumerate(a):
        if not ok(p):
            continue
        ranked = sorted(good_b, key=lambda jp: (math.hypot(p[0] - jp[1][0], p[1] - jp[1][1]), jp[0]))
        expected += [(i, n + 1, j) for n, (j, _) in enumerate(ranked[:k])]
    assert got == sorted(expected)


def test_weighted_density_counts_repeats(spark):
    pts = spark.createDataFrame([(0.0, 0.0)] * 3 + [(50.0, 0.0), (200.0, 0.0)], "x double, y double")
    got = {(r["x"], r["y"]): r["n"] for r in weighted_density(pts, 100.0).collect()}
    assert got == {(0.0, 0.0): 4, (50.0, 0.0): 4, (200.0, 0.0): 1}


def trips_fixture(spark):
    t0 = dt.datetime(2008, 1, 1)

    def at(n):
        return t0 + dt.timedelta(minutes=n)
    rows = [
        (1, 1, 1.0, 9.0, at(0)), (1, 1, 20.0, 20.0, at(1)), (1, 1, 2.0, 8.0, at(2)),
        (2, 1, 6.0, 1.0, at(0)), (2, 1, 9.0, 4.0, at(1)),
        (3, 1, 1.0, 1.0, at(0)), (3, 1, 9.0, 9.0, at(1)),
        (4, 1, 1.0, 1.0, at(0)), (4, 1, 11.0, 1.0, at(1)),
        (5, 1, 3.0, 3.0, at(0)),
        (6, 1, 5.0, 5.0, at(0)), (6, 1, 4.0, 4.0, at(1)),
        (7, 1, 7.0, 7.0, at(0)), (7, 1, 8.0, 8.0, at(0)), (7, 1, 9.0, 9.0, at(1)),
        (8, 1, 2.0, 2.0, at(0)), (8, 1, 3.0, 3.0, at(0)), (8, 1, 15.0, 15.0, at(1)),
    ]
    return spark.createDataFrame(rows, "trajectory_id long, object_id long, x double, y double, ts timestamp_ntz")


def test_quadrant_flow_default_and_literal(spark):
    fx = trips_fixture(spark)
    box = dict(low=(0.0, 0.0), high=(10.0, 10.0), split=(5.0, 5.0))
    assert tuple(Q.quadrant_flow(fx, **box).first()) == (5, 3, 2)
    assert tuple(Q.quadrant_flow_literal(fx, **box).first()) == (5, 6, -1)


def test_box_pairs_default_and_literal(spark):
    cases = [
        ((0, 0, 2, 2), (1, 1, 3, 3), True, True),
        ((0, 0, 1, 1), (1, 0, 2, 1), True, True),
        ((4, 4, 5, 5), (0, 0, 9, 9), True, True),
        ((0, 0, 9, 9), (4, 4, 5, 5), True, False),
        ((0, 4, 9, 5), (4, 0, 5, 9), True, False),
        ((0, 0, 1, 1), (2, 2, 3, 3), False, False),
    ]
    rows = []
    for n, (a, b, _, _) in enumerate(cases):
        rows += [(f"f{n}", 1, *map(float, a)), (f"f{n}", 2, *map(float, b))]
    boxes = spark.createDataFrame(rows, "file_name string, line_no long, min_x double, min_y double, max_x double, max_y double")
    default = {r["file_name"] for r in B.box_pairs(boxes, ["file_name"], "line_no").collect()}
    literal = {r["file_name"] for r in B.box_pairs(boxes, ["file_name"], "line_no", literal_corner_test=True).collect()}
    assert default == {f"f{n}" for n, c in enumerate(cases) if c[2]}
    assert literal == {f"f{n}" for n, c in enumerate(cases) if c[3]}


def test_calendar_day_keys(spark):
    pairs = [("2008-01-01", "2008-12-30"), ("2008-01-02", "2008-12-31"), ("2009-01-01", "2009-12-31")]
    for a, b in pairs:
        df = spark.createDataFrame(
            [(1, 1, 0.0, 0.0, dt.datetime.fromisoformat(a)), (1, 1, 0.0, 0.0, dt.datetime.fromisoformat(b))],
            "trajectory_id long, object_id long, x double, y double, ts timestamp_ntz",
        )
        assert Q.days_tracked(df).first()[0] == 2
        assert Q.days_tracked_literal(df).first()[0] == 1


def test_hotspot_month_and_minute_filters(spark):
    rows = [(1, 1, 0.0, 0.0, dt.datetime(2008, 3, 10, 9, 30)), (2, 1, 500.0, 0.0, dt.datetime(2008, 10, 10, 9, 4))]
    df = spark.createDataFrame(rows, "trajectory_id long, object_id long, x double, y double, ts timestamp_ntz")
    assert [r["x"] for r in Q.hotspots(df).collect()] == [0.0]
    assert [r["x"] for r in Q.hotspots(df, literal_minutes=True).collect()] == [500.0]


def test_tiles_are_disjoint_and_balanced(spark):
    rows = [(float(i % 97), float((i * 7) % 89)) for i in range(3000)] + [(5.0, 5.0)] * 400
    df = spark.createDataFrame(rows, "x double, y double")
    tiled = tiling.spatial_tiles(df, 30)
    assert tiled.count() == len(rows)
    boxes = tiling.tile_boxes(tiled).withColumn("g", F.lit(0))
    assert B.box_pairs(boxes, ["g"], "tile_id").count() == 0
    approx = tiling.spatial_tiles(df, 30, approximate=True)
    assert B.box_pairs(tiling.tile_boxes(approx).withColumn("g", F.lit(0)), ["g"], "tile_id").count() == 0


def test_exact_order_statistics_refines_large_brackets(spark):
    df = spark.range(50_000).select(((F.col("id") * 7919) % 50_000).cast("double").alias("v"))
    got = tiling.exact_order_statistics(df, "v", [(0, 0), (0, 12_345), (0, 49_999)])
    assert got == {(0, 0): 0.0, (0, 12_345): 12_345.0, (0, 49_999): 49_999.0}


def test_take_exactly(spark):
    df = spark.range(1000).repartition(7)
    assert take_exactly(df, 123).count() == 123
    assert take_exactly(df, 5000).count() == 1000


def test_points_outside_boxes_of_mixed_sizes(spark):
    boxes = spark.createDataFrame(
        [(0.0, 0.0, 1.0, 1.0), (-1e6, -1e6, 1e6, 1e6), (10.0, 10.0, 10.0, 10.0)],
        "min_x double, min_y double, max_x double, max_y double",
    )
    pts = spark.createDataFrame(
        [(1, 0.5, 0.5), (2, 2e6, 0.0), (3, 10.0, 10.0), (4, None, 1.0), (5, 1e6, 1e6)], "id long, x double, y double"
    )
    got = sorted(r["id"] for r in B.points_outside_boxes(pts, boxes).collect())
    assert got == [2, 4]


def test_boxes_of_all_sizes_equal_plain_comparison(spark):
    rng = random.Random(5)
    boxes = [(0, -1e308, -1e308, 1.5e308, 1e308), (1, 50.0, 50.0, 50.0, 50.0), (2, 50.0, 0.0, 50.0, 100.0)]
    for i in range(3, 300):
        x, y, w, h = rng.randrange(400) / 4, rng.randrange(400) / 4, 2.0 ** rng.randrange(-9, 5), 2.0 ** rng.randrange(-9, 5)
        boxes.append((i, x, y, x + w, y + h))
    inverted = (300, 9.0, 9.0, 1.0, 1.0)
    schema = "g int, id int, min_x double, min_y double, max_x double, max_y double"
    df = spark.createDataFrame([(g, *b) for g in (1, 2) for b in [*boxes, inverted]], schema)
    expected = {
        (a[0], b[0]) for a in boxes for b in boxes
        if a[0] < b[0] and a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    }
    got = [tuple(r) for r in B.box_pairs(df, ["g"], "id").collect()]
    assert sorted(got) == sorted((g, *pair) for g in (1, 2) for pair in expected)

    small = [b for b in boxes if b[0]]
    points = [(1, rng.randrange(500) / 5, rng.randrange(500) / 5) for _ in range(2000)]
    free = [p for p in points if not any(b[1] <= p[1] <= b[3] and b[2] <= p[2] <= b[4] for b in small)]
    pts = spark.createDataFrame([*points, (3, 50.0, 50.0)], "g int, x double, y double")
    got = [tuple(r) for r in B.points_outside_boxes(pts, df.where("id > 0"), ["g"]).collect()]
    assert sorted(got) == sorted([*free, (3, 50.0, 50.0)]) and 100 < len(free) < 1900


def test_box_and_dump_parsing(spark):
    # Made-up box file and console dump lines.
    box_text = ["mbr(1.0,2.0,3.0,4.0)", "1,2,3,4", "1 2 3 4  ", "INFO log line", "",
                "1.7976931348623157E308,1.7976931348623157E308,-1.7976931348623157E308,-1.7976931348623157E308"]
    mb = spark.createDataFrame([("runs/a/mbrs", i + 1, t) for i, t in enumerate(box_text)], "file_name string, line_no long, line string")
    assert sorted(r["line_no"] for r in text_dumps.read_boxes(mb).collect()) == [1, 2, 3]
    dump_text = ["+---+---+", "|trajectoryIdentification|objectIdentification|x|y|timeRead|",
                 "|  1|  2| -5.5|  7.25|2008-01-01 00:00:00.0|", "|  1|  2| null|  7.25|t|", "only showing top 20 rows"]
    dl = spark.createDataFrame([("runs/a/pts", i + 1, t) for i, t in enumerate(dump_text)], "file_name string, line_no long, line string")
    assert [(r["x"], r["y"]) for r in text_dumps.read_point_dump(dl).collect()] == [(-5.5, 7.25)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_plans_have_no_pair_enumeration_or_python(spark):
    left, right = diagonals(spark, 100)
    boxes = spark.createDataFrame([("f", 1, 0.0, 0.0, 1.0, 1.0)], "file_name string, line_no long, min_x double, min_y double, max_x double, max_y double")
    pts = spark.createDataFrame([("f", 0.5, 0.5)], "file_name string, x double, y double")
    for df in (
        distance_join(left, right, 3.0),
        weighted_density(right.select("x", "y"), 5.0),
        B.box_pairs(boxes, ["file_name"], "line_no"),
        B.points_outside_boxes(pts, boxes, ["file_name"]),
    ):
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, plan


def test_few_pois_are_left_for_the_recurrence_ranks(spark):
    pois = spark.createDataFrame([(i, 5000.0 * i, 0.0) for i in range(100)], "poi_id bigint, poi_x double, poi_y double")
    # POI 1 has its second year only at the edge, POI 2 has one year, and the others have both close by.
    at = lambda i, year: (5000.0 * i + (499.0 if (i, year) == (1, 2009) else 1.0), 0.0, year, 5)
    fixes = [at(i, year) for i in range(100) for year in (2008, 2009) if (i, year) != (2, 2009)]
    got = Q.likely_recurrent(pois, spark.createDataFrame(fixes, "x double, y double, year int, month int"), 500.0, 3)
    assert sorted(r.poi_id for r in got.collect()) == [0, 1, 3, 4]
