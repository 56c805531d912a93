"""Per-trip aggregates: endpoints, bounding boxes, travelled length.

A trip is every fix sharing a ``trajectory_id``. All of these are one hash
aggregate keyed by the trip (partial aggregation happens before the shuffle)
or one window over a trip's own rows, so no trip needs another's data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.calendar import seconds
from geotrail.functions.geometry import in_box, usable

TRIP = "trajectory_id"


def usable_fixes(fixes: DataFrame) -> DataFrame:
    """Rows with a time and finite coordinates."""
    return fixes.where(F.col("ts").isNotNull() & usable(["x", "y"]))


def trip_endpoints(fixes: DataFrame) -> DataFrame:
    """First and last fix of every trip.

    Over rows with a time and finite coordinates: the start is the least
    ``ts`` (ties to least x, then y) and the end the greatest ``ts`` (ties to
    greatest x, then y). ``min``/``max`` of a struct compare field by field,
    so both ends come from one aggregate.
    """
    key = F.struct("ts", "x", "y")
    agg = usable_fixes(fixes).groupBy(TRIP).agg(
        F.count(F.lit(1)).alias("n_fixes"), F.min(key).alias("_s"), F.max(key).alias("_e")
    )
    return agg.select(
        TRIP,
        "n_fixes",
        F.col("_s.ts").alias("start_ts"),
        F.col("_s.x").alias("start_x"),
        F.col("_s.y").alias("start_y"),
        F.col("_e.ts").alias("end_ts"),
        F.col("_e.x").alias("end_x"),
        F.col("_e.y").alias("end_y"),
    )


def endpoint_rows(fixes: DataFrame) -> DataFrame:
    """Every fix whose time equals its trip's earliest or latest time.

    Times are compared over rows with a non-null ``ts``; coordinates are not
    checked. Tied times and repeated rows all come through.
    """
    w = Window.partitionBy(TRIP)
    with_span = fixes.where(F.col("ts").isNotNull()).select(
        *fixes.columns, F.min("ts").over(w).alias("_t0"), F.max("ts").over(w).alias("_t1")
    )
    return with_span.where((F.col("ts") == F.col("_t0")) | (F.col("ts") == F.col("_t1"))).select(*fixes.columns)


def contained_trips(endpoints: DataFrame, low, high) -> DataFrame:
    """Trips with at least two fixes whose start and end lie in the box."""
    return endpoints.where(
        (F.col("n_fixes") >= 2)
        & in_box(["start_x", "start_y"], low, high)
        & in_box(["end_x", "end_y"], low, high)
    )


def trip_boxes(fixes: DataFrame) -> DataFrame:
    """Bounding box and usable-fix count of each trip."""
    return (
        fixes.where(usable(["x", "y"]))
        .groupBy(TRIP)
        .agg(
            F.count(F.lit(1)).alias("n_fixes"),
            F.min("x").alias("min_x"),
            F.min("y").alias("min_y"),
            F.max("x").alias("max_x"),
            F.max("y").alias("max_y"),
        )
    )


def trip_summary(fixes: DataFrame) -> DataFrame:
    """Fix count, time span, travelled length and bounding box per trip.

    Exact repeated rows are collapsed first; the remaining rows are ordered
    by (ts, x, y) and the straight-line steps between neighbours summed.
    """
    rows = usable_fixes(fixes).dropDuplicates(["trajectory_id", "object_id", "x", "y", "ts"])
    w = Window.partitionBy(TRIP).orderBy("ts", "x", "y")
    px, py = F.lag("x").over(w), F.lag("y").over(w)
    step = F.coalesce(F.sqrt((F.col("x") - px) ** 2 + (F.col("y") - py) ** 2), F.lit(0.0))
    stepped = rows.select(TRIP, "ts", "x", "y", step.alias("_step"))
    return (
        stepped.groupBy(TRIP)
        .agg(
            F.count(F.lit(1)).alias("n_fixes"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.sum("_step").alias("length"),
            F.min("x").alias("min_x"),
            F.min("y").alias("min_y"),
            F.max("x").alias("max_x"),
            F.max("y").alias("max_y"),
        )
        .select(
            TRIP,
            "n_fixes",
            "start_ts",
            "end_ts",
            F.round(seconds("end_ts") - seconds("start_ts"), 6).alias("duration_s"),
            "length",
            "min_x",
            "min_y",
            "max_x",
            "max_y",
        )
    )
