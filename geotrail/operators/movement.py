"""How objects move between their consecutive fixes."""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions import calendar as cal
from geotrail.functions.geometry import distance, in_box
from geotrail.operators.trips import usable_fixes

FIX = ["trajectory_id", "object_id", "x", "y", "ts"]
TRACK = ["object_id", "trajectory_id"]


def tracks(fixes: DataFrame) -> DataFrame:
    """Distinct usable fixes with the next one of the same object's trip.

    Adds ``next_x, next_y, next_ts``, null at a trip's end, and ``step``, the
    distance to it. Fixes of a trip are ordered by time, then x, then y.
    """
    w = Window.partitionBy(*TRACK).orderBy("ts", "x", "y")
    rows = usable_fixes(fixes).select(*FIX).distinct()
    rows = rows.select("*", *(F.lead(c).over(w).alias(f"next_{c}") for c in ("x", "y", "ts")))
    return rows.withColumn("step", distance(["x", "y"], ["next_x", "next_y"]))


def daily_distance(fixes: DataFrame) -> DataFrame:
    """Distance per object and calendar day; a step belongs to the day it ends on."""
    t = tracks(fixes)
    # Every fix opens its day, so that days without a step count as zero.
    days = F.array(
        F.struct(F.to_date("ts").alias("day"), F.lit(0.0).alias("step")),
        F.struct(F.to_date("next_ts").alias("day"), F.col("step").alias("step")),
    )
    each = t.select("object_id", F.explode(days).alias("d")).where("d.day is not null")
    return each.groupBy("object_id", "d.day").agg(F.sum("d.step").alias("distance"))


def box_tile(x: str, y: str, low, high, columns: int = 6, rows: int = 5) -> Column:
    """Number of the equal tile of a box that holds a point, column by column."""
    (x0, y0), (x1, y1) = low, high
    column = F.least(F.floor(columns * (F.col(x) - x0) / (x1 - x0)), F.lit(columns - 1))
    row = F.least(F.floor(rows * (F.col(y) - y0) / (y1 - y0)), F.lit(rows - 1))
    return (rows * column + row).cast("int")


def tile_passages(fixes: DataFrame, low, high, longest_s: float = 300.0, columns: int = 6, rows: int = 5) -> DataFrame:
    """Every passage of a trip from one tile of a box into another, with the step's ``ts``.

    Tiles are those of :func:`box_tile`. A step of up to ``longest_s`` between
    two fixes in the box is followed as a straight line, also through tiles in
    which it has no fix. Where it meets a corner it goes on to the opposite tile.
    """
    (x0, y0), (x1, y1) = low, high
    t = tracks(fixes).where(in_box(["x", "y"], low, high) & in_box(["next_x", "next_y"], low, high))
    t = t.where(F.round(cal.seconds("next_ts") - cal.seconds("ts"), 6) <= longest_s)
    index = lambda c, lo, hi, n: F.least(F.floor(n * (F.col(c) - lo) / (hi - lo)), F.lit(n - 1)).cast("int")
    t = t.select("*", *(index(f"{p}x", x0, x1, columns).alias(f"{p}column") for p in ("", "next_")), *(index(f"{p}y", y0, y1, rows).alias(f"{p}row") for p in ("", "next_")))

    def met(c: str, place: str, lo: float, hi: float, n: int) -> Column:
        """How far along the step it meets each line between its ends' columns or rows."""
        a, b = F.col(place), F.col(f"next_{place}")
        lines = F.when(a != b, F.sequence(F.least(a, b) + 1, F.greatest(a, b))).otherwise(F.array().cast("array<int>"))
        return F.transform(lines, lambda k: (lo + k * (hi - lo) / n - F.col(c)) / (F.col(f"next_{c}") - F.col(c)))

    t = t.where("column != next_column or row != next_row").select("*", met("x", "column", x0, x1, columns).alias("_v"), met("y", "row", y0, y1, rows).alias("_h"))
    t = t.withColumn("_at", F.explode(F.array_distinct(F.concat("_v", "_h"))))

    def tile(passed) -> Column:
        column = F.col("column") + F.signum(F.col("next_column") - F.col("column")) * F.size(F.filter("_v", passed))
        row = F.col("row") + F.signum(F.col("next_row") - F.col("row")) * F.size(F.filter("_h", passed))
        return (column * rows + row).cast("int")

    return t.select(*TRACK, "ts", tile(lambda m: m < F.col("_at")).alias("from_tile"), tile(lambda m: m <= F.col("_at")).alias("to_tile"))


def without_spikes(fixes: DataFrame, early: str = "2007-01-01", speed: float = 100.0) -> DataFrame:
    """Distinct fixes with ``reason``: why a row is unfit for analysis, or null.

    Unfit are rows without a finite position or a plausible time, rows at the
    origin, further copies of a row, and spikes: positions that are more than
    ``speed`` per second away from both neighbours in the trip.
    """
    x, y, ts = F.col("x"), F.col("y"), F.col("ts")
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))
    reason = (
        F.when(~(finite(x) & finite(y)), "position")
        .when((x == 0) & (y == 0), "origin")
        .when(ts.isNull() | (ts < F.lit(early).cast("timestamp_ntz")), "time")
    )
    # Copies are counted before they meet, so a row with many copies stays cheap.
    rows = fixes.groupBy(*FIX).count().withColumn("reason", reason)
    w = Window.partitionBy(*TRACK, F.col("reason").isNull()).orderBy("ts", "x", "y")

    def far(side) -> Column:
        gap = distance(["x", "y"], [side("x").over(w), side("y").over(w)])
        elapsed = F.abs(cal.seconds("ts") - cal.seconds(side("ts").over(w)))
        return gap > speed * F.greatest(elapsed, F.lit(1.0))

    spike = F.coalesce(far(F.lag) & far(F.lead), F.lit(False))
    judged = rows.withColumn("reason", F.coalesce("reason", F.when(spike, "spike")))
    copies = F.when(F.col("reason").isNull() & (F.col("count") > 1), F.array(F.lit(None), F.lit("copy"))).otherwise(F.array("reason"))
    return judged.select(*FIX, F.explode(copies).alias("reason"), "count").select(
        *FIX, "reason", F.when(F.col("reason") == "copy", F.col("count") - 1).when(F.col("reason").isNull(), 1).otherwise(F.col("count")).alias("n_rows")
    )


def stays(fixes: DataFrame, radius: float = 100.0, least_s: float = 300.0) -> DataFrame:
    """Where and when objects kept within ``radius`` for ``least_s`` seconds.

    A run starts at an anchor and ends before the first fix farther than
    ``radius`` from it. If it lasts long enough it is a stay, and the next
    anchor is the fix after it; otherwise the next anchor is the next fix.

    Two neighbouring fixes over twice the radius apart are never in one run,
    so each object's fixes fall into independent stretches there, and only
    stretches that last long enough are searched.
    """
    w = Window.partitionBy("object_id").orderBy("ts", "x", "y")
    rows = usable_fixes(fixes).select("object_id", "ts", "x", "y").distinct()
    apart = distance(["x", "y"], [F.lag("x").over(w), F.lag("y").over(w)]) > 2 * radius
    rows = rows.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    rows = rows.withColumn("stretch", F.sum("apart").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn("s", cal.seconds("ts"))
    long_enough = rows.groupBy("object_id", "stretch").agg((F.max("s") - F.min("s")).alias("lasts")).where(F.col("lasts") >= least_s)
    kept = rows.join(long_enough.select("object_id", "stretch"), ["object_id", "stretch"], "left_semi")

    def search(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts", "x", "y"], ignore_index=True)
        x, y, s = (pdf[c].to_numpy() for c in ("x", "y", "s"))
        found, at = [], 0
        while at < len(pdf):
            stop, width = at + 1, 64
            while stop < len(pdf):
                part = slice(stop, stop + width)
                out = np.flatnonzero(np.sqrt((x[part] - x[at]) ** 2 + (y[part] - y[at]) ** 2) > radius)
                if len(out):
                    stop += int(out[0])
                    break
                stop, width = min(stop + width, len(pdf)), 2 * width
            if s[stop - 1] - s[at] >= least_s:
                found.append((key[0], pdf.ts[at], pdf.ts[stop - 1], stop - at, x[at:stop].mean(), y[at:stop].mean()))
                at = stop
            else:
                at += 1
        return pd.DataFrame(found, columns=["object_id", "start_ts", "end_ts", "n_fixes", "x", "y"])

    schema = "object_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, n_fixes bigint, x double, y double"
    return kept.groupBy("object_id", "stretch").applyInPandas(search, schema)
