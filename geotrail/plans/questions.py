"""The trajectory and POI analyses, as DataFrame-in, DataFrame-out functions.

Each default computes what its question asks. The ``*_literal`` functions
keep the legacy definitions that older reports were produced with, quirks
included (a (year, US week, weekday) day key, minutes instead of months, a
doubly-counted quadrant, a ranking whose visitors were dropped), so those
reports can be reproduced.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions import calendar as cal
from geotrail.functions.geometry import distance, grid_cell, in_box, in_circle, is_finite, usable
from geotrail.operators.joins import dense_locations, distance_join, weighted_density
from geotrail.operators.quantiles import group_quantiles
from geotrail.operators.trips import contained_trips, endpoint_rows, trip_endpoints
from geotrail.plans import constants as K


def _timed(fixes: DataFrame) -> DataFrame:
    """Fixes with a time and finite coordinates."""
    return fixes.where(F.col("ts").isNotNull() & usable(["x", "y"]))


def with_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` is a global aggregate, so it has exactly one row; it is
    broadcast and the join adds no shuffle.
    """
    return df.crossJoin(F.broadcast(one_row))


# -- POI search ---------------------------------------------------------------


def poi_search(pois: DataFrame, low=K.STUDY_LOW, high=K.STUDY_HIGH, word: str = "restaurant") -> DataFrame:
    """POIs in the box whose description contains ``word`` (case-sensitive).

    Rows are returned unchanged and as often as they occur.
    """
    return pois.where(in_box(["x", "y"], low, high) & F.col("description").contains(word))


def poi_search_normalized(pois: DataFrame, low=K.STUDY_LOW, high=K.STUDY_HIGH, word: str = "restaurant") -> DataFrame:
    """Like ``poi_search`` but ignoring case and character width.

    Descriptions are compared after Unicode NFKC normalisation and full case
    folding (a vectorised pandas UDF, applied only to rows already inside the
    box). One row per POI id.
    """
    from geotrail.functions.unicode import nfkc_casefold

    inside = pois.where(in_box(["x", "y"], low, high) & F.col("description").isNotNull())
    folded_word = word.casefold()
    return inside.where(nfkc_casefold(F.col("description")).contains(folded_word)).dropDuplicates(["poi_id"])


# -- Presence in the square ------------------------------------------------------


def _in_square(center, radius) -> Column:
    return in_circle(["x", "y"], center, radius)


def hourly_presence(fixes: DataFrame, center=K.SQUARE_CENTER, radius=K.SQUARE_RADIUS) -> DataFrame:
    """Distinct (object, calendar day, hour) seen in the square on weekdays."""
    seen = _timed(fixes).where(cal.is_weekday("ts") & _in_square(center, radius))
    return seen.select("object_id", F.to_date("ts").alias("day"), cal.hour("ts").alias("hour")).distinct()


def hourly_presence_literal(fixes: DataFrame, center=K.SQUARE_CENTER, radius=K.SQUARE_RADIUS) -> DataFrame:
    """Distinct (object, year, US week, weekday, hour) in the square."""
    seen = _timed(fixes).where((cal.day_of_week("ts") <= 5) & _in_square(center, radius))
    return seen.select(
        "object_id",
        cal.year("ts").alias("year"),
        cal.us_week("ts").alias("week"),
        cal.day_of_week("ts").alias("dow"),
        cal.hour("ts").alias("hour"),
    ).distinct()


def days_tracked(fixes: DataFrame) -> DataFrame:
    """Weekdays (calendar dates) with any fix anywhere."""
    day = F.when(cal.is_weekday("ts"), F.to_date("ts"))
    return fixes.agg(F.count_distinct(day).alias("days"))


def _literal_day() -> Column:
    return F.when(
        F.col("ts").isNotNull() & (cal.day_of_week("ts") <= 5),
        F.struct(cal.year("ts"), cal.us_week("ts"), cal.day_of_week("ts")),
    )


def days_tracked_literal(fixes: DataFrame) -> DataFrame:
    """Distinct (year, US week, weekday) keys, which can merge two dates."""
    return fixes.agg(F.count_distinct(_literal_day()).alias("days"))


def _occupancy(object_hours: Column, days: Column, fixes: DataFrame) -> DataFrame:
    agg = fixes.agg(object_hours.alias("object_hours"), days.alias("days"))
    per_hour = F.when(F.col("days") > 0, F.col("object_hours") / (F.lit(24.0) * F.col("days")))
    return agg.select(
        F.col("object_hours").cast("long").alias("object_hours"),
        F.col("days").cast("long").alias("days"),
        per_hour.cast("double").alias("per_hour"),
    )


def _presence_cond(center, radius) -> Column:
    return (
        F.col("ts").isNotNull() & usable(["x", "y"]) & cal.is_weekday("ts") & _in_square(center, radius)
    )


def average_occupancy(fixes: DataFrame, center=K.SQUARE_CENTER, radius=K.SQUARE_RADIUS) -> DataFrame:
    """Mean people in the square per hour over tracked weekdays.

    One pass: distinct (object, date, hour) present in the square, and
    distinct weekday dates anywhere.
    """
    present = F.when(_presence_cond(center, radius), F.struct("object_id", F.to_date("ts"), cal.hour("ts")))
    day = F.when(cal.is_weekday("ts"), F.to_date("ts"))
    return _occupancy(F.count_distinct(present), F.count_distinct(day), fixes)


def average_occupancy_literal(fixes: DataFrame, center=K.SQUARE_CENTER, radius=K.SQUARE_RADIUS) -> DataFrame:
    """The occupancy figure with the (year, US week, weekday) day key."""
    cond = (
        F.col("ts").isNotNull() & usable(["x", "y"]) & (cal.day_of_week("ts") <= 5) & _in_square(center, radius)
    )
    present = F.when(
        cond, F.struct("object_id", cal.year("ts"), cal.us_week("ts"), cal.day_of_week("ts"), cal.hour("ts"))
    )
    return _occupancy(F.count_distinct(present), F.count_distinct(_literal_day()), fixes)


def approx_occupancy(
    fixes: DataFrame, center=K.SQUARE_CENTER, radius=K.SQUARE_RADIUS, lg_config_k: int = 16
) -> DataFrame:
    """``average_occupancy`` from mergeable HLL sketches instead of exact sets.

    With ``lg_config_k = 16`` the relative standard error is about 0.4%;
    small sets are kept as exact lists inside the sketch.
    """
    present = F.when(
        _presence_cond(center, radius),
        F.concat_ws("|", F.col("object_id").cast("string"), F.to_date("ts").cast("string"), cal.hour("ts").cast("string")),
    )
    day = F.when(cal.is_weekday("ts"), F.to_date("ts").cast("string"))
    return _occupancy(
        F.hll_sketch_estimate(F.hll_sketch_agg(present, lg_config_k)),
        F.hll_sketch_estimate(F.hll_sketch_agg(day, lg_config_k)),
        fixes,
    )


def square_hour_profile(fixes: DataFrame, center=K.SQUARE_CENTER, radius=K.SQUARE_RADIUS) -> DataFrame:
    """Mean people in the square for each hour of the day on weekdays.

    Exactly 24 rows; an hour without presence has ``object_days = 0``.
    """
    present = (
        fixes.where(_presence_cond(center, radius))
        .select(cal.hour("ts").alias("hour"), "object_id", F.to_date("ts").alias("d"))
        .distinct()
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("object_days"))
    )
    spark = fixes.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    days = days_tracked(fixes)
    profile = hours.join(present, "hour", "left").select("hour", F.coalesce("object_days", F.lit(0)).cast("long").alias("object_days"))
    with_days = with_single_row(profile, days)
    return with_days.select(
        "hour",
        "object_days",
        F.when(F.col("days") > 0, F.col("object_days") / F.col("days")).cast("double").alias("per_day"),
    )


# -- Trips and quadrants -------------------------------------------------------------


def trip_endpoints_literal(fixes: DataFrame, low=K.STUDY_LOW, high=K.STUDY_HIGH) -> DataFrame:
    """Every fix at its trip's earliest or latest time, inside the box."""
    return endpoint_rows(fixes).where(in_box(["x", "y"], low, high))


def _quadrant(xc: str, yc: str, split=K.QUADRANT_SPLIT) -> Column:
    right = F.col(xc) >= F.lit(split[0])
    upper = F.col(yc) >= F.lit(split[1])
    return F.concat(F.when(upper, "upper_").otherwise("lower_"), F.when(right, "right").otherwise("left"))


def _flows(fixes: DataFrame, low, high, split) -> DataFrame:
    trips = contained_trips(trip_endpoints(fixes), low, high)
    return trips.select(
        _quadrant("start_x", "start_y", split).alias("start_quadrant"),
        _quadrant("end_x", "end_y", split).alias("end_quadrant"),
    )


def quadrant_flow(fixes: DataFrame, low=K.STUDY_LOW, high=K.STUDY_HIGH, split=K.QUADRANT_SPLIT) -> DataFrame:
    """Contained trips ending in their starting quadrant, and the others.

    Quadrants are disjoint: a point on a midline belongs to the right or
    upper side.
    """
    same = F.col("start_quadrant") == F.col("end_quadrant")
    agg = _flows(fixes, low, high, split).agg(F.count(F.lit(1)).alias("total"), F.count_if(same).alias("same"))
    return agg.select(
        F.col("total").cast("long"), F.col("same").cast("long"), (F.col("total") - F.col("same")).cast("long").alias("different")
    )


QUADRANTS = ("lower_left", "lower_right", "upper_left", "upper_right")


def quadrant_od_matrix(fixes: DataFrame, low=K.STUDY_LOW, high=K.STUDY_HIGH, split=K.QUADRANT_SPLIT) -> DataFrame:
    """Trip counts between the four quadrants: always 16 rows."""
    counts = _flows(fixes, low, high, split).groupBy("start_quadrant", "end_quadrant").agg(
        F.count(F.lit(1)).alias("trips")
    )
    spark = fixes.sparkSession
    grid = spark.createDataFrame(
        [(a, b) for a in QUADRANTS for b in QUADRANTS], "start_quadrant string, end_quadrant string"
    )
    return grid.join(counts, ["start_quadrant", "end_quadrant"], "left").select(
        "start_quadrant", "end_quadrant", F.coalesce("trips", F.lit(0)).cast("long").alias("trips")
    )


def quadrant_flow_literal(fixes: DataFrame, low=K.STUDY_LOW, high=K.STUDY_HIGH, split=K.QUADRANT_SPLIT) -> DataFrame:
    """The legacy quadrant arithmetic.

    Endpoint rows inside the box are counted per trip; a trip "starts and
    ends" in a box when exactly two of its endpoint rows lie in it. The
    upper-left box is counted twice and the lower-right never, giving
    ``same = 2T - S`` and ``different = S - T`` with
    ``S = 2*UL + UR + LL``; both can be off, and ``different`` negative.
    """
    sx, sy = split
    (x0, y0), (x1, y1) = low, high
    ul = in_box(["x", "y"], (x0, sy), (sx, y1))
    ur = in_box(["x", "y"], (sx, sy), (x1, y1))
    ll = in_box(["x", "y"], (x0, y0), (sx, sy))
    per_trip = trip_endpoints_literal(fixes, low, high).groupBy("trajectory_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ul).alias("ul"),
        F.count_if(ur).alias("ur"),
        F.count_if(ll).alias("ll"),
    )
    agg = per_trip.agg(*[F.count_if(F.col(c) == 2).alias(c) for c in ("n", "ul", "ur", "ll")])
    s = F.lit(2) * F.col("ul") + F.col("ur") + F.col("ll")
    return agg.select(
        F.col("n").cast("long").alias("total"),
        (F.lit(2) * F.col("n") - s).cast("long").alias("same"),
        (s - F.col("n")).cast("long").alias("different"),
    )


# -- Hotspots ----------------------------------------------------------------------


def _top_locations(density: DataFrame, k: int) -> DataFrame:
    order = [F.col("n_fixes").desc(), F.col("x").asc(), F.col("y").asc()]
    top = density.orderBy(*order).limit(k)
    # The window sees at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "x", "y", "n_fixes")


def hotspots(
    fixes: DataFrame,
    radius: float = K.VISIT_RADIUS,
    months: tuple[int, int] = (2, 6),
    k: int = K.HOTSPOT_COUNT,
    literal_minutes: bool = False,
) -> DataFrame:
    """The ``k`` locations with the most fixes within ``radius``.

    Fixes are those with a time whose month lies in ``months`` (inclusive);
    ``literal_minutes`` filters on the minute of the hour instead, as the
    legacy query did. Counts include a location's own rows and repeats;
    ties go to the least x, then y.
    """
    field = cal.minute("ts") if literal_minutes else cal.month("ts")
    s = _timed(fixes).where(field.between(*months)).select("x", "y")
    density = weighted_density(s, radius, weight_col="n_fixes", densest=k)
    return _top_locations(density, k)


def approx_hotspots(
    fixes: DataFrame,
    radius: float = K.VISIT_RADIUS,
    months: tuple[int, int] = (2, 6),
    k: int = K.HOTSPOT_COUNT,
    split: int = 64,
    error: float = 0.025,
) -> DataFrame:
    """Estimated top ``k`` of :func:`hotspots`, from the fixes per small grid cell.

    Cells have a ``split``-th of the radius. Those wholly within the radius of
    a location bound its count from below, and all that the circle touches
    bound it from above; the estimate is the middle. Where the bounds lie so
    far apart that it could be wrong by more than ``error``, fixes are counted.
    Each location returned then has at least ``1 - 2 * error`` of the true
    ``k``-th largest count.
    """
    s = _timed(fixes).where(cal.month("ts").between(*months)).select("x", "y")
    places = s.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"))
    likely = dense_locations(places, radius, k, weight_col="w").select("x", "y")
    size = radius / split
    middle = [((F.floor(F.col(c) / size) + 0.5) * size).alias(f"cell_{c}") for c in ("x", "y")]
    cells = places.groupBy(*middle).agg(F.sum("w").alias("w"))
    # No point of a cell is farther from its middle than this.
    slack = size * 0.7072
    near = distance_join(likely, cells, radius + slack, right_cols=["cell_x", "cell_y"])
    bounds = near.groupBy("x", "y").agg(
        F.sum("w").alias("most"), F.sum(F.when(F.col("distance") <= radius - slack, F.col("w")).otherwise(0)).alias("least")
    )
    close = F.col("most") - F.col("least") <= 2 * error * F.col("least")
    estimated = bounds.where(close).select("x", "y", F.floor((F.col("most") + F.col("least")) / 2).alias("n_fixes"))
    other = places.select(F.col("x").alias("cell_x"), F.col("y").alias("cell_y"), "w")
    counted = distance_join(bounds.where(~close).select("x", "y"), other, radius, right_cols=["cell_x", "cell_y"])
    return _top_locations(estimated.unionByName(counted.groupBy("x", "y").agg(F.sum("w").alias("n_fixes"))), k)


def hotspot_radius_sweep(
    fixes: DataFrame,
    radii: Sequence[float] = (50.0, 100.0, 200.0, 500.0),
    months: tuple[int, int] = (2, 6),
    k: int = K.HOTSPOT_COUNT,
) -> DataFrame:
    """Hotspot top lists for several radii, as one plan.

    Every radius shares the same weighted-location aggregate, so Spark
    reuses its shuffle across the branches.
    """
    parts = [hotspots(fixes, r, months, k).select(F.lit(float(r)).alias("radius"), "*") for r in radii]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def location_density(fixes: DataFrame, radius: float = K.VISIT_RADIUS) -> DataFrame:
    """Fixes within ``radius`` of every distinct usable location."""
    return weighted_density(fixes.select("x", "y"), radius, weight_col="n_fixes")


# -- POI popularity ------------------------------------------------------------------


def usable_pois(pois: DataFrame) -> DataFrame:
    """One row per POI id with finite coordinates."""
    return pois.dropDuplicates(["poi_id"]).where(usable(["x", "y"])).select("poi_id", "x", "y")


def visits(
    pois: DataFrame,
    fixes: DataFrame,
    radius: float,
    weekdays_only: bool = False,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """(poi_id, object_id, year, month) for every POI-fix pair within
    ``radius``; repeated fix rows give repeated visits."""
    f = _timed(fixes)
    if weekdays_only:
        f = f.where(cal.is_weekday("ts"))
    if years is not None:
        f = f.where(cal.year("ts").isin(list(years)))
    f = f.select("object_id", "x", "y", cal.year("ts").alias("year"), cal.month("ts").alias("month"))
    p = usable_pois(pois).select("poi_id", F.col("x").alias("poi_x"), F.col("y").alias("poi_y"))
    pairs = distance_join(p, f, radius, ["poi_x", "poi_y"], ["x", "y"], replicate="left")
    return pairs.select("poi_id", "object_id", "year", "month")


def _rank_per_month(scores: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy("year", "month").orderBy(*order)
    ranked = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("rank").cast("int"),
        F.col("poi_id").cast("long"),
        F.col("score").cast("long"),
    )


def popular_pois(
    pois: DataFrame, fixes: DataFrame, radius: float = K.VISIT_RADIUS, years=K.YEARS, k: int = K.POIS_PER_MONTH
) -> DataFrame:
    """Per (year, month), the ``k`` POIs with the most distinct weekday
    visitors; ties to the lower POI id. ``row_number() <= k`` runs as a
    partial top-k before the shuffle."""
    v = visits(pois, fixes, radius, weekdays_only=True, years=years)
    scores = v.groupBy("poi_id", "year", "month").agg(F.count_distinct("object_id").alias("score"))
    return _rank_per_month(scores, k, [F.col("score").desc(), F.col("poi_id").asc()])


def popular_pois_literal(
    pois: DataFrame, fixes: DataFrame, radius: float = K.VISIT_RADIUS, years=K.YEARS, k: int = K.POIS_PER_MONTH
) -> DataFrame:
    """The legacy ranking: visitors dropped before counting, so every
    visited POI scores 1 and the lowest ids come first."""
    v = visits(pois, fixes, radius, weekdays_only=True, years=years)
    scores = v.select("poi_id", "year", "month").distinct().withColumn("score", F.lit(1).cast("long"))
    return _rank_per_month(scores, k, [F.col("poi_id").asc()])


def approx_popular_pois(
    pois: DataFrame,
    fixes: DataFrame,
    radius: float = K.VISIT_RADIUS,
    years=K.YEARS,
    k: int = K.POIS_PER_MONTH,
    lg_config_k: int = 14,
) -> DataFrame:
    """``popular_pois`` scored with HLL sketches (about 0.8% error)."""
    # Repeats change no sketch, but sketches are fed in sorted order, which costs far more than finding repeats.
    v = visits(pois, fixes, radius, weekdays_only=True, years=years).distinct()
    scores = v.groupBy("poi_id", "year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("object_id"), lg_config_k)).alias("score")
    )
    return _rank_per_month(scores, k, [F.col("score").desc(), F.col("poi_id").asc()])


def poi_monthly_visitors(pois: DataFrame, fixes: DataFrame, radius: float = K.VISIT_RADIUS) -> DataFrame:
    """Distinct visitors and visits per (POI, year, month), any day."""
    v = visits(pois, fixes, radius)
    return v.groupBy("poi_id", "year", "month").agg(
        F.count_distinct("object_id").alias("visitors"), F.count(F.lit(1)).alias("visits")
    ).select(
        F.col("poi_id").cast("long"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("visitors").cast("long"),
        F.col("visits").cast("long"),
    )


def poi_catchment(pois: DataFrame, fixes: DataFrame, radius: float = K.VISIT_RADIUS) -> DataFrame:
    """How far from a POI the trips of its visitors start, per month.

    A trip counts once per POI and month, with the distance to its first fix.
    """
    starts = trip_endpoints(fixes).select("trajectory_id", "start_x", "start_y")
    f = _timed(fixes).select("trajectory_id", "x", "y", cal.year("ts").alias("year"), cal.month("ts").alias("month")).distinct()
    p = usable_pois(pois).select("poi_id", F.col("x").alias("poi_x"), F.col("y").alias("poi_y"))
    near = distance_join(p, f, radius, ["poi_x", "poi_y"], ["x", "y"])
    each = near.select("poi_id", "poi_x", "poi_y", "year", "month", "trajectory_id").distinct().join(starts, "trajectory_id")
    each = each.withColumn("far", distance(["poi_x", "poi_y"], ["start_x", "start_y"]))
    shares = {"median_distance": (1, 2), "p90_distance": (9, 10)}
    found = group_quantiles(each, ["poi_id", "year", "month"], "far", shares, width=radius)
    return found.select("poi_id", "year", "month", F.col("n").alias("trips"), *shares)


def amenity_hours(pois: DataFrame, fixes: DataFrame, radius: float = K.VISIT_RADIUS) -> DataFrame:
    """People at each kind of place by hour of day.

    A POI's kind is the first ``amenity`` or ``shop`` tag in its description.
    ``presences`` counts each object once per date and hour of day.
    """
    tag = r"(?is)^ *(?:amenity|shop) *= *([^ ].*?) *$"
    kinds = F.filter(F.transform(F.split("description", ";"), lambda t: F.regexp_extract(t, tag, 1)), lambda k: k != "")
    p = pois.where(usable(["x", "y"])).select(F.lower(F.get(kinds, F.lit(0))).alias("kind"), F.col("x").alias("poi_x"), F.col("y").alias("poi_y"))
    p = p.where("kind is not null").distinct()
    f = _timed(fixes).select("object_id", "x", "y", F.to_date("ts").alias("day"), cal.hour("ts").alias("hour")).distinct()
    seen = distance_join(p, f, radius, ["poi_x", "poi_y"], ["x", "y"]).select("kind", "hour", "object_id", "day").distinct()
    each = seen.groupBy("kind", "hour", "object_id").agg(F.count(F.lit(1)).alias("days"))
    return each.groupBy("kind", "hour").agg(F.sum("days").alias("presences"), F.count(F.lit(1)).alias("objects"))


def poi_visitors_approx(
    pois: DataFrame, fixes: DataFrame, radius: float = K.VISIT_RADIUS, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct visitors per (POI, year, month) from HLL sketches.

    The set of groups is exact; only the distinct count is estimated. Repeated
    visits change no sketch and are left out before rows are sorted for them.
    """
    v = visits(pois, fixes, radius).distinct()
    return v.groupBy("poi_id", "year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("object_id"), lg_config_k)).alias("approx_visitors")
    ).select(
        F.col("poi_id").cast("long"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("approx_visitors").cast("long"),
    )


def likely_recurrent(pois: DataFrame, fixes: DataFrame, radius: float, k: int) -> DataFrame:
    """The POIs that can have one of the ``k`` first ranks of :func:`poi_recurrence`.

    ``pois`` has ``poi_id, poi_x, poi_y`` and ``fixes`` has ``x, y, year, month``.
    Only the years and months seen in each grid cell are compared. A cell has
    a diagonal shorter than the radius, so a POI surely has the visits of its own
    cell. It can have no others than those of the 5x5 cells around it. POIs that
    even so come after the ``k``-th sure rank are left out.
    """
    size = radius / 1.5
    cell = lambda x, y: [grid_cell(x, size).alias("cx"), grid_cell(y, size).alias("cy")]
    seen = fixes.select(*cell("x", "y"), "year", "month").distinct()
    years = F.count(F.lit(1)).alias("n_years")
    placed = pois.select("poi_id", *cell("poi_x", "poi_y"))
    order = [F.col("n_years").desc(), F.col("poi_id").asc(), F.col("month").asc()]
    sure = seen.groupBy("cx", "cy", "month").agg(years).join(placed, ["cx", "cy"]).select("n_years", "poi_id", "month")
    last = sure.orderBy(*order).limit(k).collect()
    if len(last) < k:
        return pois
    n, poi_id, _ = last[-1]
    side = F.explode(F.sequence(F.lit(-2), F.lit(2)))
    around = seen.select("*", side.alias("dx")).select("*", side.alias("dy"))
    around = around.select((F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"), "year", "month").distinct()
    most = around.groupBy("cx", "cy", "month").agg(years).groupBy("cx", "cy").agg(F.max("n_years").alias("n_years"))
    first = (F.col("n_years") > n) | ((F.col("n_years") == n) & (F.col("poi_id") <= poi_id))
    return pois.join(placed.join(most, ["cx", "cy"]).where(first).select("poi_id"), "poi_id", "left_semi")


def poi_recurrence_radius_sweep(
    pois: DataFrame,
    fixes: DataFrame,
    radii: Sequence[float] = (50.0, 100.0, 200.0, 500.0),
    years=K.YEARS,
    k: int = 20,
) -> DataFrame:
    """(POI, month) pairs ranked per radius by how many years had a weekday visit.

    For each radius, the visits per grid cell first leave the POIs that can
    have a rank, and only those are joined with the fixes. Runs Spark jobs when called.
    """
    f = _timed(fixes).where(cal.is_weekday("ts") & cal.year("ts").isin(list(years)))
    f = f.select("x", "y", cal.year("ts").alias("year"), cal.month("ts").alias("month"))
    p = usable_pois(pois).select("poi_id", F.col("x").alias("poi_x"), F.col("y").alias("poi_y"))
    order = [F.col("n_years").desc(), F.col("poi_id").asc(), F.col("month").asc()]
    parts = []
    for r in radii:
        likely = likely_recurrent(p, f, float(r), k) if r > 0 else p
        near = distance_join(likely, f, r, ["poi_x", "poi_y"], ["x", "y"], replicate="left")
        per = near.select("poi_id", "month", "year").distinct().groupBy("poi_id", "month").agg(F.count(F.lit(1)).alias("n_years"))
        parts.append(per.orderBy(*order).limit(k).select(F.lit(float(r)).alias("radius"), "*"))
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(Window.partitionBy("radius").orderBy(*order)))
    return ranked.select(
        "radius",
        F.col("rank").cast("int"),
        F.col("poi_id").cast("long"),
        F.col("month").cast("int"),
        F.col("n_years").cast("long"),
    )


def poi_recurrence(
    pois: DataFrame, fixes: DataFrame, radius: float = K.RECURRENCE_RADIUS, years=K.YEARS, k: int = 20
) -> DataFrame:
    """(POI, month) pairs ranked by how many years had a weekday visit."""
    return poi_recurrence_radius_sweep(pois, fixes, [radius], years, k).drop("radius")


def poi_dwell_time(pois: DataFrame, fixes: DataFrame, radius: float = K.VISIT_RADIUS) -> DataFrame:
    """One row per visit of a trip to a POI, with its duration.

    The distinct times of a trip are numbered, and a visit is an unbroken run
    of numbers at which the trip has a fix within ``radius`` of the POI.
    """
    trip = ["object_id", "trajectory_id"]
    w = Window.partitionBy(*trip).orderBy("ts")
    f = _timed(fixes).select(*trip, "ts", "x", "y").distinct().withColumn("i", F.dense_rank().over(w))
    p = usable_pois(pois).select("poi_id", F.col("x").alias("poi_x"), F.col("y").alias("poi_y"))
    at = distance_join(p, f, radius, ["poi_x", "poi_y"], ["x", "y"], replicate="left").select("poi_id", *trip, "ts", "i").distinct()
    run = F.col("i") - F.row_number().over(Window.partitionBy("poi_id", *trip).orderBy("i"))
    visits = at.withColumn("run", run).groupBy("poi_id", *trip, "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_times")
    )
    dwell = F.round(cal.seconds("end_ts") - cal.seconds("start_ts"), 6)
    return visits.select("poi_id", *trip, "start_ts", "end_ts", dwell.alias("dwell_s"), "n_times")


# -- Fix table hygiene -----------------------------------------------------------------


def fix_quality_report(fixes: DataFrame, low=K.STUDY_LOW, high=K.STUDY_HIGH, early: str = "2007-01-01") -> DataFrame:
    """Counts of each defect kind in one pass (plus one distinct count)."""
    x, y = F.col("x"), F.col("y")
    finite = is_finite(x) & is_finite(y)
    inside = in_box(["x", "y"], low, high)
    five = F.struct("trajectory_id", "object_id", "x", "y", "ts")
    counts = fixes.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(x.isNull() | y.isNull()).alias("null_position"),
        F.count_if((x.isNotNull() & ~is_finite(x)) | (y.isNotNull() & ~is_finite(y))).alias("non_finite"),
        F.count_if((x == 0) & (y == 0)).alias("at_origin"),
        F.count_if(finite & ~inside).alias("outside_box"),
        F.count_if(F.col("ts").isNull()).alias("null_time"),
        F.count_if(F.col("ts") < F.lit(early).cast("timestamp_ntz")).alias("early_time"),
    )
    distinct_rows = fixes.select(five.alias("r")).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    both = with_single_row(counts, distinct_rows)
    return both.select(
        *[F.col(c).cast("long") for c in ["total_rows", "null_position", "non_finite", "at_origin", "outside_box", "null_time", "early_time"]],
        (F.col("total_rows") - F.col("n_distinct")).cast("long").alias("extra_copies"),
    )
