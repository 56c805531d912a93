"""Runnable jobs over a folder of Parquet tables.

Every function takes ``(spark, tables)`` where ``tables`` is a folder holding
``fixes.parquet``, ``pois.parquet``, ``fix_files.parquet``,
``mbr_lines.parquet`` and ``dump_lines.parquet``, and returns a DataFrame.
Jobs whose purpose is to persist something (typed fix tables, a tiled
layout, exported text files) write below the session's output root (see
``geotrail.workspace``) and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions import calendar
from geotrail.functions.geometry import in_box, usable
from geotrail.operators import boxes as B
from geotrail.operators import clusters, movement, outlines, privacy, quadtree, routes, search, tiling, trips, zones
from geotrail.operators import joins as J
from geotrail.operators.joins import distance_join, knn_join
from geotrail.operators.sampling import take_exactly
from geotrail.plans import constants as K
from geotrail.plans import questions as Q
from geotrail.sources import fix_lines, text_dumps
from geotrail.sources.export import write_named_text_files
from geotrail.sources.tables import FIX_COLUMNS, read_table
from geotrail.workspace import checkpoint_dir, fresh_path, hadoop_fs, output_path

MERGED_SCHEMA = "trajectory_id bigint, object_id bigint, x double, y double, ts timestamp_ntz, first_file string, n_copies bigint, version int, month string"

FIX_TIE_BREAK = ["trajectory_id", "ts", "x", "y", "object_id"]


def _fixes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fixes")


def _pois(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "pois")


def _slot(spark: SparkSession, job: str, tables: str) -> str:
    """Stable output folder of a job for one input folder."""
    tag = hashlib.sha1(tables.rstrip("/").encode()).hexdigest()[:10]
    return output_path(spark, job, tag)


# -- Search ---------------------------------------------------------------------------


def box_range(spark, tables):
    """Fixes inside the study box, edges included."""
    return search.box_range(_fixes(spark, tables), K.STUDY_LOW, K.STUDY_HIGH)


def circle_range(spark, tables):
    """Fixes within 2000 of the square's centre."""
    return search.circle_range(_fixes(spark, tables), K.SQUARE_CENTER, K.SQUARE_RADIUS)


def knn(spark, tables):
    """The 4 fixes nearest to the square's centre."""
    return search.knn(_fixes(spark, tables), K.SQUARE_CENTER, 4, tie_break=FIX_TIE_BREAK)


def poi_search(spark, tables):
    """Restaurants in the study box (case-sensitive match)."""
    return Q.poi_search(_pois(spark, tables))


def poi_search_normalized(spark, tables):
    """Restaurants in the study box, ignoring case and width."""
    return Q.poi_search_normalized(_pois(spark, tables))


# -- Joins ----------------------------------------------------------------------------


def distance_join_pois_fixes(spark, tables):
    """Every (POI row, fix row) pair within 100."""
    p = _pois(spark, tables).select("poi_id", F.col("x").alias("poi_x"), F.col("y").alias("poi_y"))
    return distance_join(p, _fixes(spark, tables), K.VISIT_RADIUS, ["poi_x", "poi_y"], ["x", "y"], replicate="left")


def distance_self_join(spark, tables):
    """Each distinct fix location against every fix within 100."""
    return J.distance_self_join(_fixes(spark, tables), K.VISIT_RADIUS)


def location_density(spark, tables):
    """Fixes within 100 of every distinct fix location."""
    return Q.location_density(_fixes(spark, tables))


def knn_join_pois_fixes(spark, tables):
    """The 3 nearest fixes of every POI."""
    p = Q.usable_pois(_pois(spark, tables)).select("poi_id", F.col("x").alias("poi_x"), F.col("y").alias("poi_y"))
    res = knn_join(p, _fixes(spark, tables), 3, ["poi_id"], ["poi_x", "poi_y"], ["x", "y"], tie_break=FIX_TIE_BREAK)
    return res.select("poi_id", F.col("rank").cast("int"), *FIX_COLUMNS, "distance")


def _nearest_poi_of_locations(locations: DataFrame, pois: DataFrame) -> DataFrame:
    """Nearest POI (ties to the lowest id) of each distinct (x, y)."""
    p = Q.usable_pois(pois).select("poi_id", F.col("x").alias("poi_x"), F.col("y").alias("poi_y"))
    res = knn_join(locations, p, 1, ["x", "y"], ["x", "y"], ["poi_x", "poi_y"], tie_break=["poi_id"])
    return res.select("x", "y", "poi_id", "distance")


def nearest_poi(spark, tables):
    """Every usable fix row with its nearest POI.

    The search runs once per distinct location and is joined back to the
    rows; AQE splits the partitions of locations repeated by standing
    objects.
    """
    fixes = _fixes(spark, tables).where(usable(["x", "y"]))
    locs = fixes.select("x", "y").distinct()
    near = _nearest_poi_of_locations(locs, _pois(spark, tables))
    return fixes.join(near, ["x", "y"], "inner").select(*FIX_COLUMNS, "poi_id", "distance")


def trip_end_pois(spark, tables):
    """Nearest POI to each trip's first and last fix."""
    checkpoint_dir(spark)
    # The ends are read several times, and are few beside the fixes.
    ends = trips.trip_endpoints(_fixes(spark, tables)).checkpoint()
    locs = (
        ends.select(F.col("start_x").alias("x"), F.col("start_y").alias("y"))
        .unionByName(ends.select(F.col("end_x").alias("x"), F.col("end_y").alias("y")))
        .distinct()
    )
    near = _nearest_poi_of_locations(locs, _pois(spark, tables))
    s = near.select(F.col("x").alias("start_x"), F.col("y").alias("start_y"), F.col("poi_id").alias("start_poi_id"), F.col("distance").alias("start_distance"))
    e = near.select(F.col("x").alias("end_x"), F.col("y").alias("end_y"), F.col("poi_id").alias("end_poi_id"), F.col("distance").alias("end_distance"))
    return (
        ends.join(s, ["start_x", "start_y"], "left")
        .join(e, ["end_x", "end_y"], "left")
        .select("trajectory_id", "start_poi_id", "start_distance", "end_poi_id", "end_distance")
    )


# -- Presence, days, occupancy ---------------------------------------------------------


def hourly_presence(spark, tables):
    return Q.hourly_presence(_fixes(spark, tables))


def hourly_presence_literal(spark, tables):
    return Q.hourly_presence_literal(_fixes(spark, tables))


def days_tracked(spark, tables):
    return Q.days_tracked(_fixes(spark, tables)).select(F.col("days").cast("long"))


def days_tracked_literal(spark, tables):
    return Q.days_tracked_literal(_fixes(spark, tables)).select(F.col("days").cast("long"))


def average_occupancy(spark, tables):
    return Q.average_occupancy(_fixes(spark, tables))


def average_occupancy_literal(spark, tables):
    return Q.average_occupancy_literal(_fixes(spark, tables))


def approx_occupancy(spark, tables):
    return Q.approx_occupancy(_fixes(spark, tables))


def square_hour_profile(spark, tables):
    return Q.square_hour_profile(_fixes(spark, tables))


# -- Trips -------------------------------------------------------------------------------


def trip_endpoints(spark, tables):
    return trips.trip_endpoints(_fixes(spark, tables))


def trip_endpoints_literal(spark, tables):
    return Q.trip_endpoints_literal(_fixes(spark, tables))


def contained_trips(spark, tables):
    return trips.contained_trips(trips.trip_endpoints(_fixes(spark, tables)), K.STUDY_LOW, K.STUDY_HIGH)


def quadrant_flow(spark, tables):
    return Q.quadrant_flow(_fixes(spark, tables))


def quadrant_flow_literal(spark, tables):
    return Q.quadrant_flow_literal(_fixes(spark, tables))


def quadrant_od_matrix(spark, tables):
    return Q.quadrant_od_matrix(_fixes(spark, tables))


def trip_boxes(spark, tables):
    return trips.trip_boxes(_fixes(spark, tables))


def trip_summary(spark, tables):
    return trips.trip_summary(_fixes(spark, tables))


def object_daily_distance(spark, tables):
    """Distance that each object travelled on each calendar day."""
    return movement.daily_distance(_fixes(spark, tables))


def stay_points(spark, tables):
    """Where and when each object stayed for at least five minutes."""
    return movement.stays(_fixes(spark, tables))


def tile_speed_by_hour(spark, tables, longest_s: float = 300.0):
    """Speed in each tile of the study area by hour, over steps of up to ``longest_s``."""
    t = movement.tracks(_fixes(spark, tables)).withColumn("s", calendar.seconds("next_ts") - calendar.seconds("ts"))
    inside = in_box(["x", "y"], K.STUDY_LOW, K.STUDY_HIGH) & in_box(["next_x", "next_y"], K.STUDY_LOW, K.STUDY_HIGH)
    tile = movement.box_tile("x", "y", K.STUDY_LOW, K.STUDY_HIGH)
    steps = t.where(inside & (F.round("s", 6) <= longest_s)).groupBy(tile.alias("tile_id"), calendar.hour("ts").alias("hour"))
    return steps.agg(
        F.count(F.lit(1)).alias("n_steps"), F.try_divide(F.sum("step"), F.round(F.sum("s"), 6)).alias("speed")
    )


def od_flows_by_hour(spark, tables):
    """Trips inside the study area by starting hour, start tile and end tile."""
    inside = trips.contained_trips(trips.trip_endpoints(_fixes(spark, tables)), K.STUDY_LOW, K.STUDY_HIGH)
    tile = lambda end: movement.box_tile(f"{end}_x", f"{end}_y", K.STUDY_LOW, K.STUDY_HIGH).alias(f"{end}_tile")
    return inside.groupBy(calendar.hour("start_ts").alias("hour"), tile("start"), tile("end")).agg(F.count(F.lit(1)).alias("trips"))


def tile_crossings(spark, tables):
    """Passages between tiles of the study area by hour, and the trips that made them."""
    passed = movement.tile_passages(_fixes(spark, tables), K.STUDY_LOW, K.STUDY_HIGH)
    # Trips are counted per trip first, so that no busy border gathers its trips in one task.
    each = passed.groupBy("from_tile", "to_tile", calendar.hour("ts").alias("hour"), "trajectory_id").agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy("from_tile", "to_tile", "hour").agg(F.sum("n").alias("crossings"), F.count(F.lit(1)).alias("trips"))


def simplified_tracks(spark, tables):
    """Fixes that draw every trip to within 10 units."""
    return outlines.simplified_tracks(_fixes(spark, tables))


def activity_areas(spark, tables):
    """The convex polygon in which each object moves inside the study area."""
    return outlines.convex_areas(box_range(spark, tables))


def similar_trips(spark, tables):
    """Pairs of trips with at least 0.3 of their cells in common, inside the study area."""
    return routes.similar_trips(box_range(spark, tables))


def publishable_density(spark, tables):
    """The study area in tiles as fine as possible that each show ten people or more."""
    return privacy.publishable_tiles(_fixes(spark, tables), K.STUDY_LOW, K.STUDY_HIGH)


def clean_fixes(spark, tables):
    """Fixes fit for analysis; they and the removed ones are written, with reasons."""
    out = fresh_path(spark, "clean_fixes")
    rows = movement.without_spikes(_fixes(spark, tables)).withColumn("removed", F.col("reason").isNotNull())
    rows.write.partitionBy("removed").parquet(out)
    return spark.read.parquet(f"{out}").where("not removed").select(*FIX_COLUMNS)


# -- Hotspots -----------------------------------------------------------------------------


def hotspots(spark, tables):
    return Q.hotspots(_fixes(spark, tables))


def hotspot_zones(spark, tables):
    """Busy places of the study area: touching cells with 5 times the mean number of fixes."""
    return zones.busy_zones(box_range(spark, tables), 100.0, 5, "object_id")


def density_clusters(spark, tables):
    """Locations of the study area as core, border or noise of dense clusters."""
    return clusters.density_clusters(box_range(spark, tables))


def hotspots_literal(spark, tables):
    return Q.hotspots(_fixes(spark, tables), months=(2, 6), literal_minutes=True)


def hotspot_radius_sweep(spark, tables):
    return Q.hotspot_radius_sweep(_fixes(spark, tables))


def approx_hotspots(spark, tables):
    """Hotspot top 20 with counts estimated to within 5 %."""
    return Q.approx_hotspots(_fixes(spark, tables))


# -- POI popularity -------------------------------------------------------------------------


def popular_pois(spark, tables):
    return Q.popular_pois(_pois(spark, tables), _fixes(spark, tables))


def popular_pois_literal(spark, tables):
    return Q.popular_pois_literal(_pois(spark, tables), _fixes(spark, tables))


def approx_popular_pois(spark, tables):
    return Q.approx_popular_pois(_pois(spark, tables), _fixes(spark, tables))


def poi_recurrence(spark, tables):
    return Q.poi_recurrence(_pois(spark, tables), _fixes(spark, tables))


def poi_recurrence_radius_sweep(spark, tables):
    return Q.poi_recurrence_radius_sweep(_pois(spark, tables), _fixes(spark, tables))


def poi_dwell_time(spark, tables):
    return Q.poi_dwell_time(_pois(spark, tables), _fixes(spark, tables))


def poi_monthly_visitors(spark, tables):
    return Q.poi_monthly_visitors(_pois(spark, tables), _fixes(spark, tables))


def poi_catchment(spark, tables):
    return Q.poi_catchment(_pois(spark, tables), _fixes(spark, tables))


def amenity_hours(spark, tables):
    return Q.amenity_hours(_pois(spark, tables), _fixes(spark, tables))


def poi_visitors_approx(spark, tables):
    return Q.poi_visitors_approx(_pois(spark, tables), _fixes(spark, tables))


def uncovered_pois(spark, tables):
    """POIs in no trip's bounding box (unusable POIs count as uncovered)."""
    pois = _pois(spark, tables).dropDuplicates(["poi_id"]).select("poi_id", "x", "y")
    boxes = trips.trip_boxes(_fixes(spark, tables))
    return B.points_outside_boxes(pois, boxes)


# -- Fix table hygiene ------------------------------------------------------------------------


def distinct_fixes(spark, tables):
    """Exact repeated fixes removed; the table is written and read back."""
    out = _slot(spark, "distinct_fixes", tables)
    _fixes(spark, tables).distinct().write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fix_quality_report(spark, tables):
    return Q.fix_quality_report(_fixes(spark, tables))


def plot_sample(spark, tables, n: int = 2_400_000):
    """Up to ``n`` fixes inside the study box, as x and y."""
    inside = search.box_range(_fixes(spark, tables), K.STUDY_LOW, K.STUDY_HIGH).select("x", "y")
    return take_exactly(inside, n)


# -- Tiling and layout ---------------------------------------------------------------------------


def spatial_tiles(spark, tables, n: int = K.TILE_COUNT):
    return tiling.spatial_tiles(_fixes(spark, tables), n)


def approx_spatial_tiles(spark, tables, n: int = K.TILE_COUNT):
    tiled = tiling.spatial_tiles(_fixes(spark, tables), n, approximate=True)
    return tiling.tile_boxes(tiled)


def tile_layout_audit(spark, tables, n: int = K.TILE_COUNT):
    """Soundness of the tile layout: overlaps, strays, fullest and emptiest."""
    tiled = tiling.spatial_tiles(_fixes(spark, tables), n)
    return audit_tiles(tiled)


def audit_tiles(tiled: DataFrame) -> DataFrame:
    boxes = tiling.tile_boxes(tiled)
    pairs = B.box_pairs(boxes.withColumn("_all", F.lit(0)), ["_all"], "tile_id").agg(
        F.count(F.lit(1)).alias("overlapping_pairs")
    )
    own = tiled.join(F.broadcast(boxes.select("tile_id", *B.BOX)), "tile_id")
    inside = F.col("x").between(F.col("min_x"), F.col("max_x")) & F.col("y").between(F.col("min_y"), F.col("max_y"))
    strays = own.agg(F.count_if(~inside).alias("uncovered_fixes"))
    sizes = boxes.agg(
        F.count(F.lit(1)).cast("int").alias("n_tiles"),
        F.max("n_fixes").alias("largest"),
        F.min("n_fixes").alias("smallest"),
    )
    out = Q.with_single_row(Q.with_single_row(sizes, pairs), strays)
    return out.select(
        "n_tiles",
        F.col("overlapping_pairs").cast("long"),
        F.col("uncovered_fixes").cast("long"),
        F.col("largest").cast("long"),
        F.col("smallest").cast("long"),
    )


def write_tiled(spark: SparkSession, fixes: DataFrame, out: str, n: int = K.TILE_COUNT) -> DataFrame:
    """Write fixes clustered by tile, plus the tile box table and box text.

    Range partitioning on (tile_id, x, y) spreads a big tile over several
    tasks while keeping each file inside one tile, sorted by position, so
    Parquet row-group statistics prune region reads too.
    """
    tiled = tiling.spatial_tiles(fixes, n)
    parts = max(n, int(spark.conf.get("spark.sql.shuffle.partitions")))
    (
        tiled.repartitionByRange(parts, "tile_id", "x", "y")
        .sortWithinPartitions("tile_id", "x", "y")
        .write.mode("overwrite")
        .partitionBy("tile_id")
        .parquet(out + "/fixes")
    )
    stored = spark.read.parquet(out + "/fixes")
    boxes = tiling.tile_boxes(stored)
    boxes.write.mode("overwrite").parquet(out + "/tile_boxes")
    boxes = spark.read.parquet(out + "/tile_boxes")
    text = F.concat(
        F.lit("mbr("),
        F.concat_ws(",", *[F.col(c).cast("string") for c in B.BOX]),
        F.lit(")"),
    )
    boxes.orderBy("tile_id").select(text.alias("value")).coalesce(1).write.mode("overwrite").text(out + "/mbrs")
    return boxes


def index_fixes(spark, tables, n: int = K.TILE_COUNT):
    """Tile all fixes, store them clustered by tile, report tile boxes."""
    out = _slot(spark, "index_fixes", tables)
    boxes = write_tiled(spark, _fixes(spark, tables), out, n)
    return boxes.select(F.col("tile_id").cast("int"), "n_fixes", *B.BOX)


def read_tiled(spark: SparkSession, layout: str, low, high) -> DataFrame:
    """Box query on a tiled layout, reading only tiles whose bounds meet it.

    The tile table is tiny (one row per tile); the matching ids become a
    partition filter, so other tiles' folders are never listed or read.
    """
    boxes = spark.read.parquet(layout + "/tile_boxes")
    meets = (
        (F.col("min_x") <= F.lit(high[0]))
        & (F.col("max_x") >= F.lit(low[0]))
        & (F.col("min_y") <= F.lit(high[1]))
        & (F.col("max_y") >= F.lit(low[1]))
    )
    ids = [r["tile_id"] for r in boxes.where(meets).select("tile_id").collect()]
    data = spark.read.parquet(layout + "/fixes")
    return search.box_range(data.where(F.col("tile_id").isin(ids)), low, high).select(*FIX_COLUMNS)


def current_layout(spark: SparkSession, tables: str) -> str:
    """Folder of the tiled layout of the fix table as it is now.

    The folder is named after the table's files, their sizes and times of
    change, so a changed table gets a new layout and an old one is never read.
    """
    source = spark.read.parquet(f"{tables.rstrip('/')}/fixes.parquet")
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    version = source.select(file.alias("file")).distinct().agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
    out = f"{_slot(spark, 'tiled_layout', tables)}/{version or 0}"
    fs, Path = hadoop_fs(spark, out)
    # The box list is written last.
    if not fs.exists(Path(out + "/mbrs/_SUCCESS")):
        write_tiled(spark, _fixes(spark, tables), out)
    return out


def tiled_range_scan(spark, tables, low=(-324000.0, 4461000.0), high=(-320000.0, 4466000.0)):
    """Fixes inside a box, read from the tiles of the stored layout that meet it."""
    return read_tiled(spark, current_layout(spark, tables), low, high)


def tiled_circle_scan(spark, tables, center=K.SQUARE_CENTER, radius=K.SQUARE_RADIUS):
    """Fixes within the square's circle, read from the stored layout's tiles."""
    low, high = [c - radius for c in center], [c + radius for c in center]
    return search.circle_range(read_tiled(spark, current_layout(spark, tables), low, high), center, radius)


# -- Raw trajectory lines ---------------------------------------------------------------------------


def _lines(spark, tables, name="fix_files"):
    return read_table(spark, tables, name)


def ingest_fixes(spark, tables):
    """Typed fix table plus quarantine, both replaced on every run."""
    out = _slot(spark, "ingest_fixes", tables)
    classified = fix_lines.classify_fix_lines(_lines(spark, tables)).persist()
    good = classified.where(F.col("reason").isNull()).select("file_name", "line_no", *FIX_COLUMNS)
    bad = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    good.write.mode("overwrite").parquet(out + "/fixes")
    bad.write.mode("overwrite").parquet(out + "/quarantine")
    classified.unpersist()
    return spark.read.parquet(out + "/fixes")


def quarantine_fix_lines(spark, tables):
    return fix_lines.quarantine_fix_lines(_lines(spark, tables))


def read_fixes_capped(spark, tables, n: int = 7_500_000):
    """At most ``n`` valid parsed lines, exact count, no single-task funnel."""
    valid = fix_lines.ingest_fix_lines(_lines(spark, tables)).select(*FIX_COLUMNS)
    return take_exactly(valid, n)


def merge_batch(spark: SparkSession, lines: DataFrame, out: str, batch: int) -> DataFrame:
    """Merge raw lines into the fix table below ``out``; returns the table.

    Files that an earlier batch has merged are passed over, so a rerun
    changes nothing. The table is kept by month, and only months that the
    batch touches are written again, as a new version beside the old one; the
    latest version of a month counts. Rejected lines go to ``out/quarantine``.
    """
    fs, Path = hadoop_fs(spark, out)
    if fs.exists(Path(f"{out}/files")):
        lines = lines.join(spark.read.parquet(f"{out}/files").select("file_name"), "file_name", "left_anti")
    month = F.date_format("ts", "yyyy-MM").alias("month")
    new = fix_lines.merge_fixes(fix_lines.ingest_fix_lines(lines)).withColumn("month", month)
    # What a failed run of this very batch may have left does not count.
    old = merged_fixes(spark, out, before=batch)
    if old is not None:
        touched = new.select("month").distinct()
        new = fix_lines.merge_fixes_tables(old.join(touched, "month", "left_semi"), new).withColumn("month", month)
    fix_lines.quarantine_fix_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch}")
    new.repartition("month").write.mode("overwrite").partitionBy("month").parquet(f"{out}/fixes/version={batch}")
    # A file counts as merged only once its fixes are stored.
    lines.select("file_name").distinct().write.mode("overwrite").parquet(f"{out}/files/batch={batch}")
    return merged_fixes(spark, out)


def merged_fixes(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The latest version of every month of a merged fix table, or the latest before a batch."""
    fs, Path = hadoop_fs(spark, out)
    if not fs.exists(Path(f"{out}/fixes")):
        return None
    stored = spark.read.option("basePath", f"{out}/fixes").schema(MERGED_SCHEMA).parquet(f"{out}/fixes")
    if before is not None:
        stored = stored.where(F.col("version") < before)
    latest = stored.groupBy("month").agg(F.max("version").alias("version"))
    return stored.join(latest, ["month", "version"]).drop("version")


def deliveries(lines: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Raw lines in ``n_batches`` parts of about equally many files, in the order of their names."""
    names = lines.select("file_name").distinct()
    size = -(-names.count() // n_batches)
    done = F.lit(False)
    for batch in range(n_batches):
        last = names.orderBy("file_name").limit(size * (batch + 1)).agg(F.max("file_name")).first()[0]
        upto = F.col("file_name") <= F.lit(last)
        yield lines.where(upto & ~done)
        done = upto


def merge_fix_batches(spark, tables, n_batches: int = 3):
    """Merge the raw files in the order of their names, in ``n_batches`` steps."""
    out = fresh_path(spark, "merge_fix_batches")
    for batch, lines in enumerate(deliveries(_lines(spark, tables), n_batches)):
        merged = merge_batch(spark, lines, out, batch)
    return merged.select(*FIX_COLUMNS, "first_file", "n_copies")


def grow_tile_layout(spark, tables, n_batches: int = 3):
    """Add the raw files to a layout that splits its tiles as they fill; returns the tiles with fixes."""
    out = fresh_path(spark, "grow_tile_layout")
    for lines in deliveries(_lines(spark, tables), n_batches):
        tiles = quadtree.add_batch(fix_lines.ingest_fix_lines(lines), out, K.STUDY_LOW, K.STUDY_HIGH)
    return tiles.where("n_fixes > 0").select("tile", "n_fixes", *quadtree.BOX)


def load_pois(spark, tables):
    """One row per POI id, written and read back."""
    out = _slot(spark, "load_pois", tables)
    _pois(spark, tables).dropDuplicates(["poi_id"]).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# -- Box files and point dumps --------------------------------------------------------------------


def read_point_dump(spark, tables):
    return text_dumps.read_point_dump(_lines(spark, tables, "dump_lines"))


def read_boxes(spark, tables):
    return text_dumps.read_boxes(_lines(spark, tables, "mbr_lines"))


def _boxes_with_id(spark, tables):
    return text_dumps.read_boxes(_lines(spark, tables, "mbr_lines"))


def box_overlaps(spark, tables):
    pairs = B.box_pairs(_boxes_with_id(spark, tables), ["file_name"], "line_no")
    return pairs.select("file_name", "line_no_a", "line_no_b")


def box_overlaps_literal(spark, tables):
    pairs = B.box_pairs(_boxes_with_id(spark, tables), ["file_name"], "line_no", literal_corner_test=True)
    return pairs.select("file_name", "line_no_a", "line_no_b")


def box_vertices(spark, tables):
    return B.box_vertices(_boxes_with_id(spark, tables), ["file_name", "line_no"])


def uncovered_points(spark, tables):
    pts = text_dumps.read_point_dump(_lines(spark, tables, "dump_lines")).withColumn(
        "run", text_dumps.run_of("file_name")
    )
    bx = _boxes_with_id(spark, tables).withColumn("run", text_dumps.run_of("file_name")).drop("file_name")
    return B.points_outside_boxes(pts, bx, ["run"]).select("file_name", "line_no", "x", "y")


def run_point_boxes(spark, tables):
    pts = text_dumps.read_point_dump(_lines(spark, tables, "dump_lines")).withColumn(
        "run", text_dumps.run_of("file_name")
    )
    return B.bounding_boxes(pts, "run").select("run", "n_points", *B.BOX)


def run_audit_summary(spark, tables):
    """Boxes, inverted boxes, overlapping pairs, points and uncovered points
    per indexing run."""
    mbr = _lines(spark, tables, "mbr_lines")
    dumps = _lines(spark, tables, "dump_lines")
    all_boxes = text_dumps.box_lines(mbr).withColumn("run", text_dumps.run_of("file_name"))
    box_counts = all_boxes.groupBy("run").agg(
        F.count_if(~text_dumps.is_inverted()).alias("n_boxes"),
        F.count_if(text_dumps.is_inverted()).alias("n_inverted"),
    )
    valid = all_boxes.where(~text_dumps.is_inverted()).select("run", "file_name", "line_no", *B.BOX)
    overlaps = (
        B.box_pairs(valid, ["file_name"], "line_no")
        .withColumn("run", text_dumps.run_of("file_name"))
        .groupBy("run")
        .agg(F.count(F.lit(1)).alias("overlap_pairs"))
    )
    pts = text_dumps.read_point_dump(dumps).withColumn("run", text_dumps.run_of("file_name"))
    pt_counts = pts.groupBy("run").agg(F.count(F.lit(1)).alias("n_points"))
    uncovered = (
        B.points_outside_boxes(pts, valid.drop("file_name"), ["run"])
        .groupBy("run")
        .agg(F.count(F.lit(1)).alias("uncovered_points"))
    )
    runs = (
        mbr.select(text_dumps.run_of("file_name").alias("run"))
        .unionByName(dumps.select(text_dumps.run_of("file_name").alias("run")))
        .distinct()
    )
    out = runs
    for part in (box_counts, overlaps, pt_counts, uncovered):
        out = out.join(part, "run", "left")
    return out.select(
        "run",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["n_boxes", "n_inverted", "overlap_pairs", "n_points", "uncovered_points"]],
    )


def _export(spark, df: DataFrame, job: str, tables: str, target: DataFrame) -> DataFrame:
    out = fresh_path(spark, job)
    write_named_text_files(spark, target, "_target", "line_no", "text", out)
    return df


def export_ranged_points(spark, tables):
    """Each point dump rewritten as 'x y' lines in ``rpUpdated`` beside it."""
    pts = text_dumps.point_lines(_lines(spark, tables, "dump_lines"))
    rows = pts.select("file_name", "line_no", F.concat_ws(" ", "x_text", "y_text").alias("text"))
    target = rows.withColumn("_target", F.concat(text_dumps.run_of("file_name"), F.lit("/rpUpdated")))
    return _export(spark, rows, "export_ranged_points", tables, target)


def export_boxes_text(spark, tables):
    """Each box file rewritten as 'a b c d' lines in ``mbrsupd`` beside it."""
    bl = text_dumps.box_lines(_lines(spark, tables, "mbr_lines"))
    rows = bl.select("file_name", "line_no", F.array_join("pieces", " ").alias("text"))
    target = rows.withColumn("_target", F.concat(text_dumps.run_of("file_name"), F.lit("/mbrsupd")))
    return _export(spark, rows, "export_boxes_text", tables, target)


# -- All questions in one run ---------------------------------------------------------------------------


def run_all_questions(spark, tables):
    """Load both inputs, build the tiled layout, answer the five questions.

    Each answer is written below the job's folder; the returned table has
    one row per result with its row count.
    """
    out = fresh_path(spark, "run_all_questions")
    fixes, pois = _fixes(spark, tables), _pois(spark, tables)
    write_tiled(spark, fixes, out + "/layout")
    # Presence concerns the square alone, so it needs only the tiles around it.
    low, high = ([c + side * K.SQUARE_RADIUS for c in K.SQUARE_CENTER] for side in (-1, 1))
    square = read_tiled(spark, out + "/layout", low, high)
    results = {
        "poi_search": Q.poi_search(pois),
        "hourly_presence": Q.hourly_presence(square),
        "average_occupancy": Q.average_occupancy(fixes),
        "quadrant_flow": Q.quadrant_flow(fixes),
        "hotspots": Q.hotspots(fixes),
        "popular_pois": Q.popular_pois(pois, fixes),
    }
    summary = []
    for name, df in results.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        summary.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(summary, "result string, n_rows long")
