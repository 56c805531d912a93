"""Table access and declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrail.sources.fix_lines import ingest_fix_lines, quarantine_fix_lines

FIX_SCHEMA = T.StructType(
    [
        T.StructField("trajectory_id", T.LongType()),
        T.StructField("object_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

POI_SCHEMA = T.StructType(
    [
        T.StructField("poi_id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {"fixes": FIX_SCHEMA, "pois": POI_SCHEMA, "fix_files": LINE_SCHEMA, "mbr_lines": LINE_SCHEMA, "dump_lines": LINE_SCHEMA}

FIX_COLUMNS = [f.name for f in FIX_SCHEMA.fields]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; tables with a declared schema are read with it."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_trajectories_csv(spark: SparkSession, path: str, rejected: str | None = None) -> DataFrame:
    """Fixes from headerless CSV files: trajectory id, object id, x, y, time.

    Lines end at a line feed, and each must hold five valid fields. Others are
    left out, and written unchanged to text files below ``rejected`` if given.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
    if rejected is not None:
        quarantine_fix_lines(lines).select("line").write.option("lineSep", "\n").text(rejected)
    return ingest_fix_lines(lines).select(*FIX_COLUMNS)


# Quotes are doubled inside quoted text, and an unquoted empty field is null.
POI_CSV = {"header": "false", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_pois_csv(pois: DataFrame, path: str) -> None:
    """Write POIs as headerless CSV that :func:`read_pois_csv` reads back unchanged."""
    pois.select(*POI_SCHEMA.names).write.options(**POI_CSV).csv(path)


def read_pois_csv(spark: SparkSession, path: str) -> DataFrame:
    """POIs from headerless CSV files: id, description, x, y.

    Descriptions may span lines and have any length.
    """
    # What stands for null while reading must not be an empty text; this code point is in no text.
    return spark.read.schema(POI_SCHEMA).options(**POI_CSV, multiLine="true", maxCharsPerColumn="-1", nullValue="\uffff").csv(path)
