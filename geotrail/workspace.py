"""Where jobs keep the tables they write.

Jobs that must persist results (typed fix tables, tiled layouts, stream
checkpoints) write below one shared root:

1. ``geotrail.output.dir`` if the session sets it;
2. otherwise ``<checkpoint dir>/geotrail``, where the checkpoint dir is the
   one the cluster names in ``spark.checkpoint.dir``.

Only a local session without either setting gets a fresh temporary folder,
made once and remembered in the session conf, so test runs need no setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "geotrail.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, setting one only for a
    local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        configured = tempfile.mkdtemp(prefix="geotrail-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        checkpoint_dir(spark)
        configured = spark.conf.get("spark.checkpoint.dir")
    root = configured.rstrip("/") + "/geotrail"
    spark.conf.set(OUTPUT_CONF, root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the output root (for per-run scratch)."""
    return output_path(spark, *parts, uuid.uuid4().hex[:12])


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path class for a path (used for renames)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jvm.org.apache.hadoop.fs.Path
