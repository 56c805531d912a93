"""Exact row caps without funnelling rows through one partition.

``df.limit(n)`` plans a single-partition exchange once ``n`` is large. Here
the input is checkpointed (so its partitions are fixed), rows are counted per
partition (one small aggregate), and each partition keeps only as many
leading rows as the running total still needs. Which rows survive is open;
the count is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.workspace import checkpoint_dir


def take_exactly(df: DataFrame, n: int) -> DataFrame:
    """``min(n, rows)`` rows of ``df``, chosen by position, spread over tasks."""
    if n < 0:
        raise ValueError("n must be >= 0")
    checkpoint_dir(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    pid = F.spark_partition_id()
    counts = sorted(
        (r["_pid"], r["count"]) for r in fixed.groupBy(pid.alias("_pid")).count().collect()
    )
    # One entry per partition: how many leading rows it keeps.
    keep, remaining = {}, n
    for p, c in counts:
        take = min(c, remaining)
        if take > 0:
            keep[p] = take
        remaining -= take
    if not keep:
        return fixed.limit(0)
    spark = df.sparkSession
    # At most one row per partition, so the broadcast is bounded by the
    # partition count.
    quota = spark.createDataFrame(sorted(keep.items()), "_pid int, _quota long")
    # Within a partition monotonically_increasing_id counts up from pid << 33.
    positioned = fixed.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_pos"),
    )
    return (
        positioned.join(F.broadcast(quota), "_pid")
        .where(F.col("_pos") < F.col("_quota"))
        .select(*df.columns)
    )
