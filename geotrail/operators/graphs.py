"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.workspace import checkpoint_dir


def components(pairs: DataFrame) -> DataFrame:
    """The smallest value ``root`` that each value ``v`` of ``a, b`` is connected to.

    Values can be of any type with an order, structs too. A value that is the
    smallest of its own component has no row.

    Alternates two steps until nothing changes: every value hands its larger
    neighbours, and then its smaller ones, to the smallest of them. The pairs
    are checkpointed after each round, and never leave the cluster.
    """
    checkpoint_dir(pairs.sparkSession)
    both = pairs.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("root")).filter("v != root")
    state = None
    while True:
        around = both.union(both.select(F.col("root").alias("v"), F.col("v").alias("root")))
        least = around.groupBy("v").agg(F.least("v", F.min("root")).alias("least"))
        large = around.join(least, "v").filter("root > v").select(F.col("root").alias("v"), F.col("least").alias("root")).distinct()
        least = large.groupBy("v").agg(F.min("root").alias("least"))
        small = large.join(least, "v")
        handed = F.array(F.struct("v", F.col("least").alias("root")), F.struct(F.col("root").alias("v"), F.col("least").alias("root")))
        both = small.select(F.explode(handed).alias("e")).select("e.*").filter("v != root").distinct().checkpoint()
        now = both.agg(F.count("*"), F.sum(F.xxhash64("v", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return both
        state = now
