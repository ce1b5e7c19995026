"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrocast.session import ensure_checkpoint_dir


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node ``u`` onto the smallest of them and itself.

    ``larger`` moves the neighbours above ``u``; otherwise ``u`` and its
    neighbours below it move.  ``links`` has every link once, as u > v.
    """
    near = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else links
    least = near.groupBy("u").agg(F.min("v").alias("least"))
    least = least.withColumn("least", F.least("u", "least"))
    joined = near.join(least, "u")
    if larger:
        moved = joined.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            least.select("u", F.col("least").alias("v")))
    return moved.filter("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node's component: ``node`` and ``component``, the smallest node that it reaches.

    ``links`` holds pairs of nodes in its first two columns; links of a node
    to itself and nulls are ignored, and nodes without links are not in the
    result.  The number of rounds grows with the logarithm of the longest
    chain.  Each round is checkpointed, so a lost executor repeats little.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    now = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (a != b).alias("apart"))
    now = now.filter("apart").select("u", "v").distinct().checkpoint()
    state = None
    while True:
        after = _star(_star(now, larger=True), larger=False).checkpoint()
        new = tuple(after.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        now = after
        if new == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = new
