"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailorbook.sources.publish import stage


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); root is the smallest node that it reaches.

    Every round passes the smallest known root over each link, to the node and to the root it has so
    far, and then follows the roots one step further, so that long chains shorten by half or more. The
    rounds end when no root changes. Each round is written out, so a lost executor costs no more than
    the current round. No node's links need to meet in one task but for partial minima.
    """
    links = stage(links.where("a <> b").select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
        .select("l.*").distinct())
    roots = stage(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    while True:
        of = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
        offers = (
            links.join(of("a"), "a").join(of("b"), "b").where("root_b < root_a")
            .select(F.explode(F.array("a", "root_a")).alias("node"), F.col("root_b").alias("offer"))
            .groupBy("node").agg(F.min("offer").alias("offer")))
        hooked = stage(roots.join(offers, "node", "left")
                       .select("node", F.coalesce("offer", "root").alias("root"),
                               F.col("offer").isNotNull().alias("moved")))
        if hooked.where("moved").isEmpty():
            return roots
        up = hooked.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = stage(hooked.join(up, "root").select("node", F.col("next").alias("root")))
