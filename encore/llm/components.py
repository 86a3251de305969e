"""Connected components of a graph that is held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.workspace import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b) but the roots themselves; the root is the smallest node reached.

    Alternating stars: every node first ties its larger neighbours, then its
    smaller ones, to the smallest neighbour it knows, until each component is
    one star. Minima are taken per node before any join, so a node with many
    neighbours costs one row per task. Joins are merges: no side is gathered on
    the driver, however small Spark takes it to be. Each round is written to the
    checkpoint folder, which keeps plans short and survives lost executors.
    """
    checkpoint_root(edges.sparkSession)
    both = [F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")]
    now = edges.where("a <> b").select(*both).distinct().checkpoint()
    before = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = seen
        ways = now.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(now.select(F.col("low").alias("u"), F.col("high").alias("v")))
        least = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = ways.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        floor = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(floor.hint("merge"), "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        now = small.unionByName(floor.select("high", F.col("m").alias("low"))).distinct().checkpoint()
