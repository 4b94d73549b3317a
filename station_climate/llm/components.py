"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from station_climate.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and order
    don't matter, and a link with a null end counts for nothing.  Returns
    ``node, component`` for every node with a link to another node; no links
    give an empty table.

    Each step hangs every node under its smallest neighbour and then under
    that neighbour's own smallest one, so a path shortens by a constant factor
    per step and even a long chain takes a few.  Only one row per node is
    aggregated, whatever the number of its links, and every step is
    checkpointed to shared storage.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        # Larger neighbours of a node move to the node's smallest neighbour ...
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = (
            both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        # ... then the smaller ones do, together with the node itself.
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(low, "a")
        edges = (
            moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low)
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        state = seen
