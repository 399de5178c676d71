"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every neighbour above a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    centre = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (
        both.where("dst > src")
        .join(centre, "src")
        .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its neighbours below it to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    centre = down.groupBy("src").agg(F.min("dst").alias("low"))
    moved = down.join(centre, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(centre.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (src long, dst long).

    Returns (node, component) for all nodes but the smallest of each component. Alternates
    two star operations until nothing changes, a number of steps that grows with the
    logarithm of the graph's size; each step is written to the checkpoint folder. No step
    holds a component in one place, and large stars are split as skewed joins.
    """
    current = checkpointed(edges.where("src != dst").select("src", "dst").distinct())
    before = None
    while True:
        current = checkpointed(_small_star(_large_star(current)))
        state = current.agg(
            F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))
        ).first()
        if tuple(state) == before:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before = tuple(state)
