"""Connected components of a link table, by alternating star contraction.

Each round points the neighbours of a node at the lowest node around it, first
from every node to its larger neighbours, then from every node to its smaller
ones.  A chain of n links folds up in about log(n) rounds.  All rounds are
groupings and joins on the link table, which never leaves the executors.  The
lowest nodes are written down before each join, so that the join can split a
node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detframe.session import checkpoint


def _signature(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def _point_larger_neighbours(stars: DataFrame) -> DataFrame:
    around = stars.union(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = checkpoint(around.groupBy("node").agg(F.min("low").alias("lowest")))
    return (
        around.join(lowest, "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.least("node", "lowest").alias("low"))
        .distinct()
    )


def _point_smaller_neighbours(stars: DataFrame) -> DataFrame:
    lowest = checkpoint(stars.groupBy("node").agg(F.min("low").alias("lowest")))
    moved = (
        stars.join(lowest, "node")
        .where(F.col("low") != F.col("lowest"))
        .select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    )
    return moved.union(lowest.select("node", F.col("lowest").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every linked node; a component is its lowest node.

    Links have no direction.  Links from a node to itself, repeated links and
    links with a null end are ignored.  Nodes that are the lowest of their own
    component are not returned, since nothing points them elsewhere.
    """
    stars = checkpoint(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct()
    )
    before = None
    while (now := _signature(stars)) != before:
        before = now
        stars = checkpoint(_point_smaller_neighbours(_point_larger_neighbours(stars)))
    return stars.select("node", F.col("low").alias("component"))
