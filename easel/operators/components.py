"""Connected components of large graphs in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a``, ``b``): ``node, component``.

    In each round every node points to its smallest neighbour, pointers are followed twice, and the
    graph shrinks to the nodes pointed at, so chains get shorter by a factor and stars vanish at
    once. All steps aggregate or join by node; a node with very many neighbours is reduced before
    the shuffle. Self-links make a node appear; edges with a null end are ignored.
    """
    left = edges.select("a", "b").where("a is not null and b is not null")
    labels = None
    while True:
        left = cut_lineage(left.distinct())
        if left.isEmpty():
            break
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = cut_lineage(both.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("to")))
        step = near.select(F.col("a").alias("to"), F.col("to").alias("_next"))
        to = cut_lineage(near.join(step, "to").select("a", F.col("_next").alias("to")))
        if labels is None:
            labels = to.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            moved = to.select(F.col("a").alias("component"), "to")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        other = to.select(F.col("a").alias("b"), F.col("to").alias("_b"))
        left = left.join(to, "a").join(other, "b").select(F.col("to").alias("a"), F.col("_b").alias("b")).where("a <> b")
        labels = cut_lineage(labels)
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    return labels
