"""Connected components of any edge table, by alternating large-star and small-star rounds.

Every node is linked to the smallest node it can see; one round moves the links of larger
neighbours there, the next those of smaller ones. The rounds grow with the logarithm of a
component's width, not with the width itself, so a long chain settles quickly. The rounds run until the
edge table stops changing; there is no round limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import run_folder, stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (``a > b`` in every edge)."""
    least = edges.groupBy("a").agg(F.min("b").alias("_m"))
    moved = edges.join(least, "a").where("b <> _m").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    return moved.unionByName(least.select("a", F.col("_m").alias("b"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with an edge.

    ``edges`` holds two columns ``a`` and ``b`` of one orderable type, in any direction; repeated
    edges, self-links and nulls are allowed and change nothing. Nodes without a link to another
    node do not appear: they are their own component.
    """
    folder = run_folder(edges.sparkSession, "components")

    def measured(df: DataFrame, k: int) -> tuple[DataFrame, tuple]:
        table = stage(df, f"{folder}/edges-{k}")
        mark = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return table, tuple(mark)

    start = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    table, mark = measured(start.distinct(), 0)
    k = 0
    while mark[0]:
        k += 1
        table, after = measured(_small_star(_large_star(table)), k)
        if after == mark:
            break
        mark = after
    return table.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        table.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
