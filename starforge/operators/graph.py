"""The street co-occurrence graph: connected components and a damped random-walk centrality.

Nodes are cleaned street names; a clean crash line links every pair of distinct names among
its on, cross and off streets. Edges are aggregated (partial aggregation first) into one row
per unordered pair with its line count as weight, so a very common street does not multiply
rows. Both algorithms iterate joins and aggregations over those edge rows; every few rounds the
current vector is written out to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.analytics import known_name
from starforge.operators.components import component_labels
from starforge.schema import STREET_ROLES
from starforge.session import run_folder, stage

ROLE_ORDER = ["on_street_name", "cross_street_name", "off_street_name"]


def street_nodes(clean: DataFrame) -> DataFrame:
    """Every known street name in any role."""
    return (
        clean.select(F.explode(F.array(*[F.col(c) for c in STREET_ROLES])).alias("street_name"))
        .where(known_name("street_name"))
        .distinct()
    )


def street_edges(clean: DataFrame) -> DataFrame:
    """One row per unordered pair of distinct known names on a line: ``a < b`` and ``weight``."""
    names = F.array_distinct(
        F.filter(F.array(*[F.col(c) for c in ROLE_ORDER]), lambda x: x.isNotNull() & (x != F.lit("UNKNOWN")))
    )
    per_line = clean.select(names.alias("n")).where(F.size("n") >= 2)
    pairs = per_line.select(
        F.explode(
            F.filter(
                F.flatten(F.transform("n", lambda x: F.transform("n", lambda y: F.struct(x.alias("a"), y.alias("b"))))),
                lambda p: p["a"] < p["b"],
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(
        F.count(F.lit(1)).cast("long").alias("weight")
    )


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight")
    )


def connected_components(clean: DataFrame) -> DataFrame:
    """Each street's component (the smallest name in it) and the component size."""
    folder = run_folder(clean.sparkSession, "street-components")
    nodes = stage(street_nodes(clean), f"{folder}/nodes")
    found = component_labels(street_edges(clean).select("a", "b")).withColumnRenamed("node", "street_name")
    labels = nodes.join(found, "street_name", "left").withColumn("component", F.coalesce("component", "street_name"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes, "component").select("street_name", "component", "component_size")


def centrality(
    clean: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    rounds_per_check: int = 10,
) -> DataFrame:
    """Weighted PageRank of every street, iterated until the scores stop changing.

    The walk follows an edge with probability proportional to its weight; from a street with no
    edges it jumps uniformly, as does the teleport. That fixed point equals the normalised
    solution of ``x = damping * P^T x + (1 - damping) / N``, which needs no per-round global sum,
    so each round is one join and one aggregation. Every ``rounds_per_check`` rounds the vector
    is written out and the largest relative change is measured.
    """
    spark = clean.sparkSession
    folder = run_folder(spark, "centrality")
    nodes = stage(street_nodes(clean), f"{folder}/nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("street_name", F.lit(None).cast("double").alias("score"))
    both = _both_directions(street_edges(clean))
    out_weight = both.groupBy("src").agg(F.sum("weight").alias("_w"))
    trans = stage(
        both.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p")),
        f"{folder}/transitions",
    )
    base = (1.0 - damping) / n
    x = stage(nodes.select("street_name", F.lit(1.0 / n).alias("x")), f"{folder}/x-0")
    done = 0
    while True:
        cur = x
        for _ in range(rounds_per_check):
            flow = (
                trans.join(cur.withColumnRenamed("street_name", "src"), "src")
                .groupBy(F.col("dst").alias("street_name"))
                .agg(F.sum(F.col("x") * F.col("p")).alias("_in"))
            )
            cur = nodes.join(flow, "street_name", "left").select(
                "street_name", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x")
            )
        done += rounds_per_check
        nxt = stage(cur, f"{folder}/x-{done}")
        change = (
            nxt.join(x.withColumnRenamed("x", "_prev"), "street_name")
            .agg(F.max(F.abs(F.col("x") - F.col("_prev")) / F.col("x")).alias("d"))
            .first()["d"]
        )
        x = nxt
        if change is None or change < tolerance:
            break
    total = x.agg(F.sum("x").alias("t")).first()["t"]
    return x.select("street_name", (F.col("x") / F.lit(total)).alias("score"))
