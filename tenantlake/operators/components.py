"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.operators.lineage import cut
from tenantlake.session import shared_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every node that has an edge to another node.

    Returns ``node`` and ``component`` (the least node of its component), for
    all nodes but the least ones themselves. Edges with a null end and loops
    are ignored, repeated edges count once.

    Works by large and small stars: every round hangs a node's neighbours
    under the least of them, first the greater neighbours, then the smaller
    ones. The number of rounds grows with the logarithm of a component's
    size, also for long chains, and there is no limit on them. Only minima
    are gathered per node, so a node with very many neighbours is no problem.
    """
    shared_root(edges.sparkSession)
    current = cut(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("x"), F.col(b).alias("y"))
        .where("x != y").select("u", "v").distinct()
    )
    before = _fingerprint(current)
    while before[0]:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = cut(small.union(least.select("u", F.col("m").alias("v"))).distinct())
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
