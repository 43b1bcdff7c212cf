"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoofscan.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.toDF("a", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``), the component being its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until
    every edge points at the smallest node of its component.  Each step is a grouped
    minimum and a join, so no node's neighbours meet in one task; its result is
    stored, so a lost executor costs one step.  Self-links are ignored.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, before = stored(edges, "component-edges"), None
    while True:
        # Two 64-bit checksums tell whether any edge changed.
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20)")), F.bit_xor(F.xxhash64("b", "a", F.lit(1)))).first()
        if now == before or not now[0]:
            break
        before, state = now, stored(_small_star(_large_star(state)), "component-edges")
    return state.toDF("node", "component").union(state.select("b", "b").distinct())
