"""A Merkle manifest of a document table: one digest for all of it and a proof for each row.

The leaves of a source, in the order of their ids, are hashed in runs of three, the results again,
until one digest is left; the digests of all sources are combined likewise.  A climb covers
several levels at once inside windows of consecutive nodes: on each level a node takes its
siblings from rows a fixed distance before and after it, and the first child's row
hashes the parent.  Each window's top goes into the next climb, so no window grows with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoofscan.llm.tables import stored

RUN = 3
# Levels of one climb; a window holds up to RUN ** LEVELS nodes.
LEVELS = 7


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of the values in order, each as its size in bytes, a colon and its text; null is ``-``."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def folded_root(leaf: str, proof: str) -> Column:
    """The root that follows from a leaf digest and the siblings of its ``proof``."""
    return F.aggregate(proof, F.col(leaf), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: str) -> Column:
    """SHA-256 of all siblings of a proof, from the lowest level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``at``, the place of each row within its ``tree`` (from 0), and ``size``, the rows of that tree.

    Ranges of the sorted rows are numbered apart and start where the ones before them end.
    """
    spread = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange("tree", *order, "tie")
    ranges = stored(spread.withColumn("part", F.spark_partition_id()), "tree-leaves")
    counts = ranges.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("part", "tree").orderBy(*order, "tie"))
    return ranges.withColumn("within", within).join(starts, ["tree", "part"]).withColumn("at", F.col("start") + F.col("within") - 1).drop("part", "tie", "within", "start")


def _climb(nodes: DataFrame) -> DataFrame:
    """Add ``proof`` (the siblings of LEVELS levels), ``block`` and on its first row ``top``, the digest above the block."""
    rows = nodes.withColumn("block", F.floor(F.col("at") / RUN**LEVELS)).withColumn("top", F.col("digest"))
    order = Window.partitionBy("tree", "block").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = [f"step_{level}" for level in range(LEVELS)]
    for level, step in enumerate(steps):
        width = RUN**level
        slot, open_level = F.floor(F.col("at") / width) % RUN, F.col("size") > width
        # Rows between the nodes of this level hold no digest, and neither do the places after the last node.
        before = [F.when(slot >= k, F.lag("top", k * width).over(order)) for k in range(RUN - 1, 0, -1)]
        after = [F.when(slot + k < RUN, F.lead("top", k * width).over(order)) for k in range(1, RUN)]
        siblings = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        rows = rows.withColumn("siblings", F.when(F.col("top").isNotNull() & open_level, siblings))
        parent = F.when(open_level, F.sha2(F.concat("top", "siblings.after"), 256)).otherwise(F.col("top"))
        rows = rows.withColumn(step, F.last("siblings", ignorenulls=True).over(so_far)).withColumn("top", F.when(F.col("at") % (RUN * width) == 0, parent))
    return rows.withColumn("proof", F.array_compact(F.array(*steps))).drop("siblings", *steps)


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes that each climb starts from, and the ``digest`` that is left of every tree."""
    climbs = []
    while True:
        climbs.append(leaves)
        tops = _climb(leaves).where(F.col("top").isNotNull())
        leaves = stored(tops.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / RUN**LEVELS).alias("size"), F.col("top").alias("digest")), "tree-nodes")
        if leaves.where("size > 1").isEmpty():
            return climbs, leaves.select("tree", "digest")


def _prove(climbs: list[DataFrame], above: DataFrame) -> DataFrame:
    """Rows of the first climb with their whole proof; ``above`` holds each tree's own ``proof`` and other columns."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for climb, nodes in reversed(list(enumerate(climbs))):
        unused = ["top", "size", "rest", "block"] + ["digest"] * (climb > 0)
        proven = _climb(nodes).join(above.withColumnRenamed("proof", "rest"), ["tree", "block"])
        above = proven.withColumn("proof", F.concat("proof", "rest")).drop(*unused).withColumnRenamed("at", "block")
    return above.drop("block")


def manifest(docs: DataFrame, fields: list[str], carry: dict[str, Column] | None = None) -> DataFrame:
    """Digests and proof of every row of ``docs`` (``doc_id``, ``source`` and the named fields).

    Returns ``doc_id, leaf`` (digest of the fields), ``subroot`` (of the row's source), ``root`` (of the table) and
    ``proof``, an array of the siblings ``before`` and ``after`` on each level, and the columns of
    ``carry``, evaluated on the row.  Null sources come first and null ids come first in their source; rows with
    the same id are ordered by their digest, so equal tables have equal roots however they are stored.  Long
    texts are hashed whole, an empty table gives no rows, and other columns are ignored.
    """
    carried = [c.alias(f"carried_{name}") for name, c in (carry or {}).items()]
    # A letter before the name sets a null source apart and keeps the order.
    source = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit(""))
    leaves = _numbered(docs.select("doc_id", source.alias("tree"), leaf_digest([F.col(f) for f in fields]).alias("digest"), *carried), ["doc_id", "digest"])
    climbs, subroots = _grow(leaves)
    tops = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), ["source"])
    top_climbs, root = _grow(tops)
    above = _prove(top_climbs, root.select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before: string, after: string>>").alias("proof")))
    above = stored(above.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "tree-tops")
    names = [F.col(f"carried_{name}").alias(name) for name in carry or {}]
    return _prove(climbs, above).select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", *names)
