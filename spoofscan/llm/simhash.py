"""Near-duplicate groups from 64-bit SimHash fingerprints and BK-trees.

Fingerprints within ``radius`` bits agree on all but ``radius`` of any equal
blocks of their bits.  So each fingerprint joins one shard for every choice of blocks, and
every link shows up inside a shard.  A shard's points form a BK-tree whose children
are keyed by their Hamming distance to the parent; a search follows only the edges
that can lead to a point within the radius.  Large shards are cut into several trees,
each of which is sent to all blocks of queries of that shard.
"""

from __future__ import annotations

import itertools
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spoofscan.llm.components import connected_components
from spoofscan.llm.tables import carried, stored

SEED = 42
# Points of one tree and queries of one block; larger shards are cut.
BLOCK_POINTS = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text: bit i is set if it is set in over half of the shingle hashes.

    Words are separated by ASCII white space and ASCII letters lower-cased.  A text
    with fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    counts, total = np.zeros(64, np.int64), 0
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    while len(block := np.fromiter(itertools.islice(hashes, 1 << 16), "<u8")):
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(block)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


class BKTree:
    """A BK-tree of distinct 64-bit points; each node is (point index, {distance: child})."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = (0, {})
        todo = [(self.root, np.arange(1, len(points)))]
        while todo:
            (parent, children), below = todo.pop()
            distances = np.bitwise_count(points[below] ^ points[parent])
            for d in np.unique(distances).tolist():
                group = below[distances == d]
                children[d] = (group[0], {})
                if len(group) > 1:
                    todo.append((children[d], group[1:]))

    def within(self, queries: np.ndarray, radius: int):
        """Yield (point index, indexes of the queries within ``radius`` of it) for points that have any."""
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            (point, children), asked = todo.pop()
            distances = np.bitwise_count(queries[asked] ^ self.points[point]).astype(np.int64)
            near = asked[distances <= radius]
            if len(near):
                yield point, near
            for edge, child in children.items():
                follow = asked[np.abs(distances - edge) <= radius]
                if len(follow):
                    todo.append((child, follow))


def links(queries: np.ndarray, points: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Enough links within ``radius`` to connect all that are connected: at most one per element."""
    values = np.concatenate([points, queries])
    group = np.arange(len(values))
    for point, near in BKTree(points.view(np.uint64)).within(queries.view(np.uint64), radius):
        met = np.unique(group[np.append(near + len(points), point)])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    return [(a, b) for a, b in zip(values.tolist(), values[group].tolist()) if a != b]


def _shard_masks(distinct: int, radius: int) -> list[int]:
    """Bit masks of the block choices, with blocks enough that unrelated fingerprints rarely share a shard."""
    blocks = radius + 2
    while 64 * (blocks - radius) // blocks < 62 and distinct > 1 << (64 * (blocks - radius) // blocks):
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in itertools.combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Edges ``a, b`` that connect all ``fingerprint`` values within ``radius`` bits of each other."""
    masks = _shard_masks(distinct.count(), radius)
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    members = distinct.select("fingerprint", F.explode(keys).alias("shard"))
    sizes = members.groupBy("shard").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    block = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("size") / BLOCK_POINTS))
    blocks = members.join(sizes, "shard").groupBy("shard", block.alias("block")).agg(F.collect_list("fingerprint").alias("points"))
    blocks = stored(blocks, "fingerprint-blocks")
    trees = blocks.select("shard", F.col("block").alias("tree"), F.col("points").alias("tree_points"))
    searches = blocks.join(trees, "shard").where("block <= tree")

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def search(queries: pd.Series, points: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in links(q, p, radius)] for q, p in zip(queries, points)])

    return searches.select(F.explode(search("points", "tree_points")).alias("link")).select("link.a", "link.b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, columns: list[str] | None = None) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: ``doc`` (a struct of the named input columns, default all),
    ``fingerprint`` (long), ``group_key`` (the group's smallest fingerprint) and
    ``component_id`` (the group's smallest non-null ``doc_id``; null if it has none).  Null texts and texts without words have fingerprint zero and form a group, repeated
    rows share one, texts of any length count whole, and an empty table gives no rows.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    # Spark copies a function it may repeat into the join's null filter, where a second Python worker would read every text again.
    fingerprints = fingerprints.asNondeterministic()
    marked = docs.select(carried(docs, columns), F.col("doc_id").alias("id"), fingerprints("text").alias("fingerprint"))
    # A second fingerprint of each text is cheaper than a stored copy of it.
    rows = marked if "text" in (columns or docs.columns) else stored(marked, "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    components = connected_components(linked_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    keyed = distinct.join(components, "fingerprint", "left").withColumn("group_key", F.coalesce("component", "fingerprint")).drop("component")
    least = keyed.groupBy("group_key").agg(F.min("id").alias("component_id"))
    named = keyed.drop("id").join(least, "group_key")
    return rows.drop("id").join(named, "fingerprint").select("doc", "fingerprint", "group_key", "component_id")


def one_per_group(groups: DataFrame) -> DataFrame:
    """One input row of each group: the smallest non-null ``doc_id``, ties by a hash of the text."""
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.xxhash64("doc.text"))
    return groups.groupBy("group_key").agg(F.min_by("doc", order).alias("doc")).select("doc.*")
