"""Fingerprints, BK-tree searches and groups against direct computation."""

import numpy as np

from spoofscan.llm import simhash
from spoofscan.llm.components import connected_components
from spoofscan.llm.simhash import BKTree, fingerprint, linked_fingerprints, links, near_duplicate_groups, one_per_group


def _groups(points, radius=3):
    """Smallest member of each point's component, by comparing all pairs."""
    points = np.unique(np.array(points, np.uint64))
    label = np.arange(len(points))
    for i, p in enumerate(points):
        met = label[np.bitwise_count(points ^ p) <= radius]
        label[np.isin(label, met)] = met.min()
        label[i] = met.min()
    return {int(p): int(points[k]) for p, k in zip(points, label)}


def _crowd(seed, n):
    """Fingerprints a few flipped bits around two centres, and some unrelated ones."""
    rng = np.random.default_rng(seed)
    near = [int(c) ^ int(np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 4, np.uint64))) for c in rng.integers(0, 1 << 63, 2) for _ in range(n)]
    return near + rng.integers(0, 1 << 63, n).tolist()


def test_tree_finds_all_points_within_the_radius():
    points = np.unique(np.array(_crowd(1, 150), np.uint64))
    found = {(p, int(q)) for p, near in BKTree(points).within(points, 3) for q in near}
    assert found == {(i, int(j)) for i, p in enumerate(points) for j in np.flatnonzero(np.bitwise_count(points ^ p) <= 3)}
    assert len(links(points.view(np.int64), points.view(np.int64), 3)) <= 2 * len(points)


def test_fingerprint_of_short_texts():
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("One two", 3) == fingerprint("one\ttwo", 3) != fingerprint("one two three", 3)


def test_links_connect_the_same_points_when_shards_are_cut(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_POINTS", 40)
    points = _crowd(2, 120)
    expected = _groups(points)
    distinct = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in expected], "fingerprint long")
    found = {r["node"] % (1 << 64): r["component"] % (1 << 64) for r in connected_components(linked_fingerprints(distinct, 3)).collect()}
    together = lambda of: sorted(sorted(p for p in of if of[p] == g) for g in set(of.values()))
    assert together(found) == together({p: g for p, g in expected.items() if list(expected.values()).count(g) > 1})


def test_components_of_paths_and_no_edges(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 40), (50, 60), (70, 70)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {40: 40, 50: 40, 60: 40}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_brute_force(docs, texts):
    rows = near_duplicate_groups(docs, columns=["doc_id"]).collect()
    marks = {i: fingerprint(t, 3) % (1 << 64) for i, t in texts.items()}
    group = _groups(list(marks.values()))
    least = {}
    for i in sorted(marks):
        least.setdefault(group[marks[i]], i)
    assert {r["doc"]["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in rows} == {i: (m, least[group[m]]) for i, m in marks.items()}


def test_one_row_per_group_with_nulls_and_repeated_rows(spark):
    text = "the same words in both of these documents"
    rows = [(3, text, "x"), (2, text, "y"), (2, text, "y"), (None, text, "z"), (5, None, "a"), (4, "", "b"), (None, "something else entirely here", None)]
    kept = one_per_group(near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[5], rows[6]], key=str)
