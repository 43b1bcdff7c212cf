"""Manifest digests and proofs against a plain construction of the tree."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from spoofscan.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _climb(nodes):
    """The root over the nodes and for each the siblings on its way there."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, groups = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for k, members in enumerate(owners[at : at + 3]):
                for i in members:
                    proofs[i] += run[:k] + run[k + 1 :]
            parents.append(_hash(*run))
            groups.append([i for members in owners[at : at + 3] for i in members])
        nodes, owners = parents, groups
    return nodes[0], proofs


def _expected(rows):
    rows = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), _leaf(*r)))
    trees = [(source, list(members)) for source, members in groupby(rows, key=lambda r: r[1])]
    climbed = [_climb([_leaf(*r) for r in members]) for _, members in trees]
    root, above = _climb([subroot for subroot, _ in climbed])
    return sorted(
        (str(r[0]), _leaf(*r), subroot, root, _hash(*proof, *top))
        for (_, members), (subroot, proofs), top in zip(trees, climbed, above)
        for r, proof in zip(members, proofs)
    )


# Made-up rows: sources of 1 to 250 rows, nulls in every column, an empty source and repeated rows.
ROWS = (
    [(i, "hot", f"text {i}") for i in range(250)]
    + [(i, f"s{i % 4}", "é" * (i % 5)) for i in range(300, 341)]
    + [(7, "one", None), (8, None, "x"), (9, None, "y"), (None, "", "z"), (5, "Z", "same"), (5, "Z", "same"), (5, "Z", "other"), (None, "Z", None)]
)


@pytest.mark.parametrize("levels", [2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    docs = spark.createDataFrame(ROWS, "doc_id long, source string, text string").withColumn("leaf", F.lit(1)).withColumn("at", F.lit("x"))
    rows = merkle.manifest(docs.repartition(5), FIELDS).withColumn("digest", merkle.proof_digest("proof")).withColumn("folded", merkle.folded_root("leaf", "proof")).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["digest"]) for r in rows) == _expected(ROWS)
    assert all(r["folded"] == r["root"] for r in rows)


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, None, "a")], "doc_id long, source string, text string")
    (row,) = merkle.manifest(one, FIELDS, {"other": F.upper("text")}).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == _leaf(1, None, "a") and row["proof"] == [] and row["other"] == "A"
    assert merkle.manifest(one.limit(0), FIELDS).count() == 0
