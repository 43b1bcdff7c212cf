"""The corpus stages on small and odd tables."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from spoofscan.llm import mixing, simhash


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    docs = corpus_pipeline.documents(spark, sf_dir).selectExpr("*", "text as kept", "doc_id as n_words")
    columns, ids = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_dir), "stage")
        assert docs.columns == columns
        left = {r[0] for r in docs.select("doc_id").collect()}
        assert left <= ids and len(left) > len(ids) * 0.7
        ids = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert {r[0] for r in packed.select("doc_id").collect()} == ids


def test_sequences_hold_a_bounded_number_of_documents(spark):
    docs = spark.createDataFrame([(i, "short text") for i in range(300)], "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r["doc_id"] for r in rows} == set(range(300))
    assert max(Counter(r["sequence_id"] for r in rows).values()) == corpus_pipeline.MOST_DOCUMENTS


def test_each_text_goes_through_python_once_in_the_final_plan(spark):
    """Each further pass would hold a Python worker of its own in every task."""
    docs = spark.createDataFrame([(i, f"made-up text number {i}") for i in range(20)], "doc_id long, text string")
    labelled = docs.selectExpr("doc_id", "'a' as domain")
    kept = simhash.one_per_group(simhash.near_duplicate_groups(docs))
    mixed = mixing.mix_to_targets(docs, labelled, {"a": 1.0}).where("copies > 0").select("doc", "copies")
    for result in (kept, mixed):
        assert result._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_stages_take_an_empty_table(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.001")
    docs = corpus_pipeline.documents(spark, sf_dir).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_dir).count() == 0
