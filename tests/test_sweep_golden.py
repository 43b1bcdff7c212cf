"""Ten held-out scores whose confusion counts at every grid threshold are known."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from spoofscan.operators import evaluation as ev

AUTHENTIC = [0.005, 0.06, 0.125, 0.125, 0.255, 0.455]
SPOOFED = [0.18, 0.355, 0.555, 0.9]

# (first k, last k, tn, fp, fn, tp, weighted F1)
EXPECTED = [
    (0, 4, 1, 5, 0, 4, 0.417582),
    (5, 11, 2, 4, 0, 4, 0.566667),
    (12, 16, 4, 2, 0, 4, 0.800000),
    (17, 24, 4, 2, 1, 3, 0.703030),
    (25, 34, 5, 1, 1, 3, 0.800000),
    (35, 44, 5, 1, 2, 2, 0.690110),
    (45, 54, 6, 0, 2, 2, 0.780952),
    (55, 59, 6, 0, 3, 1, 0.640000),
]


@pytest.fixture(scope="module")
def scores(spark):
    rows = [(i, 0, p) for i, p in enumerate(AUTHENTIC)] + [(10 + i, 1, p) for i, p in enumerate(SPOOFED)]
    return spark.createDataFrame(rows, "row_id bigint, spoofed int, p double").repartition(3)


def test_sweep(scores):
    sweep = {r["k"]: r for r in ev.threshold_sweep(scores).collect()}
    assert sorted(sweep) == list(range(60))
    for first, last, tn, fp, fn, tp, f1 in EXPECTED:
        for k in range(first, last + 1):
            row = sweep[k]
            assert (row["tn"], row["fp"], row["fn"], row["tp"]) == (tn, fp, fn, tp), k
            assert row["weighted_f1"] == pytest.approx(f1, abs=1e-6)
            assert row["threshold"] == 0.01 + k * 0.01


def test_sweep_equals_one_threshold_at_a_time(scores):
    sweep = {r["k"]: r for r in ev.threshold_sweep(scores).collect()}
    for k, t in enumerate(ev.threshold_grid()):
        direct = ev.weighted_f1(scores, t).first()["weighted_f1"]
        assert sweep[k]["weighted_f1"] == pytest.approx(direct, abs=1e-12)


def test_best_threshold_takes_lowest_tie(scores):
    row = ev.best_threshold(ev.threshold_sweep(scores)).first()
    assert row["k"] == 12
    assert row["threshold"] == pytest.approx(0.13)


def test_literal_threshold_flags_equal_score(scores):
    assert ev.flagged_count(scores, 0.18).first()["flagged"] == 6
    assert ev.flagged_count(scores, 0.01 + 17 * 0.01).first()["flagged"] == 5


def test_weighted_f1_matches_mllib(scores):
    t = 0.3
    decided = scores.select(F.col("spoofed").cast("double").alias("label"), (F.col("p") >= t).cast("double").alias("prediction"))
    mllib = MulticlassClassificationEvaluator(metricName="weightedFMeasure").evaluate(decided)
    assert ev.weighted_f1(scores, t).first()["weighted_f1"] == pytest.approx(mllib, abs=1e-12)


def test_all_zero_f1_falls_back(spark):
    empty = spark.createDataFrame([], "row_id bigint, spoofed int, p double")
    row = ev.best_threshold(ev.threshold_sweep(empty)).first()
    assert (row["k"], row["threshold"], row["weighted_f1"]) == (None, 0.5, 0.0)


def test_confusion_cells_always_four(scores):
    cells = ev.confusion_matrix(scores, 0.99).collect()
    assert len(cells) == 4
    assert sum(r["rows"] for r in cells) == 10
