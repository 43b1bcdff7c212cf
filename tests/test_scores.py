"""Calibration, smoothing and comparison of scores on small made-up tables."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from spoofscan.operators import calibration, comparison, fleet, smoothing


def test_calibration_keeps_ties_and_ignores_the_size_of_scores(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([0.0, -0.0, 0.2, 0.3, 0.5, 0.50001, 0.9, rng.random()]), rng.choice([0, 1, None])) for i in range(400)]
    scores = spark.createDataFrame(rows + [(400, math.nan, 1), (401, None, 1)], "row_id long, p double, spoofed int").repartition(7)
    fits = []
    for size in (1.0, 1e300):
        sized = scores.withColumn("p", F.col("p") * size)
        result = calibration.calibrated(sized, calibration.fit_calibration(sized)).orderBy("row_id").collect()
        fits.append([r.p_calibrated for r in result])
    assert fits[0] == fits[1] and fits[0][400:] == [None, None]
    assert math.isclose(sum(fits[0][:400]), sum(y == 1 for _, _, y in rows))
    by_score = sorted(zip((p for _, p, _ in rows), fits[0]))
    assert all(a[1] <= b[1] and (a[0] != b[0] or a[1] == b[1]) for a, b in zip(by_score, by_score[1:]))


def test_steps_serve_later_scores_and_may_be_missing(spark):
    steps = calibration.fit_calibration(spark.createDataFrame([(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)], "p double, spoofed int"))
    assert [tuple(r) for r in steps.orderBy("from_p").collect()] == [(-math.inf, 0.0), (0.4, 0.5), (0.8, 1.0)]
    later = spark.createDataFrame([(-5.0,), (0.39,), (0.5,), (0.79,), (7.0,)], "p double")
    assert [r.p_calibrated for r in calibration.calibrated(later, steps).orderBy("p").collect()] == [0.0, 0.0, 0.5, 0.5, 1.0]
    none = calibration.fit_calibration(spark.createDataFrame([], "p double, spoofed int"))
    assert none.isEmpty() and {r.p_calibrated for r in calibration.calibrated(later, none).collect()} == {None}


def test_empty_comparison_still_has_its_overall_row(spark):
    rows = spark.createDataFrame([], "PRN string, spoofed int, p_saved double, p_new double")
    assert [tuple(r) for r in comparison.compare_detectors(rows, 0.5, 0.5).collect()] == [(None, 0, 0, None, None, 0, 0)]


def _chance(rows: list[tuple[float, float]], neutral: float, memory: float) -> list[float]:
    """Attack probability of each row by weighing every labelling."""
    marked, total = [0.0] * len(rows), 0.0
    for marks in itertools.product([0, 1], repeat=len(rows)):
        weight = 1.0
        for (_, p), mark in zip(rows, marks):
            s = neutral if math.isnan(p) else min(max(p, 0.0001), 0.9999)
            weight *= s / neutral if mark else (1 - s) / (1 - neutral)
        for (a, _), (b, _), m, n in zip(rows, rows[1:], marks, marks[1:]):
            q = (1 - math.exp(-(b - a) / memory)) / 2
            weight *= q if m != n else 1 - q
        total += weight
        marked = [x + weight * m for x, m in zip(marked, marks)]
    return [x / total for x in marked]


@pytest.mark.parametrize("memory", [600.0, 0.5])
def test_smoothed_scores_weigh_every_labelling(spark, memory):
    rng = random.Random(11)
    series = {prn: sorted((rng.choice([0.0, 0.1, 7.0, 60.0, 61.5, 4000.0, 90000.0, -3.0]), rng.choice([0.0, 1.0, math.nan, rng.random()])) for _ in range(11)) for prn in ("G01", "G02")}
    rows = [(prn, t, p) for prn, points in series.items() for t, p in points]
    alone = [(None, 5.0, 0.7), ("G01", None, 0.7), ("G01", math.nan, 0.7), ("G01", math.inf, 0.7)]
    scored = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + alone)], "row_id long, PRN string, RX_time double, p double")
    got = [r.p_attack for r in smoothing.smooth_scores(scored, 0.18, memory).orderBy("row_id").collect()]
    want = [x for points in series.values() for x in _chance(points, 0.18, memory)] + _chance([(0.0, 0.7)], 0.18, memory) * 4
    assert len(got) == len(want) and all(abs(a - b) < 1e-9 for a, b in zip(got, want))


def test_long_series_is_smoothed_in_stretches_as_in_one(spark):
    rng = random.Random(2)
    rows = [("G01", i * 0.5, rng.random() ** 3) for i in range(3000)]
    scored = spark.createDataFrame(rows, "PRN string, RX_time double, p double")
    # With a memory of 3 seconds the series spans nine stretches.
    cut = [r.p_attack for r in smoothing.smooth_scores(scored, memory=3.0).orderBy("RX_time").collect()]
    before = [(0.5, 0.5)]
    stay = (1 + math.exp(-0.5 / 3)) / 2

    def step(state, p):
        s = min(max(p, 0.0001), 0.9999)
        a, b = state[0] * (1 - s) / 0.82, state[1] * s / 0.18
        a, b = a * stay + b * (1 - stay), b * stay + a * (1 - stay)
        return a / (a + b), b / (a + b)

    for _, _, p in rows:
        before.append(step(before[-1], p))
    after = [(0.5, 0.5)]
    for _, _, p in reversed(rows):
        after.append(step(after[-1], p))
    after.reverse()
    for i, (_, _, p) in enumerate(rows):
        s = min(max(p, 0.0001), 0.9999)
        on, off = before[i][1] * after[i + 1][1] * s / 0.18, before[i][0] * after[i + 1][0] * (1 - s) / 0.82
        assert abs(cut[i] - on / (on + off)) < 1e-9


def test_median_leaves_out_the_row_itself(spark):
    rng = random.Random(4)
    rows = [(g, i, rng.choice([None, 1.0, 2.0, rng.random()])) for g in range(12) for i in range(g)]
    found = fleet.median_of_others(spark.createDataFrame(rows, "g int, i int, v double"), ["g"], "v", "others").collect()
    assert len(found) == len(rows)
    for r in found:
        others = sorted(v for g, i, v in rows if g == r.g and i != r.i and v is not None)
        n = len(others)
        assert r.others == ((others[(n - 1) // 2] + others[n // 2]) / 2 if n else None)
