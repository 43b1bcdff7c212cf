"""Ordinal regression on graded ratings: cumulative logits over hashed text.

One weight per feature is shared by all grades; ordered thresholds cut the score into
grades, P(grade > k) = sigmoid(score - threshold k).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoofscan.llm.hashed_text import Adam, Sample, features, labelled_sample


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class GradeModel:
    """``weights`` by bucket, increasing ``thresholds`` between the sorted ``grades``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and each grade but the last."""
        return _sigmoid(scores[:, None] - self.thresholds)

    def expected(self, above: np.ndarray) -> np.ndarray:
        return self.grades[0] + above @ np.diff(self.grades)


def fit_grades(sample: Sample, steps: int = 100, penalty: float = 1e-4, rate: float = 0.05) -> GradeModel:
    """Maximum likelihood with a quadratic penalty on the weights."""
    grades, rank = np.unique(sample.labels, return_inverse=True)
    weights, n = np.zeros(len(sample.buckets)), max(len(rank), 1)
    if len(grades) < 2:
        return GradeModel(sample.by_bucket(weights), np.zeros(0), grades.astype(float))
    # Thresholds start at the observed shares; gaps are logarithms, which keeps them in order.
    above = 1 - np.cumsum(np.bincount(rank))[:-1] / n
    start = -np.log(above / (1 - above))
    cuts = np.append(start[0], np.log(np.maximum(np.diff(start), 1e-3)))
    on_weights, on_cuts = Adam(rate), Adam(rate)
    for _ in range(steps):
        thresholds = np.cumsum(np.append(cuts[0], np.exp(cuts[1:])))
        p = np.hstack([np.ones((n, 1)), _sigmoid(sample.scores(weights)[:, None] - thresholds), np.zeros((n, 1))])
        low, high = p[np.arange(n), rank], p[np.arange(n), rank + 1]
        chance = np.maximum(low - high, 1e-12)
        slope = (low + high - 1) / n
        to_thresholds = np.bincount(rank, low * (1 - low) / chance, len(grades))[1:] - np.bincount(rank, high * (1 - high) / chance, len(grades))[:-1]
        later = np.cumsum(to_thresholds[::-1])[::-1] / n
        cuts = cuts + on_cuts.step(np.append(later[0], later[1:] * np.exp(cuts[1:])))
        weights = weights + on_weights.step(sample.gradient(slope) + penalty * weights)
    return GradeModel(sample.by_bucket(weights), np.cumsum(np.append(cuts[0], np.exp(cuts[1:]))), grades.astype(float))


def grade_documents(docs: DataFrame, ratings: DataFrame, least_grade: float, least_chance: float = 0.5, most_rated: int = 6000) -> DataFrame:
    """Predicted grade of every row of ``docs`` (``doc_id, text``) from ``ratings`` (``doc_id, grade``).

    Returns ``doc_id, expected_grade, tail_probability`` (the chance of ``least_grade`` or more)
    and ``kept`` (that chance is at least ``least_chance``).  The model is fitted on at most
    ``most_rated`` rated documents; null grades are no ratings.  Null texts are
    empty.  Without ratings the grade and chance are null and everything is kept.
    """
    model = fit_grades(labelled_sample(docs, ratings, "grade", most_rated))
    tail = int(np.searchsorted(model.grades, least_grade))

    @F.pandas_udf("expected_grade double, tail_probability double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        above = model.above(np.array([model.weights[features(t)].sum() for t in texts], float))
        chance = np.hstack([np.ones((len(texts), 1)), above, np.zeros((len(texts), 1))])[:, tail]
        return pd.DataFrame({"expected_grade": model.expected(above), "tail_probability": chance})

    if not len(model.grades):
        return docs.select("doc_id", F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("tail_probability"), F.lit(True).alias("kept"))
    rows = docs.select("doc_id", graded("text").alias("grade")).select("doc_id", "grade.*")
    return rows.withColumn("kept", F.col("tail_probability") >= least_chance)
