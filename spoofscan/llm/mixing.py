"""Mixing documents to target weights by soft membership of domains.

A classifier fitted on a labelled table gives each document a probability for every
domain.  Non-negative document rates are then found for which the expected tokens of each domain
match its target: projected gradient steps on the least-squares distance, where each step needs only one
sum over the documents and the rates follow from the short list of steps taken.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoofscan.llm.hashed_text import Adam, Sample, features, labelled_sample
from spoofscan.llm.tables import carried, stored


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_domains(sample: Sample, domains: list[str], steps: int = 100, penalty: float = 1e-4, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression: weights by bucket and domain, and a bias per domain."""
    n, weights = max(len(sample.labels), 1), np.zeros((len(sample.buckets), len(domains)))
    truth = (sample.labels[:, None] == np.array(domains)).astype(float)
    bias = np.log((truth.sum(0) + 0.5) / (n + 0.5 * len(domains)))
    on_weights, on_bias = Adam(rate), Adam(rate)
    for _ in range(steps if len(sample.labels) else 0):
        slopes = (_softmax(np.stack([sample.scores(w) for w in weights.T], 1) + bias) - truth) / n
        weights = weights + on_weights.step(np.stack([sample.gradient(s) for s in slopes.T], 1) + penalty * weights)
        bias = bias + on_bias.step(slopes.sum(0))
    return sample.by_bucket(weights), bias


def _rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after the given gradient steps, each cut off at zero."""

    @F.pandas_udf("double")
    def rates(posteriors: pd.Series) -> pd.Series:
        if not len(posteriors):
            return pd.Series(dtype=float)
        p, rate = np.stack(posteriors), np.ones(len(posteriors))
        for step in steps:
            rate = np.maximum(0, rate - p @ step)
        return pd.Series(rate)

    # A filter on the rates would otherwise compute them a second time, in a Python worker of its own.
    return rates.asNondeterministic()("posterior")


def solve_rates(rows: DataFrame, targets: np.ndarray, tolerance: float, most_steps: int) -> list[np.ndarray]:
    """Gradient steps that bring the expected tokens of ``rows`` (``n_tokens, posterior``) to ``targets``.

    Rates start at 1.  The gradient is scaled by the spread of the domains over the
    documents whose rate is above zero; a step that leaves the totals further off is halved.
    A warning tells how far the totals are off if ``most_steps`` do not suffice.
    """
    k, best, steps = range(len(targets)), np.inf, []
    posterior = [F.col("posterior")[i] for i in k]
    for _ in range(most_steps):
        rated = rows.withColumn("rate", _rate(steps))
        active = F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0)
        sums = [F.sum(F.col("n_tokens") * F.col("rate") * p) for p in posterior] + [F.sum(active * p * q) for p in posterior for q in posterior]
        found = np.array(rated.agg(*sums).first(), float)
        missed, spread = found[: len(targets)] - targets, found[len(targets) :].reshape(len(targets), -1)
        if (error := np.linalg.norm(missed)) >= best:
            steps[-1] = steps[-1] / 2
            continue
        best = error
        if error <= tolerance * targets.sum():
            break
        steps.append(np.linalg.pinv(spread, hermitian=True) @ missed)
    else:
        logging.getLogger(__name__).warning("after %s steps the domains' tokens still miss their targets by %.2g of all tokens", most_steps, best / targets.sum())
    return steps


def mix_to_targets(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    columns: list[str] | None = None,
    most_labelled: int = 6000,
    tolerance: float = 1e-4,
    most_steps: int = 60,
) -> DataFrame:
    """Rates that give each domain its share of the corpus's tokens (white-space separated words).

    ``labelled`` has ``doc_id, domain`` and ``targets`` a weight per domain; at most
    ``most_labelled`` labelled documents fit the classifier.  Returns ``doc`` (a struct of the named
    columns of ``docs``, default all), ``n_tokens``, ``posterior`` (in the order of the sorted
    domains), ``domain`` (the likeliest), ``rate`` and ``copies``: the rate rounded up or down
    by a hash of the document, so that copies add up to the rates.  A domain that no document can
    belong to stays unmet.  Null texts are empty; an empty table gives no rows.
    """
    domains = sorted(targets)
    weights, bias = fit_domains(labelled_sample(docs, labelled, "domain", most_labelled), domains)

    @F.pandas_udf("n_tokens long, posterior array<double>")
    def classified(texts: pd.Series) -> pd.DataFrame:
        scores = np.array([weights[features(t)].sum(0) for t in texts], float).reshape(len(texts), len(domains))
        return pd.DataFrame({"n_tokens": [len(t.split()) if t else 0 for t in texts], "posterior": list(_softmax(scores + bias))})

    id_hash = F.xxhash64("doc_id", "text")
    rows = stored(docs.select(carried(docs, columns), id_hash.alias("hash"), classified("text").alias("c")).select("doc", "hash", "c.*"), "domain-posteriors")
    total = rows.agg(F.sum("n_tokens")).first()[0] or 0
    share = np.array([targets[d] for d in domains]) / sum(targets.values())
    steps = solve_rates(rows, share * total, tolerance, most_steps) if total else []
    likeliest = F.array(*map(F.lit, domains))[F.array_position("posterior", F.array_max("posterior")).cast("int") - 1]
    chance = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)
    return (
        rows.withColumn("domain", likeliest)
        .withColumn("rate", _rate(steps))
        .withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
        .drop("hash")
    )
