"""Steady attack probabilities from row-by-row scores: a two-state hidden Markov chain per satellite.

A satellite is under attack or not.  Over ``d`` seconds the state changes with probability
``(1 - exp(-d / memory)) / 2``, and each score is evidence for or against an attack.  The smoothed probability
of a row uses the scores before and after it.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Score that speaks neither for nor against an attack.
NEUTRAL_SCORE = 0.18

# Seconds over which a state is remembered.
MEMORY = 600.0

# Scores are kept this far from 0 and 1, so that no single row decides alone.
SCORE_MARGIN = 0.0001

# What a row says about another fades at least with exp(-distance / memory), whatever the scores between them.  At 30
# times the memory less than 1e-11 is left.
REACH = 30.0


def evidence(p: Column, neutral: float) -> Column:
    """Log-odds that a score adds to the belief in an attack; a missing score or NaN adds nothing."""
    limited = F.least(F.greatest(p, F.lit(SCORE_MARGIN)), F.lit(1 - SCORE_MARGIN))
    odds = F.log(limited / (1 - limited)) - F.lit(math.log(neutral / (1 - neutral)))
    return F.when(p.isNull() | F.isnan(p), F.lit(0.0)).otherwise(odds)


def smooth_scores(scored: DataFrame, neutral: float = NEUTRAL_SCORE, memory: float = MEMORY) -> DataFrame:
    """Add ``p_attack`` to rows ``PRN, RX_time, p``; a row without an id or a finite time is judged by its own score.

    Rows of one satellite and instant share their state, so their evidence is added up first.  Each stretch of a
    series is then smoothed along with the instants within reach on both sides, so a long series is spread
    over many tasks and no task holds more than the instants of four reaches.
    """
    reach = REACH * memory
    width = 2 * reach

    def smooth(stretch: pd.DataFrame) -> pd.DataFrame:
        def passed_on(belief: float, change: float) -> float:
            """Log-odds after a pause; ``change`` is the odds of a changed state."""
            rest = math.exp(-abs(belief))
            return math.copysign(math.log1p(change * rest) - math.log(change + rest), belief)

        stretch = stretch.sort_values("RX_time")
        times, odds = stretch["RX_time"].tolist(), stretch["_odds"].tolist()
        changes = [math.tanh((b - a) / (2 * memory)) for a, b in zip(times, times[1:])]
        before, after = [0.0] * len(odds), [0.0] * len(odds)
        for i, change in enumerate(changes):
            before[i + 1] = passed_on(before[i] + odds[i], change)
        for i in range(len(changes) - 1, -1, -1):
            after[i] = passed_on(after[i + 1] + odds[i + 1], changes[i])
        beliefs = [a + b + c for a, b, c in zip(before, odds, after)]
        smoothed = pd.DataFrame({"_prn": stretch["PRN"], "_at": stretch["RX_time"], "_belief": beliefs})
        return smoothed[stretch["_own"]]

    time = F.col("RX_time")
    in_series = F.col("PRN").isNotNull() & time.isNotNull() & ~F.isnan(time) & (F.abs(time) != F.lit(math.inf))
    instants = scored.where(in_series).groupBy("PRN", "RX_time").agg(F.sum(evidence(F.col("p"), neutral)).alias("_odds"))
    home = F.floor(time / F.lit(width))
    reached = F.sequence(F.floor((time - F.lit(reach)) / F.lit(width)), F.floor((time + F.lit(reach)) / F.lit(width)))
    stretches = instants.select("PRN", "RX_time", "_odds", home.alias("_home"), F.explode(reached).alias("_stretch"))
    smoothed = (
        stretches.select("PRN", "RX_time", "_odds", "_stretch", (F.col("_home") == F.col("_stretch")).alias("_own"))
        .groupBy("PRN", "_stretch")
        .applyInPandas(smooth, "_prn string, _at double, _belief double")
    )
    joined = scored.join(smoothed, (F.col("PRN") == F.col("_prn")) & (time == F.col("_at")), "left")
    belief = F.coalesce("_belief", evidence(F.col("p"), neutral))
    return joined.withColumn("p_attack", 1 / (1 + F.exp(-belief))).drop("_prn", "_at", "_belief")
