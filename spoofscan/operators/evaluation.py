"""Decision metrics over scored rows ``(spoofed, p)``.

A row is flagged when ``p >= t``: a score equal to the threshold is flagged.
Weighted F1 averages the per-class F1 by the true class sizes; an undefined
per-class term (0/0) is 0.

Every metric is one aggregation with map-side partial counts.  The threshold
sweep in particular makes a single pass: each row is counted by how many grid
thresholds it reaches, and the per-threshold counts follow from those at
most ``2 x (grid size + 1)`` histogram cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default decision threshold where none is tuned or given.
DEFAULT_THRESHOLD = 0.18

# Threshold chosen when every candidate scores a weighted F1 of 0.
FALLBACK_THRESHOLD = 0.5

# Clip applied to probabilities before taking logarithms.
LOG_LOSS_CLIP = 1e-15


def threshold_grid(count: int = 60, start: float = 0.01, step: float = 0.01) -> list[float]:
    """Candidate thresholds ``start + k * step`` in double arithmetic, k = 0..count-1."""
    return [start + k * step for k in range(count)]


def flagged(p: Column, t: float) -> Column:
    return p >= F.lit(float(t))


def decisions(scores: DataFrame, t: float = DEFAULT_THRESHOLD, id_column: str = "row_id") -> DataFrame:
    """0/1 decision per scored row."""
    return scores.select(id_column, "p", flagged(F.col("p"), t).cast("int").alias("predicted"))


def _label() -> Column:
    return F.coalesce(F.col("spoofed"), F.lit(0))


def cell_counts(t: float) -> list[Column]:
    """tn, fp, fn, tp aggregate expressions at threshold t."""
    y, hit = _label(), flagged(F.col("p"), t)
    return [
        F.count_if((y == 0) & ~hit).alias("tn"),
        F.count_if((y == 0) & hit).alias("fp"),
        F.count_if((y == 1) & ~hit).alias("fn"),
        F.count_if((y == 1) & hit).alias("tp"),
    ]


def f1_columns(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Per-class and support-weighted F1 from confusion counts."""
    tn, fp, fn, tp = (c.cast("double") for c in (tn, fp, fn, tp))
    den1 = 2 * tp + fp + fn
    den0 = 2 * tn + fp + fn
    f1_1 = F.when(den1 == 0, F.lit(0.0)).otherwise(2 * tp / den1)
    f1_0 = F.when(den0 == 0, F.lit(0.0)).otherwise(2 * tn / den0)
    n = tn + fp + fn + tp
    weighted = F.when(n == 0, F.lit(0.0)).otherwise(((tp + fn) * f1_1 + (tn + fp) * f1_0) / n)
    return {"f1_authentic": f1_0, "f1_spoofed": f1_1, "weighted_f1": weighted}


def confusion_matrix(scores: DataFrame, t: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Four rows (actual, predicted, rows), empty cells included."""
    counts = scores.agg(*cell_counts(t))
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("rows"))
                    for a, p, c in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
                ]
            )
        ).alias("cell")
    ).select("cell.actual", "cell.predicted", F.col("cell.rows").cast("bigint").alias("rows"))


def weighted_f1(scores: DataFrame, t: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: threshold, per-class F1 and weighted F1."""
    counts = scores.agg(*cell_counts(t))
    f1 = f1_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return counts.select(
        F.lit(float(t)).alias("threshold"),
        f1["f1_authentic"].alias("f1_authentic"),
        f1["f1_spoofed"].alias("f1_spoofed"),
        f1["weighted_f1"].alias("weighted_f1"),
    )


def flagged_count(scores: DataFrame, t: float = DEFAULT_THRESHOLD) -> DataFrame:
    return scores.agg(
        F.lit(float(t)).alias("threshold"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(flagged(F.col("p"), t)).cast("bigint").alias("flagged"),
    )


def score_summary(scores: DataFrame) -> DataFrame:
    """Rows, and min, max and mean of p (nulls for an empty table)."""
    return scores.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("p").alias("p_min"),
        F.max("p").alias("p_max"),
        F.avg("p").alias("p_mean"),
    )


def log_loss(scores: DataFrame) -> DataFrame:
    """Rows and mean binary log loss with p clipped to [1e-15, 1 - 1e-15]."""
    p = F.least(F.greatest(F.col("p"), F.lit(LOG_LOSS_CLIP)), F.lit(1 - LOG_LOSS_CLIP))
    y = _label().cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return scores.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(loss).alias("log_loss"))


def per_key_errors(scores: DataFrame, key: str = "PRN", t: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Confusion counts per key value (grouped with partial aggregation)."""
    return (
        scores.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), *cell_counts(t))
        .select(key, *[F.col(c).cast("bigint").alias(c) for c in ["rows", "tn", "fp", "fn", "tp"]])
    )


def threshold_sweep(scores: DataFrame, grid: list[float] | None = None, group: list[str] | None = None) -> DataFrame:
    """Confusion counts and weighted F1 at every grid threshold, in one pass over the scores.

    ``reached`` counts the grid thresholds at or below a row's score (one
    codegen expression of comparisons).  Rows are histogrammed by (group,
    label, reached) with map-side partial counts; a row is flagged at
    threshold k exactly when k < reached.  With ``group`` the sweep is repeated
    for every group value (groups without rows are absent).
    """
    grid = threshold_grid() if grid is None else grid
    group = group or []
    p = F.col("p")
    reached = sum((p >= F.lit(t)).cast("int") for t in grid)
    hist = scores.groupBy(*group, _label().alias("y"), reached.alias("reached")).agg(F.count(F.lit(1)).alias("n"))
    if not group:
        # One empty cell so that every threshold appears even for an empty input.
        seed = scores.sparkSession.range(1).select(
            F.lit(0).alias("y"), F.lit(0).alias("reached"), F.lit(0).cast("bigint").alias("n")
        )
        hist = hist.unionByName(seed)
    cells = hist.select(*group, "y", "reached", "n", F.explode(F.sequence(F.lit(0), F.lit(len(grid) - 1))).alias("k"))
    hit = F.col("k") < F.col("reached")
    y = F.col("y")
    counts = cells.groupBy(*group, "k").agg(
        F.sum(F.when((y == 0) & ~hit, F.col("n")).otherwise(0)).alias("tn"),
        F.sum(F.when((y == 0) & hit, F.col("n")).otherwise(0)).alias("fp"),
        F.sum(F.when((y == 1) & ~hit, F.col("n")).otherwise(0)).alias("fn"),
        F.sum(F.when((y == 1) & hit, F.col("n")).otherwise(0)).alias("tp"),
    )
    thresholds = F.array(*[F.lit(float(t)) for t in grid])
    f1 = f1_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return counts.select(
        *group,
        F.col("k").cast("int").alias("k"),
        F.element_at(thresholds, F.col("k") + 1).alias("threshold"),
        *[F.col(c).cast("bigint").alias(c) for c in ["tn", "fp", "fn", "tp"]],
        f1["weighted_f1"].alias("weighted_f1"),
    )


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The k with the highest weighted F1 (rounded to 12 places), lowest k on ties.

    When every weighted F1 is 0 the result is k null, threshold 0.5, F1 0.
    The sweep has one row per candidate, so this runs on a handful of rows.
    """
    ranked = sweep.select(
        "k", "threshold", "weighted_f1",
        F.row_number().over(Window.orderBy(F.round("weighted_f1", 12).desc(), F.col("k").asc())).alias("_r"),
    ).where(F.col("_r") == 1)
    positive = F.round("weighted_f1", 12) > 0
    return ranked.select(
        F.when(positive, F.col("k")).cast("int").alias("k"),
        F.when(positive, F.col("threshold")).otherwise(F.lit(FALLBACK_THRESHOLD)).alias("threshold"),
        F.when(positive, F.col("weighted_f1")).otherwise(F.lit(0.0)).alias("weighted_f1"),
    )


def best_threshold_value(sweep: DataFrame) -> tuple[float, float]:
    """(threshold, weighted F1) of ``best_threshold`` on the driver (one row)."""
    row = best_threshold(sweep).first()
    return float(row["threshold"]), float(row["weighted_f1"])
