"""Decision-metric queries over ``holdout_scores`` (row_id, PRN, RX_time, spoofed, p).

These read scores a model gave held-out rows and answer how good a decision
threshold is: confusion counts, weighted F1, the 60-threshold sweep, the best
threshold, log loss, per-satellite errors, calibrated probabilities and a comparison with another detector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoofscan.operators import calibration, comparison
from spoofscan.operators import evaluation as ev
from spoofscan.plans.jobs import write_table
from spoofscan.sources.tables import output_dir, read_table

SCORES_TABLE = "holdout_scores"


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORES_TABLE)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and the range and mean of held-out probabilities."""
    return ev.score_summary(holdout_scores(spark, data_dir))


SCORE_SUMMARY_SQL = "SELECT count(*)::BIGINT AS rows, min(p) AS p_min, max(p) AS p_max, avg(p) AS p_mean FROM holdout_scores"


def confusion_matrix(spark: SparkSession, data_dir: str, t: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Four (actual, predicted, rows) cells at threshold t."""
    return ev.confusion_matrix(holdout_scores(spark, data_dir), t)


def _cells_sql(t: str) -> str:
    return (
        f"count(*) FILTER (WHERE spoofed = 0 AND NOT p >= {t})::BIGINT AS tn, "
        f"count(*) FILTER (WHERE spoofed = 0 AND p >= {t})::BIGINT AS fp, "
        f"count(*) FILTER (WHERE spoofed = 1 AND NOT p >= {t})::BIGINT AS fn, "
        f"count(*) FILTER (WHERE spoofed = 1 AND p >= {t})::BIGINT AS tp"
    )


def _f1_sql(prefix: str = "") -> dict[str, str]:
    tn, fp, fn, tp = (f"{prefix}{c}::DOUBLE" for c in ["tn", "fp", "fn", "tp"])
    f1_1 = f"(CASE WHEN 2 * {tp} + {fp} + {fn} = 0 THEN 0e0 ELSE 2 * {tp} / (2 * {tp} + {fp} + {fn}) END)"
    f1_0 = f"(CASE WHEN 2 * {tn} + {fp} + {fn} = 0 THEN 0e0 ELSE 2 * {tn} / (2 * {tn} + {fp} + {fn}) END)"
    n = f"({tn} + {fp} + {fn} + {tp})"
    w = f"(CASE WHEN {n} = 0 THEN 0e0 ELSE (({tp} + {fn}) * {f1_1} + ({tn} + {fp}) * {f1_0}) / {n} END)"
    return {"f1_0": f1_0, "f1_1": f1_1, "weighted": w}


CONFUSION_MATRIX_SQL = f"""
WITH c AS (SELECT {_cells_sql('0.18e0')} FROM holdout_scores)
SELECT 0 AS actual, 0 AS predicted, tn AS rows FROM c UNION ALL
SELECT 0, 1, fp FROM c UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 1, 1, tp FROM c
"""


def weighted_f1(spark: SparkSession, data_dir: str, t: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Per-class and support-weighted F1 at threshold t."""
    return ev.weighted_f1(holdout_scores(spark, data_dir), t)


WEIGHTED_F1_SQL = f"""
WITH c AS (SELECT {_cells_sql('0.18e0')} FROM holdout_scores)
SELECT 0.18e0 AS threshold, {_f1_sql()['f1_0']} AS f1_authentic, {_f1_sql()['f1_1']} AS f1_spoofed,
       {_f1_sql()['weighted']} AS weighted_f1
FROM c
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and weighted F1 at the 60 thresholds 0.01 + 0.01k."""
    return ev.threshold_sweep(holdout_scores(spark, data_dir))


_SWEEP_CTE = f"""
g AS (SELECT k::INTEGER AS k, 0.01e0 + k * 0.01e0 AS threshold FROM range(60) t(k)),
c AS (SELECT g.k, g.threshold,
             count(s.p) FILTER (WHERE s.spoofed = 0 AND NOT s.p >= g.threshold)::BIGINT AS tn,
             count(s.p) FILTER (WHERE s.spoofed = 0 AND s.p >= g.threshold)::BIGINT AS fp,
             count(s.p) FILTER (WHERE s.spoofed = 1 AND NOT s.p >= g.threshold)::BIGINT AS fn,
             count(s.p) FILTER (WHERE s.spoofed = 1 AND s.p >= g.threshold)::BIGINT AS tp
      FROM g LEFT JOIN holdout_scores s ON true GROUP BY g.k, g.threshold),
sw AS (SELECT k, threshold, tn, fp, fn, tp, {_f1_sql()['weighted']} AS weighted_f1 FROM c)
"""

THRESHOLD_SWEEP_SQL = f"WITH {_SWEEP_CTE} SELECT * FROM sw"


def threshold_sweep_by_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60-threshold sweep for each PRN text of the held-out rows, to see whether
    one threshold serves every satellite."""
    return ev.threshold_sweep(holdout_scores(spark, data_dir), group=["PRN"])


THRESHOLD_SWEEP_BY_SATELLITE_SQL = f"""
WITH g AS (SELECT k::INTEGER AS k, 0.01e0 + k * 0.01e0 AS threshold FROM range(60) t(k)),
c AS (SELECT s.PRN, g.k, g.threshold,
             count(*) FILTER (WHERE s.spoofed = 0 AND NOT s.p >= g.threshold)::BIGINT AS tn,
             count(*) FILTER (WHERE s.spoofed = 0 AND s.p >= g.threshold)::BIGINT AS fp,
             count(*) FILTER (WHERE s.spoofed = 1 AND NOT s.p >= g.threshold)::BIGINT AS fn,
             count(*) FILTER (WHERE s.spoofed = 1 AND s.p >= g.threshold)::BIGINT AS tp
      FROM holdout_scores s, g GROUP BY s.PRN, g.k, g.threshold)
SELECT PRN, k, threshold, tn, fp, fn, tp, {_f1_sql()['weighted']} AS weighted_f1 FROM c
"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid threshold with the highest weighted F1, lowest on ties (0.5 when all are 0)."""
    return ev.best_threshold(ev.threshold_sweep(holdout_scores(spark, data_dir)))


BEST_THRESHOLD_SQL = f"""
WITH {_SWEEP_CTE},
b AS (SELECT * FROM sw ORDER BY round(weighted_f1, 12) DESC, k LIMIT 1)
SELECT CASE WHEN round(weighted_f1, 12) > 0 THEN k END AS k,
       CASE WHEN round(weighted_f1, 12) > 0 THEN threshold ELSE 0.5e0 END AS threshold,
       CASE WHEN round(weighted_f1, 12) > 0 THEN weighted_f1 ELSE 0e0 END AS weighted_f1
FROM b
"""


def apply_decision_threshold(spark: SparkSession, data_dir: str, t: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """0/1 decision per held-out row at threshold t."""
    return ev.decisions(holdout_scores(spark, data_dir), t)


APPLY_DECISION_THRESHOLD_SQL = "SELECT row_id, p, (p >= 0.18e0)::INTEGER AS predicted FROM holdout_scores"


def flagged_count(spark: SparkSession, data_dir: str, t: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Rows flagged as spoofed at threshold t."""
    return ev.flagged_count(holdout_scores(spark, data_dir), t)


FLAGGED_COUNT_SQL = (
    "SELECT 0.18e0 AS threshold, count(*)::BIGINT AS rows, count(*) FILTER (WHERE p >= 0.18e0)::BIGINT AS flagged "
    "FROM holdout_scores"
)


def holdout_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary log loss of the held-out probabilities."""
    return ev.log_loss(holdout_scores(spark, data_dir))


HOLDOUT_LOG_LOSS_SQL = """
WITH c AS (SELECT spoofed::DOUBLE AS y, least(greatest(p, 1e-15), 1 - 1e-15) AS q FROM holdout_scores)
SELECT count(*)::BIGINT AS rows, avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS log_loss FROM c
"""


def per_satellite_holdout_errors(spark: SparkSession, data_dir: str, t: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Confusion counts per PRN text at threshold t."""
    return ev.per_key_errors(holdout_scores(spark, data_dir), "PRN", t)


PER_SATELLITE_HOLDOUT_ERRORS_SQL = f"""
SELECT PRN, count(*)::BIGINT AS rows, {_cells_sql('0.18e0')} FROM holdout_scores GROUP BY PRN
"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores with the probability of spoofing that their labels support; NaN scores are left out.

    The steps of the fit are written as a table for later scoring runs.
    """
    scores = holdout_scores(spark, data_dir).where(~F.isnan("p"))
    path = output_dir(spark, data_dir, "calibration")
    write_table(calibration.fit_calibration(scores), path)
    return calibration.calibrated(scores.select("row_id", "p"), spark.read.parquet(path))


# The fit at one score is the largest, over all ranges that begin at or below it, of the smallest average of such a range.
CALIBRATE_SCORES_SQL = """
WITH h AS (SELECT p + 0e0 AS s, count(*) AS n, count(*) FILTER (WHERE spoofed = 1) AS y FROM holdout_scores WHERE NOT isnan(p) GROUP BY 1),
c AS (SELECT s, n, y, sum(n) OVER (ORDER BY s) AS upto_n, sum(y) OVER (ORDER BY s) AS upto_y FROM h),
m AS (SELECT b.s, min((b.upto_y - a.upto_y + a.y)::DOUBLE / (b.upto_n - a.upto_n + a.n)) OVER (PARTITION BY a.s ORDER BY b.s DESC) AS least
      FROM c a JOIN c b ON a.s <= b.s),
f AS (SELECT s, max(least) AS p_calibrated FROM m GROUP BY s)
SELECT row_id, p, p_calibrated FROM holdout_scores JOIN f ON p + 0e0 = s
"""


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector behind ``holdout_scores`` against the one behind ``log_scores``, on the rows both scored.

    Each decides at its own best threshold; both thresholds and their weighted F1 are written as a small report.
    """
    new = read_table(spark, data_dir, "log_scores").select("row_id", F.col("p").alias("p_new"))
    both = holdout_scores(spark, data_dir).withColumnRenamed("p", "p_saved").join(new, "row_id")
    compared = output_dir(spark, data_dir, "compared-scores")
    label = F.coalesce(F.col("spoofed") == 1, F.lit(False)).cast("int").alias("spoofed")
    write_table(both.where(~F.isnan("p_saved") & ~F.isnan("p_new")).select("PRN", label, "p_saved", "p_new"), compared)
    rows = spark.read.parquet(compared)
    chosen = {name: ev.best_threshold_value(ev.threshold_sweep(rows.select("spoofed", F.col(name).alias("p")))) for name in ["p_saved", "p_new"]}
    report = [(name.removeprefix("p_"), threshold, f1) for name, (threshold, f1) in chosen.items()]
    write_table(spark.createDataFrame(report, "detector string, threshold double, weighted_f1 double").coalesce(1), output_dir(spark, data_dir, "compared-thresholds"))
    return comparison.compare_detectors(rows, chosen["p_saved"][0], chosen["p_new"][0])


def _threshold_sql(score: str) -> str:
    return f"""(SELECT CASE WHEN round(f, 12) > 0 THEN t ELSE 0.5e0 END FROM (SELECT t, {_f1_sql()['weighted']} AS f FROM (
        SELECT k, 0.01e0 + k * 0.01e0 AS t, count(*) FILTER (WHERE NOT y AND {score} < 0.01e0 + k * 0.01e0) AS tn,
               count(*) FILTER (WHERE NOT y AND {score} >= 0.01e0 + k * 0.01e0) AS fp, count(*) FILTER (WHERE y AND {score} < 0.01e0 + k * 0.01e0) AS fn,
               count(*) FILTER (WHERE y AND {score} >= 0.01e0 + k * 0.01e0) AS tp
        FROM range(60) g(k), c GROUP BY k) ORDER BY round(f, 12) DESC, k LIMIT 1))"""


def _auc_sql(score: str) -> str:
    return f"(SELECT PRN, avg(CASE WHEN a.{score} > b.{score} THEN 1e0 WHEN a.{score} = b.{score} THEN 0.5e0 ELSE 0e0 END) AS auc FROM g a JOIN g b USING (PRN) WHERE a.y AND NOT b.y GROUP BY PRN)"


COMPARE_DETECTORS_SQL = f"""
WITH c AS (SELECT h.PRN, coalesce(h.spoofed = 1, false) AS y, h.p AS s, l.p AS n FROM holdout_scores h JOIN log_scores l USING (row_id)
           WHERE NOT isnan(h.p) AND NOT isnan(l.p)),
d AS (SELECT *, (s >= {_threshold_sql('s')}) = y AS s_right, (n >= {_threshold_sql('n')}) = y AS n_right FROM c),
g AS (SELECT * FROM d WHERE PRN IS NOT NULL UNION ALL SELECT * REPLACE ('all rows' AS PRN) FROM d),
t AS (SELECT PRN, count(*) AS rows, count(*) FILTER (WHERE y) AS spoofed, count(*) FILTER (WHERE s_right AND NOT n_right) AS only_saved,
             count(*) FILTER (WHERE n_right AND NOT s_right) AS only_new FROM g GROUP BY PRN)
SELECT nullif(PRN, 'all rows') AS PRN, rows, spoofed, x.auc AS auc_saved, z.auc AS auc_new, only_saved AS only_saved_right, only_new AS only_new_right
FROM t LEFT JOIN {_auc_sql('s')} x USING (PRN) LEFT JOIN {_auc_sql('n')} z USING (PRN)
"""
