"""Two detectors compared on the same labelled rows, overall and per satellite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spoofscan.operators.calibration import score_bucket

# A group is one satellite, or all rows with an empty id.
GROUP = ["_overall", "_prn"]


def ranking_quality(rows: DataFrame, group: list[str], score: str, name: str) -> DataFrame:
    """Area under the ROC curve per group: how often a row with ``hit`` scores above one without, ties counting half.

    Rows are counted per distinct score, then ranked within ranges of scores; each range takes the
    counts of the lower ones from a table with one row per range.  Null where a class is missing.
    """
    counts = rows.groupBy(*group, score_bucket(score).alias("_bucket"), score).agg(
        F.count_if("hit").cast("double").alias("_hits"), F.count_if(~F.col("hit")).cast("double").alias("_others")
    )
    lower = Window.partitionBy(*group, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.coalesce(F.sum("_others").over(lower), F.lit(0.0)) + F.col("_others") / 2
    ranges = counts.withColumn("_won", F.col("_hits") * beaten).groupBy(*group, "_bucket").agg(*[F.sum(c).alias(c) for c in ["_won", "_hits", "_others"]])
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_others").over(earlier), F.lit(0.0))
    totals = ranges.withColumn("_won", F.col("_won") + F.col("_hits") * below).groupBy(*group).agg(*[F.sum(c).alias(c) for c in ["_won", "_hits", "_others"]])
    return totals.select(*group, F.try_divide("_won", F.col("_hits") * F.col("_others")).alias(name))


def compare_detectors(rows: DataFrame, saved_threshold: float, new_threshold: float) -> DataFrame:
    """One row per satellite and one with a null ``PRN`` over all rows, which is there even for an empty table.

    ``rows`` holds ``PRN, spoofed`` (1 or not) and the scores ``p_saved`` and ``p_new``.  Rows without a
    satellite id count in the overall row only.
    """
    hit = F.coalesce(F.col("spoofed") == 1, F.lit(False))
    overall = F.struct(F.lit(True).alias("_overall"), F.lit("").alias("_prn"))
    satellite = F.struct(F.lit(False).alias("_overall"), F.col("PRN").alias("_prn"))
    dealt = rows.select(hit.alias("hit"), "p_saved", "p_new", F.explode(F.array(overall, satellite)).alias("_group"))
    grouped = dealt.select("hit", "p_saved", "p_new", "_group.*").where(F.col("_prn").isNotNull())
    saved_right = (F.col("p_saved") >= F.lit(saved_threshold)) == F.col("hit")
    new_right = (F.col("p_new") >= F.lit(new_threshold)) == F.col("hit")
    counts = grouped.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("hit").alias("spoofed"),
        F.count_if(saved_right & ~new_right).alias("only_saved_right"),
        F.count_if(new_right & ~saved_right).alias("only_new_right"),
    )
    always = rows.sparkSession.range(1).select(F.lit(True).alias("_overall"), F.lit("").alias("_prn"))
    counted = ["rows", "spoofed", "only_saved_right", "only_new_right"]
    full = counts.unionByName(always, allowMissingColumns=True).groupBy(*GROUP).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted])
    for score, name in [("p_saved", "auc_saved"), ("p_new", "auc_new")]:
        full = full.join(ranking_quality(grouped, GROUP, score, name), GROUP, "left")
    return full.select(F.when(~F.col("_overall"), F.col("_prn")).alias("PRN"), "rows", "spoofed", "auc_saved", "auc_new", "only_saved_right", "only_new_right")
