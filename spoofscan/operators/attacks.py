"""Attacks seen over time: how soon a detector notices them, how far they reach, and running alarms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoofscan.operators.reports import episode_runs
from spoofscan.operators.timeseries import DEFAULT_BUCKET_WIDTH, running_max, time_bucket

# Probability from which a row counts as flagged.
ALARM_THRESHOLD = 0.18

# Longest pause between two flagged rows of one alarm, in seconds.
ALARM_GAP = 60.0


def flagged(threshold: float) -> Column:
    """True where ``p`` reaches the threshold; NaN and null flag nothing."""
    return F.coalesce(~F.isnan("p") & (F.col("p") >= F.lit(float(threshold))), F.lit(False))


def detection_latency(valid: DataFrame, scores: DataFrame, threshold: float = ALARM_THRESHOLD) -> DataFrame:
    """Per attack episode: its rows, how many the detector flagged, and the seconds until the first of them.

    ``valid`` holds valid rows with known receiver times, ``scores`` the probability ``p`` by ``row_id``.
    The latency is null for an episode that is never flagged.
    """
    series = valid.where(F.col("PRN").isNotNull()).select("row_id", "PRN", "RX_time", F.coalesce("spoofed", F.lit(0)).alias("_y"))
    hits = scores.where(flagged(threshold)).select("row_id", F.lit(True).alias("_hit")).distinct()
    episodes = episode_runs(series).join(hits, "row_id", "left").groupBy("PRN", "_run").agg(
        F.min(F.struct("RX_time", "row_id")).alias("_first"),
        F.count(F.lit(1)).alias("rows"),
        F.count("_hit").alias("flagged_rows"),
        F.min(F.when(F.col("_hit"), F.col("RX_time"))).alias("_noticed"),
    )
    return episodes.select(
        "PRN",
        F.col("_first.row_id").alias("first_row_id"),
        F.col("_first.RX_time").alias("start_rx_time"),
        "rows",
        "flagged_rows",
        (F.col("_noticed") - F.col("_first.RX_time")).alias("latency_s"),
    )


def with_joint_start(spans: DataFrame, order: list[str], gap: float = 0.0) -> DataFrame:
    """Add ``joint_start``: where the chain of spans begins that a satellite's span belongs to.

    Spans run from ``start_rx_time`` to ``end_rx_time``; one joins the chain when it starts at most
    ``gap`` seconds after the latest end so far.  ``order`` begins with the start and is unique per satellite.
    """
    bucket = time_bucket(F.col("start_rx_time"), DEFAULT_BUCKET_WIDTH)
    ends = running_max(spans, "PRN", order, "end_rx_time", bucket, "_latest", before=True)
    joins = F.col("start_rx_time") - F.col("_latest") <= F.lit(float(gap))
    opened = ends.withColumn("_opens", F.when(~F.coalesce(joins, F.lit(False)), F.col("start_rx_time")))
    return running_max(opened, "PRN", order, "_opens", bucket, "joint_start").drop("_latest", "_opens")


def fleet_attacks(valid: DataFrame) -> DataFrame:
    """Attacks per satellite over the logs of several receivers, and how many receivers each one reached.

    ``valid`` holds valid rows with known receiver times and their ``receiver``.  Episodes of one satellite
    that share an instant, at any receivers, form one attack.  ``receivers_tracking`` counts the receivers with any row
    of the satellite during the attack: each row is matched to the latest attack that began before it.
    """
    rows = valid.where(F.col("PRN").isNotNull())
    series = rows.select("row_id", F.struct("receiver", "PRN").alias("_log"), "RX_time", F.coalesce("spoofed", F.lit(0)).alias("_y"))
    episodes = episode_runs(series, key="_log").groupBy("_log", "_run").agg(
        F.min("row_id").alias("_id"),
        F.min("RX_time").alias("start_rx_time"),
        F.max("RX_time").alias("end_rx_time"),
        F.count(F.lit(1)).alias("_rows"),
    )
    spans = episodes.select("_log.*", "_id", "start_rx_time", "end_rx_time", "_rows")
    attacks = with_joint_start(spans, ["start_rx_time", "_id"]).groupBy("PRN", F.col("joint_start").alias("start_rx_time")).agg(
        F.max("end_rx_time").alias("end_rx_time"),
        F.count(F.lit(1)).alias("episodes"),
        F.sum("_rows").alias("spoofed_rows"),
        F.count_distinct("receiver").alias("receivers_hit"),
    )
    begins = attacks.select("PRN", F.col("start_rx_time").alias("_at"), F.struct("start_rx_time", "end_rx_time").alias("_attack"))
    seen = rows.select("PRN", F.col("RX_time").alias("_at"), "receiver")
    # At one instant the attack's begin (no receiver) sorts before the rows seen.
    timeline = begins.unionByName(seen, allowMissingColumns=True)
    matched = running_max(timeline, "PRN", ["_at", "receiver"], "_attack", time_bucket(F.col("_at"), DEFAULT_BUCKET_WIDTH), "_during")
    tracking = (
        matched.where(F.col("receiver").isNotNull() & (F.col("_at") <= F.col("_during.end_rx_time")))
        .groupBy("PRN", F.col("_during.start_rx_time").alias("start_rx_time"))
        .agg(F.count_distinct("receiver").alias("receivers_tracking"))
    )
    return attacks.join(tracking, ["PRN", "start_rx_time"]).select(
        "PRN", "start_rx_time", "end_rx_time", "episodes", "spoofed_rows", "receivers_hit", "receivers_tracking"
    )


def as_alarms(scored: DataFrame) -> DataFrame:
    """Flagged rows (``PRN, RX_time, p``) as alarms of one instant each, for ``merge_alarms``."""
    at = F.col("RX_time")
    return scored.select("PRN", at.alias("start_rx_time"), at.alias("end_rx_time"), F.lit(1).cast("long").alias("flagged_rows"), F.col("p").alias("max_p"))


def merge_alarms(alarms: DataFrame, gap: float = ALARM_GAP) -> DataFrame:
    """Join a satellite's alarms that are at most ``gap`` seconds apart.  The order they came in makes no difference."""
    totals = [F.max("end_rx_time").alias("end_rx_time"), F.sum("flagged_rows").alias("flagged_rows"), F.max("max_p").alias("max_p")]
    spans = alarms.groupBy("PRN", "start_rx_time").agg(*totals)
    joined = with_joint_start(spans, ["start_rx_time"], gap).groupBy("PRN", "joint_start").agg(*totals)
    return joined.withColumnRenamed("joint_start", "start_rx_time")
