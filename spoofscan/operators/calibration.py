"""Calibrated probabilities: the least-squares non-decreasing fit of 0/1 labels to scores (isotonic regression).

The fit is a table of steps ``from_p, p_calibrated``: a score takes the value of the last step
at or below it.  It can be stored and applied to later scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoofscan.operators.timeseries import running_max, time_bucket

# Width of the score ranges that share a task where steps are looked up.
SCORE_STEP = 1.0 / 65536


def score_bucket(column: str) -> Column:
    """Monotone bucket of a score.  Scores outside 0 to 1 stay in order, but share the outermost buckets."""
    return time_bucket(F.least(F.greatest(F.col(column), F.lit(-SCORE_STEP)), F.lit(1.0)), SCORE_STEP)


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Steps of the isotonic fit of ``spoofed`` (1 or not) to ``p``; missing and NaN scores are left out.

    Equal scores are counted together first.  Neighbouring blocks whose averages fall are then pooled, in each range
    of scores alone and at last over the blocks that remain.  These have rising averages of whole numbers,
    so there are far fewer of them than scores (at most about n^(2/3) for n rows).  The first step begins at minus
    infinity; an empty table gives no steps.
    """

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: list[tuple[float, int, int]] = []
        for batch in batches:
            for start, rows, hits in zip(batch["from_p"].tolist(), batch["rows"].tolist(), batch["hits"].tolist()):
                while blocks and blocks[-1][2] * rows >= hits * blocks[-1][1]:
                    start, more_rows, more_hits = blocks.pop()
                    rows, hits = rows + more_rows, hits + more_hits
                blocks.append((start, rows, hits))
        yield pd.DataFrame(blocks, columns=["from_p", "rows", "hits"])

    def pool_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in pool(batches):
            blocks.loc[blocks.index == 0, "from_p"] = float("-inf")
            yield blocks

    schema = "from_p double, rows long, hits long"
    usable = scores.where(F.col("p").isNotNull() & ~F.isnan("p"))
    counted = usable.groupBy(F.col("p").alias("from_p")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("spoofed") == 1).alias("hits"))
    ranges = counted.repartitionByRange("from_p").sortWithinPartitions("from_p").mapInPandas(pool, schema)
    blocks = ranges.repartition(1).sortWithinPartitions("from_p").mapInPandas(pool_all, schema)
    return blocks.select("from_p", (F.col("hits") / F.col("rows")).alias("p_calibrated"))


def calibrated(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``p_calibrated`` to scored rows; NaN and null get null.

    Steps are looked up once per distinct score, so a score that many rows share costs no more than another.
    """
    values = scores.where(F.col("p").isNotNull() & ~F.isnan("p")).select(F.col("p").alias("_p"), F.lit(None).cast("double").alias("_c")).distinct()
    known = steps.select(F.col("from_p").alias("_p"), F.col("p_calibrated").alias("_c"))
    points = values.unionByName(known).groupBy("_p").agg(F.max("_c").alias("_c")).withColumn("_all", F.lit(0))
    # The steps rise, so the value of the last step is also the largest so far.
    found = running_max(points, "_all", ["_p"], "_c", score_bucket("_p"), "p_calibrated")
    table = found.select("_p", "p_calibrated")
    return scores.join(table, F.col("p") == F.col("_p"), "left").drop("_p")
