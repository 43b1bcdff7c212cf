"""Slow range drags seen by a fleet of receivers, without a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoofscan.operators.features import L1_WAVELENGTH_M

MINUTE = 60


def median_of_others(rows: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the median of the group's other non-null values, null where there are none.

    Leaving one row out moves the median by one rank at most, so the three middle values of the
    sorted group serve all of its rows.
    """
    everyone = Window.partitionBy(*group)
    ranked = rows.withColumns(
        {
            "_rank": F.row_number().over(everyone.orderBy(F.col(value).asc_nulls_last())),
            "_mid": F.floor(F.count(value).over(everyone) / 2),
            "_others": F.count(value).over(everyone) - F.col(value).isNotNull().cast("int"),
        }
    )
    middle = {f"_at{j}": F.max(F.when(F.col("_rank") == F.col("_mid") + j, F.col(value))).over(everyone) for j in range(3)}

    def at(position: Column) -> Column:
        left_out = F.col(value).isNotNull() & (F.col("_rank") <= position)
        offset = position + left_out.cast("int") - F.col("_mid")
        return F.when(offset == 0, F.col("_at0")).when(offset == 1, F.col("_at1")).when(offset == 2, F.col("_at2"))

    median = (at(F.floor((F.col("_others") + 1) / 2)) + at(F.floor((F.col("_others") + 2) / 2))) / 2
    return ranked.withColumns(middle).withColumn(name, median).drop("_rank", "_mid", "_others", *middle)


def range_drifts(valid: DataFrame) -> DataFrame:
    """Per receiver, satellite and minute: how fast range and carrier phase part, here and at the other receivers.

    Range and phase of an authentic signal move together, so their offset stays level; a spoofer that drags the range
    tilts it.  ``valid`` holds valid rows with a satellite id and finite time, range and phase.  ``drift`` (m/s) compares
    the median offset with that of the series' last minute with rows, and is null for the first.
    """
    offset = F.col("Pseudorange_m") + F.lit(L1_WAVELENGTH_M) * F.col("Carrier_phase")
    minutes = valid.groupBy("receiver", "PRN", F.floor(F.col("RX_time") / MINUTE).alias("minute")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("spoofed") == 1).alias("spoofed"), F.median(offset).alias("_level")
    )
    series = Window.partitionBy("receiver", "PRN").orderBy("minute")
    seconds = MINUTE * (F.col("minute") - F.lag("minute").over(series))
    drifts = minutes.withColumn("drift", (F.col("_level") - F.lag("_level").over(series)) / seconds).drop("_level")
    return median_of_others(drifts, ["PRN", "minute"], "drift", "fleet_drift")
