"""Keyed time-series operators that stay parallel when one key holds most rows.

A constellation has only tens of satellites and one of them may carry a third
of all observations, so a plain ``Window.partitionBy(key)`` would put that
satellite's whole series in one task.  The operators here split every series
into time buckets, do the ordered work inside ``(key, bucket)`` partitions and
stitch the buckets together through small per-bucket summaries:

* ``previous_in_series`` - the preceding row's values (a lag that bridges
  buckets and gaps of any length);
* ``series_statistics`` / ``attach_series_statistics`` - whole-series count,
  mean and sample deviation by partial aggregation, joined back by broadcast
  when the number of keys is proven small;
* ``running_max`` - the largest value so far in a series, also across buckets;
* ``dense_order_ids`` - a global 0..n-1 numbering in (key, order) order,
  computed from per-bucket counts and offsets instead of one global sort task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Width of the time buckets that split a series, in units of the order column.
DEFAULT_BUCKET_WIDTH = 60.0

# Largest per-key summary table (rows) joined back by broadcast, about 10 MB
# of summaries; beyond it the join shuffles and adaptive execution splits
# skewed partitions.
BROADCAST_KEY_LIMIT = 100_000


# Rows without a receiver time (time 0) that share a bucket.
UNTIMED_ROWS = 1_000_000

# Dense numbering sums the counts of 2 ** 12 neighbouring buckets first.
BUCKET_GROUP_BITS = 12

# Distance of the time buckets from 0, which leaves room for the buckets of rows without a time.
_TIMED_FROM = float(1 << 40)


def time_bucket(order_value: Column, width: float, row_id: Column | None = None, untimed_rows: int = UNTIMED_ROWS) -> Column:
    """Monotone bucket number of an order value (infinities map to the extreme buckets).

    A missing receiver time reads as 0, so any share of a series may sit at that one instant.  With
    ``row_id``, which must be the next order column, those rows are split by ranges of ``untimed_rows`` ids.
    """
    scaled = order_value / F.lit(float(width))
    if row_id is None:
        return F.floor(scaled).cast("bigint")
    timed = F.floor(scaled + F.signum(order_value) * F.lit(_TIMED_FROM))
    return F.when(order_value == 0, F.floor(row_id / F.lit(untimed_rows))).otherwise(timed).cast("bigint")


def previous_in_series(
    df: DataFrame,
    key: str,
    order: list[str],
    values: list[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` for each value: its value on the preceding row of the key's series.

    The series of a key is its rows sorted by ``order`` (which must be unique
    within a key).  The first row of a series and rows with a null key get
    nulls.  ``bucket`` must be a monotone function of the first order column.

    Plan: one shuffle on (key, bucket) serves both the in-bucket lag and the
    join with the per-bucket carry-in rows; the carry-in table has one row per
    non-empty bucket.
    """
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    data = df.withColumn("_bucket", bucket)

    tails = (
        data.where(F.col(key).isNotNull())
        .groupBy(key, "_bucket")
        .agg(F.max(F.struct(*[F.col(o) for o in order], packed.alias("_vals"))).alias("_tail"))
    )
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    carry = tails.select(
        key, "_bucket", F.lag(F.col("_tail._vals")).over(by_bucket).alias("_carry")
    )

    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    joined = data.join(carry, [key, "_bucket"], "left")
    prev = F.coalesce(F.lag(packed).over(in_bucket), F.col("_carry"))
    out = joined.withColumn("_prev", F.when(F.col(key).isNotNull(), prev))
    out = out.withColumns({prefix + v: F.col("_prev")[v] for v in values})
    return out.drop("_bucket", "_carry", "_prev")


def running_max(df: DataFrame, key: str, order: list[str], value: str, bucket: Column, name: str, before: bool = False) -> DataFrame:
    """Add ``name``: the largest ``value`` on the key's rows up to this one (``before``: only the rows before it).

    ``order`` must be unique among the rows that hold a value, and ``bucket`` a monotone function of its first
    column.  Each bucket takes the maximum of the earlier ones from a table with one row per bucket.
    """
    data = df.withColumn("_bucket", bucket)
    tops = data.groupBy(key, "_bucket").agg(F.max(value).alias("_top"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(key, "_bucket", F.max("_top").over(earlier).alias("_carry"))
    here = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    joined = data.join(carry, [key, "_bucket"])
    return joined.withColumn(name, F.greatest(F.max(value).over(here), F.col("_carry"))).drop("_bucket", "_carry")


def series_statistics(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per non-null key: n_rows, and mean and sample deviation of each column.

    A plain grouped aggregation: Spark combines partial sums map-side, so a
    hot key costs no more than any other.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs.append(F.avg(c).alias(f"{c}_prn_mean"))
        aggs.append(F.stddev_samp(c).alias(f"{c}_prn_std"))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def join_small_by_key(big: DataFrame, small: DataFrame, key: str | list[str], limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Left-join a per-key summary onto a large table, broadcasting it when proven small.

    The summary is persisted and counted first, so the broadcast decision
    rests on its actual size.  Beyond ``limit`` rows the join is left to a
    shuffle, with adaptive execution splitting skewed keys.
    """
    small = small.persist()
    if small.count() <= limit:
        small = F.broadcast(small)
    return big.join(small, key, "left")


def attach_series_statistics(
    df: DataFrame, key: str, columns: list[str], limit: int = BROADCAST_KEY_LIMIT, source: DataFrame | None = None
) -> DataFrame:
    """Add whole-series n_rows, mean and sample deviation columns to every row (null for a null key).

    They are computed from ``source``, by default ``df`` itself.
    """
    stats = series_statistics(df if source is None else source, key, columns)
    return join_small_by_key(df, stats, key, limit)


def _sum_before(order: WindowSpec) -> Column:
    """Sum of ``_n`` over the rows before this one."""
    return F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def dense_order_ids(
    df: DataFrame,
    key: str,
    order: list[str],
    bucket: Column,
    id_column: str = "Id",
) -> DataFrame:
    """Number rows 0..n-1 by (key ascending with nulls last, then ``order``).

    Rows are counted per (key, bucket).  Prefix sums over keys, over groups of neighbouring buckets and
    within each group turn the counts into starting offsets; each row's id is its bucket's offset
    plus its rank inside the bucket.  No step puts all rows or all buckets in one task, and
    the result does not depend on partitioning or file layout.
    """
    data = df.withColumn("_bucket", bucket)
    counts = data.groupBy(F.col(key).alias("_okey"), F.col("_bucket").alias("_obucket")).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counts.withColumn("_group", F.shiftright("_obucket", BUCKET_GROUP_BITS))
    groups = grouped.groupBy("_okey", "_group").agg(F.sum("_n").alias("_n"))
    # One row per key.
    keys = groups.groupBy("_okey").agg(F.sum("_n").alias("_n")).select("_okey", _sum_before(Window.orderBy(F.col("_okey").asc_nulls_last())).alias("_key_start"))
    groups = groups.select("_okey", "_group", _sum_before(Window.partitionBy("_okey").orderBy("_group")).alias("_group_start"))
    starts = groups.alias("g").join(keys.alias("k"), F.col("g._okey").eqNullSafe(F.col("k._okey"))).select("g._okey", "_group", (F.col("_key_start") + F.col("_group_start")).alias("_start"))
    within = grouped.withColumn("_within", _sum_before(Window.partitionBy("_okey", "_group").orderBy("_obucket")))
    same_group = F.col("w._okey").eqNullSafe(F.col("s._okey")) & (F.col("w._group") == F.col("s._group"))
    offsets = within.alias("w").join(starts.alias("s"), same_group).select("w._okey", "_obucket", (F.col("_start") + F.col("_within")).alias("_offset"))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    on = F.col(key).eqNullSafe(F.col("_okey")) & (F.col("_bucket") == F.col("_obucket"))
    numbered = data.join(offsets, on).withColumn(
        id_column, (F.col("_offset") + F.row_number().over(in_bucket) - 1).cast("bigint")
    )
    return numbered.drop("_bucket", "_okey", "_obucket", "_offset")
