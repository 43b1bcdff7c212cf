"""Mergeable per-key moments: count, mean and sum of squared deviations (M2).

Merging two sets of moments uses the pairwise update of Chan, Golub and
LeVeque (1979), the same rule Spark applies when it combines partial
``stddev_samp`` buffers, so statistics can be kept current batch by batch
without rereading earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_moments(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per non-null key: n, and ``<c>_mean`` and ``<c>_m2`` of each column."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_mean"), (F.var_pop(c) * F.count(F.lit(1))).alias(f"{c}_m2")]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def merge_moments(a: DataFrame, b: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Combine two moment tables key by key (a key missing on one side keeps the other's)."""
    left = a.select(key, *[F.col(x).alias(f"a_{x}") for x in a.columns if x != key])
    right = b.select(key, *[F.col(x).alias(f"b_{x}") for x in b.columns if x != key])
    j = left.join(right, key, "full")
    na = F.coalesce(F.col("a_n"), F.lit(0)).cast("double")
    nb = F.coalesce(F.col("b_n"), F.lit(0)).cast("double")
    n = na + nb
    out = [key, (na + nb).cast("bigint").alias("n")]
    for c in columns:
        ma, mb = F.col(f"a_{c}_mean"), F.col(f"b_{c}_mean")
        qa, qb = F.col(f"a_{c}_m2"), F.col(f"b_{c}_m2")
        delta = mb - ma
        mean = F.when(na == 0, mb).when(nb == 0, ma).otherwise(ma + delta * nb / n)
        m2 = F.when(na == 0, qb).when(nb == 0, qa).otherwise(qa + qb + delta * delta * na * nb / n)
        out += [mean.alias(f"{c}_mean"), m2.alias(f"{c}_m2")]
    return j.select(*out)


def moments_to_statistics(m: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """key, n_rows, ``<c>_prn_mean`` and ``<c>_prn_std`` (sample deviation; null below two rows)."""
    out = [key, F.col("n").alias("n_rows")]
    for c in columns:
        std = F.when(F.col("n") > 1, F.sqrt(F.greatest(F.col(f"{c}_m2"), F.lit(0.0)) / (F.col("n") - 1)))
        out += [F.col(f"{c}_mean").alias(f"{c}_prn_mean"), std.alias(f"{c}_prn_std")]
    return m.select(*out)
