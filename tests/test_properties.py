"""Laws the operators keep whatever the data layout: skew-safe lags equal a plain
window, numbering is dense, splits are exact and reproducible."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spoofscan.operators import reports
from spoofscan.operators.timeseries import dense_order_ids, previous_in_series, time_bucket
from spoofscan.plans import feature_queries as fq


@pytest.fixture(scope="module")
def hot_key(spark):
    """One satellite holds most rows, spread over many buckets with gaps and repeated times."""
    rows = []
    for i in range(3000):
        key = "H" if i % 10 else f"K{i % 7}"
        t = float((i * 7919) % 2500) / 3.0
        if i % 13 == 0:
            t = float(int(t))
        rows.append((i, key if i % 97 else None, t, float(i % 17), float((i * 31) % 101)))
    return spark.createDataFrame(rows, "row_id bigint, PRN string, RX_time double, a double, b double").repartition(5)


@pytest.mark.parametrize("width", [0.5, 7.0, 1000.0])
def test_bucketed_lag_equals_plain_window(hot_key, width):
    got = previous_in_series(hot_key, "PRN", ["RX_time", "row_id"], ["a", "b"], time_bucket(F.col("RX_time"), width))
    w = Window.partitionBy("PRN").orderBy("RX_time", "row_id")
    want = hot_key.select(
        "row_id",
        F.when(F.col("PRN").isNotNull(), F.lag("a").over(w)).alias("prev_a"),
        F.when(F.col("PRN").isNotNull(), F.lag("b").over(w)).alias("prev_b"),
    )
    a = sorted(tuple(r) for r in got.select("row_id", "prev_a", "prev_b").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b


@pytest.mark.parametrize("width", [0.5, 50.0])
def test_dense_ids_follow_order(hot_key, width):
    got = dense_order_ids(hot_key, "PRN", ["RX_time", "row_id"], time_bucket(F.col("RX_time"), width))
    ids = got.select("Id", "row_id").collect()
    assert sorted(r["Id"] for r in ids) == list(range(hot_key.count()))
    order = Window.orderBy(F.col("PRN").asc_nulls_last(), "RX_time", "row_id")
    want = {r["row_id"]: r["Id"] for r in hot_key.select("row_id", (F.row_number().over(order) - 1).alias("Id")).collect()}
    assert {r["row_id"]: r["Id"] for r in ids} == want


def test_rows_without_a_time_are_split_by_id(hot_key):
    """Half of the rows lose their receiver time: no bucket holds them all, and order and lags stay the same."""
    untimed = hot_key.withColumn("RX_time", F.when(F.col("row_id") % 2 == 0, 0.0).otherwise(F.col("RX_time") - 100))
    bucket = time_bucket(F.col("RX_time"), 7.0, F.col("row_id"), untimed_rows=100)
    assert untimed.groupBy("PRN", bucket).count().agg(F.max("count")).first()[0] <= 100
    w = Window.partitionBy("PRN").orderBy("RX_time", "row_id")
    want = untimed.select("row_id", F.when(F.col("PRN").isNotNull(), F.lag("b").over(w)).alias("prev_b"))
    got = previous_in_series(untimed, "PRN", ["RX_time", "row_id"], ["b"], bucket).select("row_id", "prev_b")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    ids = dense_order_ids(untimed, "PRN", ["RX_time", "row_id"], bucket).orderBy("Id").select("row_id").collect()
    assert ids == untimed.orderBy(F.col("PRN").asc_nulls_last(), "RX_time", "row_id").select("row_id").collect()


def test_deltas_sum_to_last_minus_first(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    eng = fq.engineered_train(spark, data_dir)
    raw_prn = fq.valid_train(spark, data_dir).select("row_id", F.col("PRN").alias("raw_prn"))
    per = (
        eng.join(raw_prn, "row_id")
        .where(F.col("raw_prn").isNotNull())
        .groupBy("raw_prn")
        .agg(
            F.sum("pseudo_delta").alias("s"),
            F.max_by("Pseudorange_m", F.struct("RX_time", "row_id")).alias("last"),
            F.min_by("Pseudorange_m", F.struct("RX_time", "row_id")).alias("first"),
        )
        .collect()
    )
    for r in per:
        assert r["s"] == pytest.approx(r["last"] - r["first"], rel=1e-9, abs=1e-6)


def test_zscores_sum_to_zero(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    sums = fq.engineered_train(spark, data_dir).where(F.col("PRN") != "0").groupBy("PRN").agg(F.sum("cn0_zscore").alias("s")).collect()
    assert all(abs(r["s"]) < 1e-6 for r in sums)


def test_episode_rows_cover_spoofed_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    valid = fq.valid_train(spark, data_dir)
    episodes = reports.spoof_episodes(valid)
    total = episodes.agg(F.sum("rows")).first()[0]
    spoofed = valid.where(F.col("PRN").isNotNull() & (F.coalesce(F.col("spoofed"), F.lit(0)) == 1)).count()
    assert total == spoofed
