"""Queries whose results have no single exact SQL form, checked against brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from spoofscan.operators import cleaning
from spoofscan.plans import evaluation_queries, feature_queries


def _rank_ok(values: list[float], q: float, value: float, n: int) -> bool:
    values = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_validate_raw_schema(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = {(r["table_name"], r["column_name"]): r for r in feature_queries.validate_raw_schema(spark, data_dir).collect()}
    assert len(rows) == 25
    assert rows[("rx_obs", "CN0")]["spark_type"] == "string" and rows[("rx_obs", "CN0")]["usable"]
    assert rows[("rx_obs", "spoofed")]["spark_type"] == "int"
    assert ("rx_obs_test", "spoofed") not in rows
    assert all(r["present"] for r in rows.values())


def test_validate_raw_schema_reports_missing(spark, data_root):
    raw = feature_queries.raw_train(spark, os.path.join(data_root, "sf0.001")).drop("TOW").withColumnRenamed("CN0", "cn0")
    rows = {(r[0], r[1]): r for r in cleaning.validate_raw_schema({"logs": raw}, {"logs"})}
    assert rows[("logs", "TOW")][2:] == (False, None, False)
    assert rows[("logs", "CN0")][2] is False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_per_satellite_cells_sum_to_table(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    per = evaluation_queries.per_satellite_holdout_errors(spark, data_dir).agg(*[F.sum(c).alias(c) for c in ["tn", "fp", "fn", "tp"]]).first()
    whole = {r["actual"] * 2 + r["predicted"]: r["rows"] for r in evaluation_queries.confusion_matrix(spark, data_dir).collect()}
    assert (per["tn"], per["fp"], per["fn"], per["tp"]) == (whole[0], whole[1], whole[2], whole[3])
