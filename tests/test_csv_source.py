"""Raw CSV logs: text is read leniently, missing tokens become null and rows are
numbered in file order even when Spark schedules the larger file first."""

from __future__ import annotations

import os
import tempfile

from spoofscan.operators import features
from spoofscan.sources.csv_logs import read_observation_csv
from spoofscan.sources.tables import with_file_order_ids

HEADER = "time,PRN,Carrier_Doppler_hz,Pseudorange_m,RX_time,TOW,Carrier_phase,EC,LC,PC,PIP,PQP,CN0,spoofed"


def _write(path: str, lines: list[str]) -> None:
    with open(path, "w") as f:
        f.write(HEADER + "\n" + "\n".join(lines) + "\n")


def test_rows_numbered_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up observations; the first file is small and the second large, so
    # Spark reads them in the opposite order.
    _write(os.path.join(folder, "a.csv"), ["0,G2,100,1000,10,9.5,5,4,2,12,3,4,40,0", "1,G2,110,960,12,11.5,2,4,2,12,-6,8,42,0"])
    _write(
        os.path.join(folder, "b.csv"),
        [f"{2 + i},G2,90,{950 - i},{13 + i},{12.5 + i},9,4,2,12,3,4,44,1" for i in range(500)],
    )
    df = read_observation_csv(spark, folder)
    rows = {r["row_id"]: r for r in df.collect()}
    assert sorted(rows) == list(range(502))
    assert rows[0]["time"] == 0 and rows[1]["time"] == 1 and rows[2]["time"] == 2 and rows[501]["time"] == 501


def test_missing_tokens_and_junk(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(
        os.path.join(folder, "log.csv"),
        [
            "0,NA,100,1000,10,9.5,5,4,2,12,3,4,40,0",
            "1,G2,abc,960,12,11.5,2,4,2,12,-6,8, 42 ,null",
            "2,G2,90,950,12,11,9,4,0,12,3,4,NaN,1",
        ],
    )
    df = read_observation_csv(spark, folder)
    rows = {r["row_id"]: r for r in df.collect()}
    assert rows[0]["PRN"] is None and rows[1]["spoofed"] is None
    engineered = {r["row_id"]: r for r in features.engineer_features(df).collect()}
    assert sorted(engineered) == [0, 1]
    assert engineered[0]["PRN"] == "0" and engineered[1]["Carrier_Doppler_hz"] == 0.0 and engineered[1]["CN0"] == 42.0


def test_numeric_satellite_ids_sort_as_numbers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(
        os.path.join(folder, "log.csv"),
        ["0,10,100,1000,10,9.5,5,4,2,12,3,4,40,0", "1,2,100,1000,10,9.5,5,4,2,12,3,4,40,0"],
    )
    from pyspark.sql import functions as F

    from spoofscan.operators.timeseries import dense_order_ids, time_bucket

    df = read_observation_csv(spark, folder, prn_type="bigint")
    ids = dense_order_ids(df, "PRN", ["RX_time", "row_id"], time_bucket(F.col("RX_time").cast("double"), 60.0))
    assert {r["PRN"]: r["Id"] for r in ids.collect()} == {2: 0, 10: 1}


def test_numbering_rows_does_not_shuffle_them(spark, tmp_path):
    path = str(tmp_path / "log")
    spark.range(40).selectExpr("id AS x").repartition(3).write.option("header", True).csv(path)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = with_file_order_ids(spark.read.option("header", True).csv(path))
        assert sorted(r["row_id"] for r in numbered.collect()) == list(range(40))
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
