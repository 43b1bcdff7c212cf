"""The command-line feature job writes each input's table and skips a missing one."""

from __future__ import annotations

import os
import tempfile

from spoofscan.__main__ import main
from spoofscan.operators import cleaning


def test_features_command(spark, data_root, capsys):
    data_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    missing = os.path.join(out, "absent.parquet")
    assert main(["--shuffle-partitions", "8", "features", "--train", os.path.join(data_dir, "rx_obs.parquet"), "--test", missing, "--out", out]) == 0
    printed = capsys.readouterr().out
    assert "train" in printed and "false" in printed
    engineered = spark.read.parquet(os.path.join(out, "train_engineered"))
    kept = cleaning.filter_audit(spark.read.parquet(os.path.join(data_dir, "rx_obs.parquet"))).first()["rows_kept"]
    assert engineered.count() == kept and str(kept) in printed
    assert not os.path.exists(os.path.join(out, "test_engineered"))
