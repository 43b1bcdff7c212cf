"""Writing jobs: the feature job, the text round trip and the incremental store."""

from __future__ import annotations

import os
import tempfile

import pytest
from spoofscan.operators.features import engineer_features
from spoofscan.sources.tables import mark_version, newest_version


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_version_without_a_complete_marker_is_ignored(spark, tmp_path):
    root = str(tmp_path / "table")
    assert newest_version(spark, root) is None
    mark_version(spark, root, 3)
    # A marker that a stopped job began but never finished.
    (tmp_path / "table" / "commits" / "version=4" / "_temporary").mkdir(parents=True)
    assert newest_version(spark, root) == 3
