"""Exactly-once table sinks for ``foreachBatch``.

A micro-batch may be replayed after a failure with the same batch id.  A
``VersionedTable`` therefore writes each batch's result as a new version
folder and then adds a small marker for it; a batch whose id is not above the
highest marked version has already been committed and is skipped.  Markers are
never rewritten, so readers always see a complete version.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spoofscan.sources.tables import mark_version, newest_version


@dataclass
class VersionedTable:
    spark: SparkSession
    root: str

    def _dir(self, version: int) -> str:
        return os.path.join(self.root, f"v{version:09d}")

    def version(self) -> int | None:
        return newest_version(self.spark, self.root)

    def committed(self, batch_id: int) -> bool:
        v = self.version()
        return v is not None and v >= batch_id

    def read(self, part: str = "data") -> DataFrame | None:
        v = self.version()
        if v is None:
            return None
        return self.spark.read.parquet(os.path.join(self._dir(v), part))

    def commit(self, batch_id: int, parts: dict[str, DataFrame]) -> None:
        """Write every part of version ``batch_id``, then mark it complete."""
        target = self._dir(batch_id)
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(os.path.join(target, name))
        mark_version(self.spark, self.root, int(batch_id))
