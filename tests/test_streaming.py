"""Streaming jobs end with the same tables as the batch queries, however the rows
arrive, and a restarted job neither loses nor repeats rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from spoofscan.operators import cleaning, features
from spoofscan.plans import feature_queries as fq
from spoofscan.streaming import jobs as sj
from spoofscan.streaming.sinks import VersionedTable


def arrive(raw, folder: str, pieces: int) -> None:
    """Write the table into ``folder`` as ``pieces`` files in row_id order."""
    bounds = raw.agg(F.min("row_id"), F.max("row_id")).first()
    lo, hi = bounds[0], bounds[1]
    width = (hi - lo) // pieces + 1
    for i in range(pieces):
        raw.where(F.floor((F.col("row_id") - lo) / width) == i).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return fq.raw_train(spark, os.path.join(data_root, "odd")).persist()


def folders():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return tuple(os.path.join(root, n) for n in ("source", "target", "checkpoint", "extra"))


@pytest.mark.parametrize("pieces", [1, 3])
def test_ingest_and_quarantine(spark, raw, pieces):
    source, target, checkpoint, quarantine = folders()
    arrive(raw, source, pieces)
    sj.run(sj.ingest(sj.read_stream(spark, source, raw.schema, 1), target, quarantine, checkpoint))
    assert_same(sj.read_batches(spark, target), cleaning.coerce_numeric(raw).toPandas())
    assert_same(sj.read_batches(spark, quarantine), cleaning.quarantine_unparsable(raw).toPandas())


def test_restart_resumes_without_repeats(spark, raw):
    source, target, checkpoint, _ = folders()
    first = raw.where(F.col("row_id") < 5000)
    arrive(first, source, 2)
    sj.run(sj.filter_totals(sj.read_stream(spark, source, raw.schema, 1), target, checkpoint))
    arrive(raw.where(F.col("row_id") >= 5000), source, 2)
    sj.run(sj.filter_totals(sj.read_stream(spark, source, raw.schema, 1), target, checkpoint))
    assert_same(VersionedTable(spark, target).read(), cleaning.filter_audit(raw).toPandas())


def test_satellite_statistics(spark, raw):
    source, target, checkpoint, _ = folders()
    arrive(raw, source, 3)
    sj.run(sj.satellite_statistics(sj.read_stream(spark, source, raw.schema, 1), target, checkpoint))
    assert_same(VersionedTable(spark, target).read(), features.satellite_statistics(cleaning.valid_observations(raw)).toPandas())


def test_minute_counts(spark, raw):
    """Rows within the lateness allowance always count; rows further behind may be dropped."""
    from pyspark.sql import Window

    from spoofscan.operators import reports

    source, target, checkpoint, _ = folders()
    arrive(raw, source, 3)
    sj.run(sj.spoof_counts_by_minute(sj.read_stream(spark, source, raw.schema, 1), target, checkpoint))
    got = {r["minute"]: (r["rows"], r["spoofed"]) for r in VersionedTable(spark, target).read().collect()}

    valid = cleaning.valid_observations(raw).withColumn("t", F.coalesce(F.col("time"), F.lit(0)))
    earlier = Window.orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    must = valid.withColumn("newest", F.max("t").over(earlier)).where(
        F.col("newest").isNull() | (F.col("t") >= F.col("newest") - sj.LATENESS_SECONDS)
    )
    upper = {r["minute"]: (r["rows"], r["spoofed"]) for r in reports.timeline_by_minute(valid).collect()}
    lower = {r["minute"]: (r["rows"], r["spoofed"]) for r in reports.timeline_by_minute(must).collect()}
    for minute, (rows, spoofed) in lower.items():
        assert got[minute][0] >= rows and got[minute][1] >= spoofed
    for minute, (rows, spoofed) in got.items():
        assert rows <= upper[minute][0] and spoofed <= upper[minute][1]


def test_minute_counts_without_late_rows(spark, data_root):
    from spoofscan.operators import reports

    raw = fq.raw_train(spark, os.path.join(data_root, "sf0.01"))
    source, target, checkpoint, _ = folders()
    arrive(raw, source, 4)
    sj.run(sj.spoof_counts_by_minute(sj.read_stream(spark, source, raw.schema, 1), target, checkpoint))
    want = reports.timeline_by_minute(cleaning.valid_observations(raw)).drop("satellites_spoofed")
    assert_same(VersionedTable(spark, target).read(), want.toPandas())
    # Emitted minutes are closed ones, each once, with their final counts.
    emitted = VersionedTable(spark, target).read("emitted").toPandas()
    final = want.toPandas().set_index("minute")
    assert emitted.minute.is_unique and len(emitted) > 0
    assert emitted.minute.max() + 11 <= final.index.max()
    for r in emitted.itertuples(index=False):
        assert (r.rows, r.spoofed) == (final.loc[r.minute, "rows"], final.loc[r.minute, "spoofed"])


@pytest.mark.parametrize("pieces", [2, 5])
def test_residual_upserts(spark, raw, pieces):
    source, target, checkpoint, _ = folders()
    arrive(raw, source, pieces)
    sj.run(sj.range_doppler_upserts(sj.read_stream(spark, source, raw.schema, 1), target, checkpoint))
    assert_same(sj.read_residuals(spark, target), features.range_doppler(cleaning.valid_observations(raw)).toPandas())
