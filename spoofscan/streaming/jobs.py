"""Structured Streaming jobs over raw observation files arriving in a folder.

Every job reads the folder with a declared schema, keeps its progress in a
checkpoint folder and writes through an exactly-once sink, so a restart after
a stop resumes with no row lost or counted twice.  ``run`` processes what is
available and returns (``Trigger.AvailableNow``); a long-running deployment
starts the same queries with a processing-time trigger instead.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spoofscan.operators import attacks, cleaning, features
from spoofscan.operators.timeseries import BROADCAST_KEY_LIMIT, DEFAULT_BUCKET_WIDTH
from spoofscan.plans.jobs import FeatureStore
from spoofscan.streaming.sinks import VersionedTable

# Lateness allowance of event-time windows, in seconds.
LATENESS_SECONDS = 600


def read_stream(
    spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """A streaming DataFrame over files arriving in ``source`` (declared schema, no inference)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(source)


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def _writer(df: DataFrame, checkpoint: str):
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)


# --- ingest ----------------------------------------------------------------------------


def ingest(stream: DataFrame, target: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Append typed rows to ``target`` and unreadable values to ``quarantine``.

    Each micro-batch writes both tables under its batch id with overwrite, so
    a replayed batch replaces its own earlier attempt instead of adding to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        cleaning.coerce_numeric(batch).write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))
        cleaning.quarantine_unparsable(batch).write.mode("overwrite").parquet(
            os.path.join(quarantine, f"batch={batch_id}")
        )
        batch.unpersist()

    return _writer(stream, checkpoint).foreachBatch(write).start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written batch by batch (partition column ``batch`` dropped)."""
    return spark.read.parquet(path).drop("batch")


# --- running filter totals ------------------------------------------------------------------


def filter_totals(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Keep rows received, dropped as dead epochs and kept; the totals live in streaming state."""
    valid = cleaning.raw_valid_condition(stream)
    counts = stream.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(~valid).alias("rows_dropped"))
    table = VersionedTable(stream.sparkSession, target)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not table.committed(batch_id):
            table.commit(batch_id, {"data": cleaning.audit_from_counts(batch).coalesce(1)})

    return _writer(counts, checkpoint).outputMode("complete").foreachBatch(write).start()


# --- per-satellite statistics ------------------------------------------------------------------


def satellite_statistics(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Per-satellite counts, means and sample deviations, updated in place as rows arrive.

    Streaming state holds one partial aggregate per satellite; each batch's
    updated satellites replace their rows in the table.
    """
    valid = cleaning.valid_observations(stream)
    stats = features.satellite_statistics(valid)
    table = VersionedTable(stream.sparkSession, target)

    def write(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        current = table.read()
        updated = batch.persist()
        merged = updated if current is None else current.join(updated.select("PRN"), "PRN", "left_anti").unionByName(updated)
        table.commit(batch_id, {"data": merged})
        updated.unpersist()

    return _writer(stats, checkpoint).outputMode("update").foreachBatch(write).start()


# --- event-time counts per minute -------------------------------------------------------------


def spoof_counts_by_minute(stream: DataFrame, target: str, checkpoint: str, lateness: int = LATENESS_SECONDS) -> StreamingQuery:
    """Valid and spoofed rows per one-minute event-time window, with a lateness allowance.

    The event time is the session second ``time``; the watermark lets rows
    up to ``lateness`` seconds behind the newest event time still count.
    The table keeps two parts: ``data``, every minute's current counts
    (upserted each batch), and ``emitted``, the minutes whose end the newest
    event time has passed by the allowance, each appended once with its final
    counts.
    """
    valid = cleaning.valid_observations(stream)
    label = F.coalesce(F.col("spoofed"), F.lit(0))
    timed = valid.withColumn("event_time", F.timestamp_seconds(F.coalesce(F.col("time"), F.lit(0))))
    counts = (
        timed.withWatermark("event_time", f"{int(lateness)} seconds")
        .groupBy(F.window("event_time", "1 minute"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(label == 1).alias("spoofed"))
        .select(
            F.floor(F.unix_seconds(F.col("window.start")) / 60).cast("bigint").alias("minute"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col("spoofed").cast("bigint").alias("spoofed"),
        )
    )
    table = VersionedTable(stream.sparkSession, target)
    closing_minutes = 1 + math.ceil(lateness / 60)

    def write(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        current, emitted = table.read(), table.read("emitted")
        updated = batch.persist()
        merged = updated if current is None else current.join(updated.select("minute"), "minute", "left_anti").unionByName(updated)
        merged = merged.persist()
        newest = merged.agg(F.max("minute")).first()[0]
        closed = merged.where(F.col("minute") + closing_minutes <= F.lit(newest if newest is not None else -(2**62)))
        fresh = closed if emitted is None else closed.join(emitted.select("minute"), "minute", "left_anti")
        table.commit(batch_id, {"data": merged, "emitted": fresh if emitted is None else emitted.unionByName(fresh)})
        merged.unpersist()
        updated.unpersist()

    return _writer(counts, checkpoint).outputMode("update").foreachBatch(write).start()


# --- the engineered table and the range-Doppler residual ---------------------------------------------


def feature_store_upserts(stream: DataFrame, store: FeatureStore, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch into a ``FeatureStore``; the store's version is the batch id.

    A replayed batch id that is already committed is skipped, one that is not
    rewrites its own version folders, so no row is lost or counted twice.  A
    late row recomputes the rows after it in its satellite's series; whole-series
    statistics merge the batch's moments.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        version = store.version()
        if version is not None and version >= batch_id:
            return
        if version is None:
            store.initialise(batch, version=batch_id)
        else:
            store.merge(batch, version=batch_id)

    return _writer(stream, checkpoint).foreachBatch(write).start()


def engineered_upserts(stream: DataFrame, store_root: str, checkpoint: str, limit: int = BROADCAST_KEY_LIMIT) -> StreamingQuery:
    """Keep the full engineered table current; read it with ``FeatureStore(...).engineered()``."""
    return feature_store_upserts(stream, FeatureStore(stream.sparkSession, store_root, limit=limit), checkpoint)


def range_doppler_upserts(
    stream: DataFrame, target: str, checkpoint: str, bucket_width: float = DEFAULT_BUCKET_WIDTH, limit: int = BROADCAST_KEY_LIMIT
) -> StreamingQuery:
    """Keep (row_id -> pseudo_rate, doppler_velocity, residual_PD) current; read it with ``read_residuals``."""
    store = FeatureStore(stream.sparkSession, target, bucket_width, limit)
    return feature_store_upserts(stream, store, checkpoint)


def read_residuals(spark: SparkSession, target: str) -> DataFrame:
    rows = FeatureStore(spark, target).rows()
    return rows.select("row_id", "PRN", "RX_time", "pseudo_rate", "doppler_velocity", "residual_PD")


# --- alarms -------------------------------------------------------------------------------------------


def attack_alarms(
    scores: DataFrame,
    observations: DataFrame,
    target: str,
    checkpoint: str,
    threshold: float = attacks.ALARM_THRESHOLD,
    gap: float = attacks.ALARM_GAP,
) -> StreamingQuery:
    """Keep one row per spoofing alarm and satellite current while scores (``row_id, p``) arrive.

    ``observations`` is the raw log that gives each scored row its satellite and receiver time; rows without
    either raise no alarm.  Every batch joins its flagged rows into the stored alarms, so a late row starts, extends or
    connects alarms however late it is.  Only the part of the log around the batch's row ids is read.
    """
    table = VersionedTable(scores.sparkSession, target)
    located = cleaning.coerce_numeric(observations.where(F.col("PRN").isNotNull() & cleaning.has_known_time(observations)))

    def write(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        flagged = batch.where(attacks.flagged(threshold)).select("row_id", "p").persist()
        low, high = flagged.agg(F.min("row_id"), F.max("row_id")).first()
        near = located.where(F.col("row_id").between(F.lit(low), F.lit(high)))
        alarms, current = attacks.as_alarms(near.join(flagged, "row_id")), table.read()
        alarms = alarms if current is None else current.unionByName(alarms)
        table.commit(batch_id, {"data": attacks.merge_alarms(alarms, gap)})
        flagged.unpersist()

    return _writer(scores, checkpoint).foreachBatch(write).start()


# --- scoring ------------------------------------------------------------------------------------------


def score_stream(engineered_stream: DataFrame, detector, target: str, checkpoint: str, threshold: float | None = None) -> StreamingQuery:
    """Score engineered rows as they arrive with a loaded bundle; append decisions to ``target``.

    The model's ``transform`` is map-only, so the stream needs no state; the
    file sink's commit log makes the appends exactly-once.
    """
    from spoofscan.plans.training import probabilities

    t = detector.threshold if threshold is None else float(threshold)
    scored = probabilities(detector, engineered_stream, ["row_id"])
    decisions = scored.select("row_id", "p", (F.col("p") >= F.lit(t)).cast("int").alias("spoofed"))
    return _writer(decisions, checkpoint).format("parquet").option("path", target).outputMode("append").start()
