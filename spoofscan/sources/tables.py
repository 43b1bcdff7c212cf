"""Reading observation tables and the shared work folder.

Inputs are Parquet tables named ``<name>.parquet`` inside a data folder, or
headed CSV files.  Paths always come from the caller.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoofscan.functions.numbers import MEASUREMENT_COLUMNS

# Columns the feature job needs in every raw observation table.
REQUIRED_RAW_COLUMNS = ["PRN"] + MEASUREMENT_COLUMNS
LABEL_COLUMN = "spoofed"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


class MissingColumnsError(ValueError):
    """A raw observation input lacks columns the feature job needs."""


def require_columns(df: DataFrame, columns: list[str], table_name: str = "input") -> None:
    """Stop before any work when a required column is missing, naming it.

    Names are compared exactly (case matters).  Only the schema is read.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table_name} lacks required column(s): {', '.join(missing)}")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stage outputs and model bundles of the jobs go below it, so that any
    executor (and a restarted driver) can read them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
        root = os.path.dirname(checkpoint_dir) if checkpoint_dir else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stage outputs and checkpoints"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared work root."""
    return os.path.join(work_root(spark), "spoofscan", *parts)


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared work root for one run."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder for a job's tables made from one data folder; each run replaces the one before."""
    return work_dir(spark, "tables", hashlib.sha256(os.path.normpath(data_dir).encode()).hexdigest()[:12], name)


def mark_version(spark: SparkSession, root: str, version: int) -> None:
    """Declare a version of a stored table complete, with a marker of its own."""
    marker = os.path.join(root, "commits", f"version={version}")
    spark.createDataFrame([(version,)], "committed long").coalesce(1).write.mode("overwrite").parquet(marker)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """All versions with a complete marker, in ascending order."""
    commits = os.path.join(root, "commits")
    if not table_exists(spark, commits):
        return []
    rows = spark.read.schema("committed long, version long").parquet(commits).where("committed is not null").select("committed").distinct()
    return sorted(r["committed"] for r in rows.collect())


def newest_version(spark: SparkSession, root: str) -> int | None:
    """The highest version with a complete marker; a half-written marker holds no row."""
    commits = os.path.join(root, "commits")
    if not table_exists(spark, commits):
        return None
    return spark.read.schema("committed long, version long").parquet(commits).agg(F.max("committed")).first()[0]


def simple_type_name(data_type: T.DataType) -> str:
    """Lower-case simple type name, as Spark prints it ('string', 'bigint', ...)."""
    return data_type.simpleString()


def with_file_order_ids(df: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Number rows of a file scan in file order: by file path, block start, then scan order.

    ``monotonically_increasing_id`` alone follows the order Spark scheduled the
    files in, not their names, so the file path and block start lead the sort
    key.  The numbering is distributed: rows are counted per file block, block
    offsets come from a small window over the block counts, and rows keep
    their position within a block.
    """
    keyed = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_scan_pos"),
    )
    blocks = keyed.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_scan_pos").alias("_first"))
    ordered = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = blocks.select("_file", "_block", "_first", (F.sum("_n").over(ordered) - F.col("_n")).alias("_offset"))
    # One row per block of a file is few enough to send to every task; a shuffle would move the whole table.
    numbered = keyed.join(F.broadcast(offsets), ["_file", "_block"]).withColumn(
        id_column, F.col("_offset") + F.col("_scan_pos") - F.col("_first")
    )
    return numbered.drop("_file", "_block", "_scan_pos", "_first", "_offset")
