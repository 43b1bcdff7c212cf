"""Helpers shared by the corpus operators: carried columns and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoofscan.sources.tables import fresh_work_dir


def carried(docs: DataFrame, columns: list[str] | None = None) -> Column:
    """The named input columns (default: all) as one ``doc`` struct, out of the way of result columns."""
    return F.struct(*[F.col(f"`{c}`") for c in (columns or docs.columns)]).alias("doc")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    The rows are then the same however often they are read, and survive lost executors.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
