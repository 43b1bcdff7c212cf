"""Cleaning operators: lenient number reading, the dead-epoch filter, zero fill,
quarantine of unreadable values and input schema checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spoofscan.functions.numbers import (
    MEASUREMENT_COLUMNS,
    is_infinite,
    read_measurements,
    read_number,
    unreadable,
)
from spoofscan.sources.tables import LABEL_COLUMN, REQUIRED_RAW_COLUMNS, simple_type_name


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """Read the measurement columns as doubles; other columns pass through unchanged."""
    return read_measurements(raw)


def valid_condition(cn0: Column, pseudorange: Column) -> Column:
    """Positive signal power and a non-zero range (after number reading)."""
    return (cn0 > 0) & (pseudorange != 0)


def raw_valid_condition(raw: DataFrame) -> Column:
    """The validity test evaluated straight on raw columns (reads CN0 and range only)."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    return valid_condition(
        read_number(F.col("CN0"), types["CN0"]),
        read_number(F.col("Pseudorange_m"), types["Pseudorange_m"]),
    )


def drop_dead_epochs(coerced: DataFrame) -> DataFrame:
    """Keep rows with CN0 > 0 and Pseudorange_m != 0; negative ranges and repeats stay."""
    return coerced.where(valid_condition(F.col("CN0"), F.col("Pseudorange_m")))


def valid_observations(raw: DataFrame) -> DataFrame:
    """Read measurements leniently, then drop dead epochs."""
    return drop_dead_epochs(coerce_numeric(raw))


def is_known(raw: DataFrame, column: str) -> Column:
    """True where a raw measurement is a finite number, not missing or junk that would read as 0."""
    value, data_type = F.col(column), raw.schema[column].dataType
    return value.isNotNull() & ~unreadable(value, data_type) & ~is_infinite(read_number(value, data_type))


def has_known_time(raw: DataFrame) -> Column:
    return is_known(raw, "RX_time")


# A letter and one or two digits, such as "G7", with spaces or tabs around them.
SATELLITE_ID = r"\A[ \t]*([A-Za-z])([0-9]{1,2})[ \t]*\z"


def standard_satellite_id(c: Column) -> Column:
    """One spelling per satellite: an upper-case letter and two digits.  Other text and null stay."""
    letter, number = F.regexp_extract(c, SATELLITE_ID, 1), F.regexp_extract(c, SATELLITE_ID, 2)
    return F.when(c.rlike(SATELLITE_ID), F.concat(F.upper(letter), F.lpad(number, 2, "0"))).otherwise(c)


def repair_log(raw: DataFrame) -> DataFrame:
    """The log with standard satellite ids and one row per set of copies, with the number of ``copies``.

    Copies agree in every column but ``row_id`` (null equals null, NaN equals NaN, 0 equals -0); the one with
    the smallest ``row_id`` stays as stored.  Copies are counted before the shuffle, so a large set costs
    no task more than others.
    """
    named = raw.withColumn("PRN", standard_satellite_id(F.col("PRN")))
    others = [c for c in raw.columns if c != "row_id"]
    # Grouping turns -0 into 0, so number columns come from the row that stays.
    numbers = [f.name for f in raw.schema.fields if f.dataType.typeName() in ("double", "float")]
    kept = F.min(F.struct("row_id", *numbers)).alias("_kept")
    sets = named.groupBy(*others).agg(kept, F.count(F.lit(1)).alias("copies"))
    return sets.select(*[F.col(f"_kept.{c}") if c in ["row_id", *numbers] else F.col(c) for c in raw.columns], "copies")


def filter_audit(raw: DataFrame) -> DataFrame:
    """One row: rows before, rows dropped by the dead-epoch filter, percent dropped, rows kept.

    A single aggregation with map-side partial counts; only CN0 and the range
    are read from storage.
    """
    valid = raw_valid_condition(raw)
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~valid).alias("rows_dropped"),
    )
    return audit_from_counts(counts)


def audit_from_counts(counts: DataFrame) -> DataFrame:
    before, dropped = F.col("rows_before"), F.col("rows_dropped")
    return counts.select(
        before.cast("bigint").alias("rows_before"),
        dropped.cast("bigint").alias("rows_dropped"),
        F.when(before == 0, F.lit(0.0))
        .otherwise(F.lit(100.0) * dropped / before)
        .alias("pct_dropped"),
        (before - dropped).cast("bigint").alias("rows_kept"),
    )


def fill_value(c: Column, data_type: T.DataType) -> Column:
    """A column with missing values replaced by zero of its own type."""
    if isinstance(data_type, (T.StringType, T.VarcharType, T.CharType)):
        return F.coalesce(c, F.lit("0"))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).cast(data_type)
    if isinstance(data_type, T.NumericType):
        return F.coalesce(c, F.lit(0).cast(data_type))
    if isinstance(data_type, T.BooleanType):
        return F.coalesce(c, F.lit(False))
    return c


def zero_fill(df: DataFrame) -> DataFrame:
    """Replace every null (and double NaN) in every column with zero of its type.

    Text columns get '0'.  Infinities, junk text and empty text are untouched,
    and nothing is parsed.
    """
    return df.select(*[fill_value(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def quarantine_unparsable(raw: DataFrame, id_column: str = "row_id") -> DataFrame:
    """One row per present but unreadable measurement value: (row_id, column_name, raw_value).

    The eleven checks run in one narrow pass; ``stack`` turns the flagged
    cells into rows without a shuffle.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    columns = [c for c in MEASUREMENT_COLUMNS if c in types]
    cells = []
    for c in columns:
        bad = unreadable(F.col(c), types[c])
        text = F.when(F.isnan(F.col(c)), F.lit("NaN")) if isinstance(types[c], (T.DoubleType, T.FloatType)) else F.col(c).cast("string")
        cells.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), text.alias("raw_value"))))
    flagged = raw.select(F.col(id_column), F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("cell"))
    return flagged.select(
        F.col(id_column).alias("row_id"),
        F.col("cell.column_name").alias("column_name"),
        F.col("cell.raw_value").alias("raw_value"),
    )


def validate_raw_schema(tables: dict[str, DataFrame | None], labelled: set[str]) -> list[tuple]:
    """Rows (table_name, column_name, present, spark_type, usable) for each required column.

    Only schemas are inspected.  ``labelled`` names the tables that must also
    carry the label column.  A table given as None is treated as having no
    columns.
    """
    rows = []
    for table_name, df in tables.items():
        required = REQUIRED_RAW_COLUMNS + ([LABEL_COLUMN] if table_name in labelled else [])
        types = {} if df is None else {f.name: f.dataType for f in df.schema.fields}
        for column in required:
            data_type = types.get(column)
            present = data_type is not None
            if not present:
                usable = False
            elif column == "PRN":
                usable = True
            else:
                usable = isinstance(data_type, (T.NumericType, T.StringType))
            rows.append(
                (table_name, column, present, simple_type_name(data_type) if present else None, usable)
            )
    return rows


VALIDATION_SCHEMA = "table_name string, column_name string, present boolean, spark_type string, usable boolean"


def schema_report(spark: SparkSession, tables: dict[str, DataFrame | None], labelled: set[str]) -> DataFrame:
    return spark.createDataFrame(validate_raw_schema(tables, labelled), VALIDATION_SCHEMA)
