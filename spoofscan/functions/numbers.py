"""Column expressions for reading receiver measurements and doing IEEE arithmetic.

Receiver logs hold measurements as text or as doubles, with junk, missing and
NaN values mixed in.  Every expression here stays inside Spark's JVM
(whole-stage codegen); none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven raw measurement columns the feature job reads as numbers.
MEASUREMENT_COLUMNS = [
    "Carrier_Doppler_hz",
    "Pseudorange_m",
    "RX_time",
    "TOW",
    "Carrier_phase",
    "EC",
    "LC",
    "PC",
    "PIP",
    "PQP",
    "CN0",
]

# Text accepted as a number once trimmed of ASCII spaces and tabs: ASCII
# decimal or exponent notation, or an infinity spelling in any case.  Anything
# else (empty text, NaN, commas, hex, non-ASCII digits, Java suffixes such as
# "1d") reads as 0.
NUMBER_BODY = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity)"
# Anchored at the very start and end of the text (a trailing newline does not match).
NUMBER_PATTERN = r"^(?:" + NUMBER_BODY + r")\z"

TRIM_CHARS = " \t"

POS_INF = float("inf")
NEG_INF = float("-inf")


def _is_text(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.StringType, T.VarcharType, T.CharType))


def _is_number(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.NumericType)


def trimmed(c: Column) -> Column:
    """Text with leading and trailing ASCII spaces and tabs removed."""
    return F.trim(c, F.lit(TRIM_CHARS))


def readable_text(c: Column) -> Column:
    """True when text, once trimmed, is a readable number (null stays null)."""
    return trimmed(c).rlike(NUMBER_PATTERN)


def read_number(c: Column, data_type: T.DataType) -> Column:
    """Lenient double reading: null, NaN and unreadable text become 0.

    Infinities and every other double pass through unchanged.
    """
    if _is_text(data_type):
        t = trimmed(c)
        value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    elif _is_number(data_type):
        value = c.cast("double")
    else:
        value = F.lit(None).cast("double")
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def unreadable(c: Column, data_type: T.DataType) -> Column:
    """True for a present value that does not read as a number."""
    if _is_text(data_type):
        return c.isNotNull() & ~readable_text(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & F.isnan(c)
    if _is_number(data_type):
        return F.lit(False)
    return c.isNotNull()


def read_measurements(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace each measurement column with its lenient double reading."""
    columns = MEASUREMENT_COLUMNS if columns is None else columns
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: read_number(F.col(c), types[c]) for c in columns if c in types})


def ieee_divide(a: Column, b: Column) -> Column:
    """a / b with IEEE results where ANSI Spark would raise.

    A non-zero numerator over an exactly zero denominator gives a signed
    infinity; 0 / 0 gives NaN (which the feature job later turns into 0).
    """
    by_zero = (
        F.when(F.isnan(a) | (a == 0), F.lit(float("nan")))
        .when(a > 0, F.lit(POS_INF))
        .otherwise(F.lit(NEG_INF))
    )
    return F.when(b == 0, by_zero).otherwise(F.try_divide(a, b))


def zero_if_undefined(c: Column) -> Column:
    """Null and NaN become 0; infinities stay."""
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def is_infinite(c: Column) -> Column:
    return c.isin(POS_INF, NEG_INF)
