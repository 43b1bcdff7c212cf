"""Headed CSV receiver logs as raw observation tables.

Every value is read as text; the feature job reads measurements leniently
afterwards, so junk never fails the scan.  Tokens that mark a missing value in
common CSV exports become null in the text columns that are not measurements
(the satellite id, above all).  When the files carry no ``row_id``, rows are
numbered in file order: by file name, block, then position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoofscan.functions.numbers import MEASUREMENT_COLUMNS
from spoofscan.sources.tables import with_file_order_ids

# Cell texts treated as missing values: the default missing-value tokens of the
# pandas CSV reader.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Non-measurement columns with a numeric meaning, and the type they are read as.
TYPED_COLUMNS = {"row_id": "bigint", "time": "bigint", "spoofed": "int"}


def read_observation_csv(spark: SparkSession, paths: str | list[str], prn_type: str = "string") -> DataFrame:
    """Raw observations from headed CSV files.

    ``prn_type`` declares the satellite id's type: ``string`` keeps text order
    ('G10' before 'G2'); ``bigint`` sorts numeric ids as numbers.
    """
    text = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(paths)
    if "row_id" not in text.columns:
        text = with_file_order_ids(text)
    missing = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    out = []
    for c in text.columns:
        col = F.col(c)
        if c in MEASUREMENT_COLUMNS:
            out.append(col.alias(c))
            continue
        if c != "row_id":
            col = F.when(~F.array_contains(missing, col), col)
        if c in TYPED_COLUMNS:
            col = col.try_cast(TYPED_COLUMNS[c]) if c != "row_id" else col.cast("bigint")
        elif c == "PRN" and prn_type != "string":
            col = col.try_cast(prn_type)
        out.append(col.alias(c))
    return text.select(*out)
