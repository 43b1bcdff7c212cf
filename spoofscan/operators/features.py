"""Physics features of receiver observations.

The feature set targets what a spoofer disturbs:

* correlator peak symmetry and prompt magnitude (``correlator_metrics``);
* agreement of the range rate with the Doppler velocity (``range_doppler``);
* step changes between consecutive observations of a satellite
  (``temporal_steps``);
* signal power against the satellite's own history (``cn0_zscore``) and
  per-satellite statistics;
* receiver-minus-transmit time (``clock_error``).

A satellite's *series* is its valid observations with one exact PRN text,
ordered by receiver time, then ``row_id``.  Rows without a PRN belong to no
series: their series features are 0.  Undefined values (a first row, a
one-row deviation, 0/0) are carried as null or NaN and become 0 only at the
end; a non-zero value over an exactly zero denominator is a signed infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoofscan.functions.numbers import MEASUREMENT_COLUMNS, ieee_divide, zero_if_undefined
from spoofscan.operators.cleaning import fill_value, valid_observations
from spoofscan.operators.timeseries import (
    BROADCAST_KEY_LIMIT,
    DEFAULT_BUCKET_WIDTH,
    attach_series_statistics,
    previous_in_series,
    time_bucket,
)
from spoofscan.sources.tables import REQUIRED_RAW_COLUMNS, require_columns

# GPS L1 C/A carrier wavelength in metres (speed of light / 1575.42 MHz).
L1_WAVELENGTH_M = 0.190293672798

# Added to denominators, never used as a floor.
EPSILON = 1e-6

KEY = "PRN"
ORDER = ["RX_time", "row_id"]
STAT_COLUMNS = ["CN0", "Carrier_Doppler_hz", "Pseudorange_m"]
STEP_COLUMNS = ["Pseudorange_m", "RX_time", "Carrier_Doppler_hz", "Carrier_phase"]

# The 19 derived columns, in the order they are appended.
FEATURE_COLUMNS = [
    "correlator_diff",
    "correlator_ratio",
    "prompt_balance",
    "PC_magnitude",
    "pseudo_delta",
    "time_delta",
    "pseudo_rate",
    "doppler_velocity",
    "residual_PD",
    "doppler_delta",
    "phase_jump",
    "cn0_zscore",
    "clock_error",
    "CN0_prn_mean",
    "CN0_prn_std",
    "Carrier_Doppler_hz_prn_mean",
    "Carrier_Doppler_hz_prn_std",
    "Pseudorange_m_prn_mean",
    "Pseudorange_m_prn_std",
]

# Columns that are never model features.
NON_FEATURE_COLUMNS = ["time", "RX_time", "TOW", "spoofed", "row_id"]


def correlator_columns() -> dict[str, Column]:
    ec, lc, pc = F.col("EC"), F.col("LC"), F.col("PC")
    return {
        "correlator_diff": ec - lc,
        "correlator_ratio": ieee_divide(ec, lc + F.lit(EPSILON)),
        "prompt_balance": ieee_divide(pc, ec + lc + F.lit(EPSILON)),
        "PC_magnitude": F.sqrt(F.col("PIP") * F.col("PIP") + F.col("PQP") * F.col("PQP")),
    }


def correlator_metrics(valid: DataFrame) -> DataFrame:
    """Correlator-peak symmetry and prompt magnitude of every valid row (row-local, no shuffle)."""
    return valid.select("row_id", *[c.alias(n) for n, c in correlator_columns().items()])


def clock_error_column() -> Column:
    """Receiver minus transmit time; no week-rollover handling."""
    return F.col("RX_time") - F.col("TOW")


def doppler_velocity_column() -> Column:
    return F.lit(L1_WAVELENGTH_M) * F.col("Carrier_Doppler_hz")


def with_previous(valid: DataFrame, bucket_width: float = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add prev_<c> for the step columns: values on the preceding row of the series."""
    return previous_in_series(
        valid, KEY, ORDER, STEP_COLUMNS, time_bucket(F.col("RX_time"), bucket_width, F.col("row_id"))
    )


def step_columns() -> dict[str, Column]:
    """Raw (unfilled) step features; null where there is no preceding row."""
    pseudo_delta = F.col("Pseudorange_m") - F.col("prev_Pseudorange_m")
    time_delta = F.col("RX_time") - F.col("prev_RX_time")
    has_prev = F.col("prev_RX_time").isNotNull()
    pseudo_rate = F.when(has_prev, F.when(time_delta == 0, F.lit(0.0)).otherwise(ieee_divide(pseudo_delta, time_delta)))
    return {
        "pseudo_delta": pseudo_delta,
        "time_delta": time_delta,
        "pseudo_rate": pseudo_rate,
        "doppler_delta": F.col("Carrier_Doppler_hz") - F.col("prev_Carrier_Doppler_hz"),
        "phase_jump": F.abs(F.col("Carrier_phase") - F.col("prev_Carrier_phase")),
    }


def temporal_steps(valid: DataFrame, bucket_width: float = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Range, time, Doppler and phase steps since the satellite's previous valid row (0 on first rows)."""
    steps = step_columns()
    return with_previous(valid, bucket_width).select(
        "row_id",
        *[zero_if_undefined(steps[n]).alias(n) for n in ["pseudo_delta", "time_delta", "doppler_delta", "phase_jump"]],
    )


def range_doppler(valid: DataFrame, bucket_width: float = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Pseudorange rate, Doppler velocity and their residual for every valid row.

    The residual is near 0 when the range rate agrees with the Doppler
    velocity (the sign convention makes them cancel).  It is 0 on a series'
    first row and on rows without a PRN.
    """
    steps = step_columns()
    dv = doppler_velocity_column()
    return with_previous(valid, bucket_width).select(
        "row_id",
        F.coalesce(F.col(KEY), F.lit("0")).alias("PRN"),
        "RX_time",
        zero_if_undefined(steps["pseudo_rate"]).alias("pseudo_rate"),
        dv.alias("doppler_velocity"),
        zero_if_undefined(steps["pseudo_rate"] + dv).alias("residual_PD"),
    )


def with_statistics(valid: DataFrame, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    return attach_series_statistics(valid, KEY, STAT_COLUMNS, limit)


def cn0_zscore_column() -> Column:
    return (F.col("CN0") - F.col("CN0_prn_mean")) / (F.col("CN0_prn_std") + F.lit(EPSILON))


def cn0_zscore(valid: DataFrame, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """CN0 standardised against the satellite's whole series (0 for one-row and keyless rows)."""
    return with_statistics(valid, limit).select("row_id", zero_if_undefined(cn0_zscore_column()).alias("cn0_zscore"))


def satellite_statistics(valid: DataFrame) -> DataFrame:
    """One row per non-null PRN text: n_rows, and mean and sample deviation (0 for one row)."""
    from spoofscan.operators.timeseries import series_statistics

    stats = series_statistics(valid, KEY, STAT_COLUMNS)
    out = [KEY, F.col("n_rows").cast("bigint").alias("n_rows")]
    for c in STAT_COLUMNS:
        out.append(F.col(f"{c}_prn_mean"))
        out.append(F.coalesce(F.col(f"{c}_prn_std"), F.lit(0.0)).alias(f"{c}_prn_std"))
    return stats.select(*out)


def engineer_features(
    raw: DataFrame,
    bucket_width: float = DEFAULT_BUCKET_WIDTH,
    broadcast_limit: int = BROADCAST_KEY_LIMIT,
    keep_series: bool = False,
) -> DataFrame:
    """Clean raw observations and append the 19 features.

    Output columns: every input column in input order (measurements read as
    doubles, missing values zero-filled, a missing PRN as '0'), then the 19
    features.  One row per valid input row; row order is not defined (the
    writers sort).  ``keep_series`` adds the satellite id before its missing
    values became '0', for sorting.

    Plan: a narrow read-and-filter stage, one shuffle on (PRN, time bucket) for
    the lags, a partial aggregation per PRN for the statistics joined back by
    broadcast, then one codegen projection for all features.
    """
    require_columns(raw, REQUIRED_RAW_COLUMNS, "raw observations")
    input_columns = raw.columns
    valid = valid_observations(raw)
    rows = row_features(with_previous(valid, bucket_width), input_columns)
    from spoofscan.operators.timeseries import series_statistics

    kept = [*input_columns, SERIES] if keep_series else input_columns
    return attach_statistics(rows, series_statistics(valid, KEY, STAT_COLUMNS), kept, broadcast_limit)


def engineer_features_in_order(
    raw: DataFrame, bucket_width: float = DEFAULT_BUCKET_WIDTH, broadcast_limit: int = BROADCAST_KEY_LIMIT
) -> DataFrame:
    """The rows of ``engineer_features``, ordered by PRN (code-point order, the missing id last), RX_time, row_id.

    The features are derived after the global sort, which so shuffles the measurements and those of the
    row before instead of every feature.
    """
    require_columns(raw, REQUIRED_RAW_COLUMNS, "raw observations")
    from spoofscan.operators.timeseries import attach_series_statistics

    valid = valid_observations(raw)
    known = attach_series_statistics(with_previous(valid, bucket_width), KEY, STAT_COLUMNS, broadcast_limit, valid)
    ordered = known.orderBy(F.col(KEY).asc_nulls_last(), *ORDER)
    statistics = [f"{c}_prn_{s}" for c in STAT_COLUMNS for s in ("mean", "std")]
    return finish_features(row_features(ordered, raw.columns, statistics), raw.columns)


# Features that depend only on a row and its predecessor in the series.
ROW_FEATURES = [
    "correlator_diff",
    "correlator_ratio",
    "prompt_balance",
    "PC_magnitude",
    "pseudo_delta",
    "time_delta",
    "pseudo_rate",
    "doppler_velocity",
    "residual_PD",
    "doppler_delta",
    "phase_jump",
    "clock_error",
]

# Column keeping the unfilled series key next to the filled PRN.
SERIES = "_series"


def row_features(with_prev: DataFrame, input_columns: list[str], also: list[str] | None = None) -> DataFrame:
    """Filled input columns, the row-level features (filled) and the unfilled series key.

    ``with_prev`` carries the prev_* columns of ``with_previous``; its columns ``also`` are kept as they are.
    """
    steps = step_columns()
    dv = doppler_velocity_column()
    derived = dict(correlator_columns())
    derived.update(steps)
    derived["doppler_velocity"] = dv
    derived["residual_PD"] = steps["pseudo_rate"] + dv
    derived["clock_error"] = clock_error_column()
    types = {f.name: f.dataType for f in with_prev.schema.fields}
    passthrough = [
        (F.col(c) if c in MEASUREMENT_COLUMNS else fill_value(F.col(c), types[c])).alias(c)
        for c in input_columns
    ]
    return with_prev.select(
        *passthrough,
        *[zero_if_undefined(derived[n]).alias(n) for n in ROW_FEATURES],
        F.col(KEY).alias(SERIES),
        *(also or []),
    )


def attach_statistics(rows: DataFrame, stats: DataFrame, input_columns: list[str], limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Join per-series mean and sample deviation onto row features and finish the 19 features.

    ``stats`` has PRN and ``<c>_prn_mean`` / ``<c>_prn_std`` for CN0, Doppler
    and range (a null deviation for one-row series).  The join is a
    size-checked broadcast on the unfilled series key.
    """
    from spoofscan.operators.timeseries import join_small_by_key

    keyed = stats.withColumnRenamed(KEY, SERIES)
    return finish_features(join_small_by_key(rows, keyed, SERIES, limit), input_columns)


def finish_features(rows: DataFrame, input_columns: list[str]) -> DataFrame:
    """The given columns and all 19 features, from row features and the statistics of each row's series."""
    derived = {n: F.col(n) for n in ROW_FEATURES}
    derived["cn0_zscore"] = zero_if_undefined(cn0_zscore_column())
    for c in STAT_COLUMNS:
        derived[f"{c}_prn_mean"] = zero_if_undefined(F.col(f"{c}_prn_mean"))
        derived[f"{c}_prn_std"] = zero_if_undefined(F.col(f"{c}_prn_std"))
    return rows.select(*input_columns, *[derived[n].alias(n) for n in FEATURE_COLUMNS])


def model_feature_names(engineered_columns: list[str]) -> list[str]:
    """Model inputs: every engineered column but time, RX_time, TOW, spoofed and row_id, in table order."""
    return [c for c in engineered_columns if c not in NON_FEATURE_COLUMNS]
