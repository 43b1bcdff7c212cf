"""Cleaning and feature queries over a data folder holding ``rx_obs`` and ``rx_obs_test``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  The
``*_SQL`` constants restate what the query returns in DuckDB SQL over views
named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoofscan.functions.numbers import MEASUREMENT_COLUMNS
from spoofscan.operators import cleaning, features, reports
from spoofscan.operators.timeseries import DEFAULT_BUCKET_WIDTH, dense_order_ids, time_bucket
from spoofscan.plans.sql_text import coerced_select, engineered_cte, valid_cte
from spoofscan.sources.tables import fresh_work_dir, output_dir, read_table

TRAIN_TABLE = "rx_obs"
TEST_TABLE = "rx_obs_test"


def raw_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAIN_TABLE)


def raw_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEST_TABLE)


def valid_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_observations(raw_train(spark, data_dir))


def filled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engineered training rows without the derived features: no series or statistics to compute."""
    return cleaning.zero_fill(valid_train(spark, data_dir))


def filled_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engineered test rows without the derived features."""
    return cleaning.zero_fill(cleaning.valid_observations(raw_test(spark, data_dir)))


def engineered_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.engineer_features(raw_train(spark, data_dir))


def engineered_test(spark: SparkSession, data_dir: str, keep_series: bool = False) -> DataFrame:
    return features.engineer_features(raw_test(spark, data_dir), keep_series=keep_series)


# --- cleaning -----------------------------------------------------------------


def coerce_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rx_obs row with the eleven measurements read leniently as doubles."""
    return cleaning.coerce_numeric(raw_train(spark, data_dir))


COERCE_NUMERIC_COLUMNS_SQL = coerced_select("rx_obs", ["spoofed"])


def dead_epoch_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """rx_obs rows with positive CN0 and a non-zero range, measurements read as doubles."""
    return valid_train(spark, data_dir)


DEAD_EPOCH_FILTER_SQL = f"WITH {valid_cte()} SELECT * FROM v"


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before, dropped as dead epochs, percent dropped and kept, over rx_obs."""
    return cleaning.filter_audit(raw_train(spark, data_dir))


FILTER_AUDIT_SQL = f"""
WITH {valid_cte()}
SELECT count(*)::BIGINT AS rows_before,
       (count(*) - (SELECT count(*) FROM v))::BIGINT AS rows_dropped,
       CASE WHEN count(*) = 0 THEN 0e0 ELSE 100e0 * (count(*) - (SELECT count(*) FROM v)) / count(*) END AS pct_dropped,
       (SELECT count(*) FROM v)::BIGINT AS rows_kept
FROM r
"""


def zero_fill_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """rx_obs with every null (and double NaN) replaced by zero of the column's type."""
    return cleaning.zero_fill(raw_train(spark, data_dir))


def _zero_fill_sql() -> str:
    text = {"PRN", "Carrier_Doppler_hz", "CN0"}
    doubles = [c for c in MEASUREMENT_COLUMNS if c not in text]
    cols = ["row_id", "coalesce(time, 0) AS time"]
    for c in ["PRN", "Carrier_Doppler_hz"]:
        cols.append(f"coalesce({c}, '0') AS {c}")
    for c in doubles:
        cols.append(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0e0 ELSE {c} END AS {c}")
    cols.append("coalesce(CN0, '0') AS CN0")
    cols.append("coalesce(spoofed, 0) AS spoofed")
    order = ["row_id", "time", "PRN", "Carrier_Doppler_hz", *[c for c in MEASUREMENT_COLUMNS if c not in text], "CN0", "spoofed"]
    by_name = {c.split(" AS ")[-1]: c for c in cols}
    return "SELECT " + ", ".join(by_name[c] for c in order) + " FROM rx_obs"


ZERO_FILL_ALL_COLUMNS_SQL = _zero_fill_sql()


def validate_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, stored type and usability of every column the feature job needs."""
    return cleaning.schema_report(
        spark,
        {TRAIN_TABLE: raw_train(spark, data_dir), TEST_TABLE: raw_test(spark, data_dir)},
        labelled={TRAIN_TABLE},
    )


def quarantine_unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present but unreadable measurement value of rx_obs, with its row_id and column,
    written as a quarantine table (the cleaned rows carry such values as 0)."""
    path = fresh_work_dir(spark, "quarantine")
    cleaning.quarantine_unparsable(raw_train(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _quarantine_sql() -> str:
    from spoofscan.functions.numbers import NUMBER_BODY
    from spoofscan.plans.sql_text import TEXT_MEASUREMENTS

    parts = []
    for c in MEASUREMENT_COLUMNS:
        if c in TEXT_MEASUREMENTS:
            cond = f"{c} IS NOT NULL AND NOT regexp_full_match(trim({c}, ' \t'), '{NUMBER_BODY}')"
            val = c
        else:
            # Wrapped so that DuckDB does not push the NaN test into its Parquet scan,
            # whose statistics skip NaN values.
            cond = f"coalesce(isnan({c}), false)"
            val = "'NaN'"
        parts.append(f"SELECT row_id, '{c}' AS column_name, {val} AS raw_value FROM rx_obs WHERE {cond}")
    return " UNION ALL ".join(parts)


QUARANTINE_UNPARSABLE_VALUES_SQL = _quarantine_sql()


# --- features -----------------------------------------------------------------


def correlator_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlator symmetry (difference, ratio, prompt balance) and prompt magnitude per valid row."""
    return features.correlator_metrics(valid_train(spark, data_dir))


CORRELATOR_METRICS_SQL = f"""
WITH {engineered_cte()}
SELECT row_id, correlator_diff, correlator_ratio, prompt_balance, PC_magnitude FROM e
"""


def range_doppler_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid row: pseudorange rate, Doppler velocity and their residual."""
    return features.range_doppler(valid_train(spark, data_dir))


RANGE_DOPPLER_RESIDUAL_SQL = f"""
WITH {engineered_cte()}
SELECT row_id, PRN, RX_time, pseudo_rate, doppler_velocity, residual_PD FROM e
"""


def clock_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver minus transmit time per valid row."""
    return valid_train(spark, data_dir).select("row_id", features.clock_error_column().alias("clock_error"))


CLOCK_ERROR_SQL = f"WITH {valid_cte()} SELECT row_id, RX_time - TOW AS clock_error FROM v"


def temporal_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, time, Doppler and phase steps since the satellite's previous valid row."""
    return features.temporal_steps(valid_train(spark, data_dir))


TEMPORAL_DYNAMICS_SQL = f"""
WITH {engineered_cte()}
SELECT row_id, pseudo_delta, time_delta, doppler_delta, phase_jump FROM e
"""


def cn0_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """CN0 standardised against its satellite's whole valid series."""
    return features.cn0_zscore(valid_train(spark, data_dir))


CN0_ZSCORE_SQL = f"WITH {engineered_cte()} SELECT row_id, cn0_zscore FROM e"


def satellite_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per PRN text: valid rows, and mean and sample deviation of CN0, Doppler and range."""
    return features.satellite_statistics(valid_train(spark, data_dir))


SATELLITE_STATISTICS_SQL = f"""
WITH {valid_cte()}
SELECT PRN, count(*)::BIGINT AS n_rows,
       avg(CN0) AS CN0_prn_mean, coalesce(stddev_samp(CN0), 0e0) AS CN0_prn_std,
       avg(Carrier_Doppler_hz) AS Carrier_Doppler_hz_prn_mean,
       coalesce(stddev_samp(Carrier_Doppler_hz), 0e0) AS Carrier_Doppler_hz_prn_std,
       avg(Pseudorange_m) AS Pseudorange_m_prn_mean, coalesce(stddev_samp(Pseudorange_m), 0e0) AS Pseudorange_m_prn_std
FROM v WHERE PRN IS NOT NULL GROUP BY PRN
"""


def ordered_row_ids(spark: SparkSession, data_dir: str, bucket_width: float = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Dense Id 0..n-1 of valid rows by PRN (code-point order, nulls last), RX_time, row_id."""
    valid = valid_train(spark, data_dir).select("row_id", "PRN", "RX_time")
    numbered = dense_order_ids(valid, "PRN", ["RX_time", "row_id"], time_bucket(F.col("RX_time"), bucket_width, F.col("row_id")))
    return numbered.select("Id", "row_id", "PRN")


ORDERED_ROW_IDS_SQL = f"""
WITH {valid_cte()}
SELECT (row_number() OVER (ORDER BY PRN ASC NULLS LAST, RX_time, row_id) - 1)::BIGINT AS Id, row_id, PRN FROM v
"""


def epoch_cross_satellite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engineered row: satellites in its receiver epoch and the epoch's CN0 and residual spread."""
    return reports.epoch_context(filled_train(spark, data_dir), engineered_train(spark, data_dir))


EPOCH_CROSS_SATELLITE_FEATURES_SQL = f"""
WITH {engineered_cte()},
ep AS (SELECT RX_time, count(DISTINCT PRN)::BIGINT AS sats_in_epoch,
              avg(CN0) AS epoch_cn0_mean, coalesce(stddev_samp(CN0), 0e0) AS epoch_cn0_std,
              avg(residual_PD) AS epoch_residual_mean, coalesce(stddev_samp(residual_PD), 0e0) AS epoch_residual_std
       FROM e GROUP BY RX_time)
SELECT e.row_id, ep.sats_in_epoch, ep.epoch_cn0_mean, ep.epoch_cn0_std, ep.epoch_residual_mean, ep.epoch_residual_std
FROM e JOIN ep USING (RX_time)
"""


def duplicate_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of raw rows equal in every column but row_id: first id, size and all ids."""
    return reports.duplicate_rows(raw_train(spark, data_dir))


DUPLICATE_OBSERVATION_REPORT_SQL = """
SELECT min(row_id) AS first_row_id, count(*)::BIGINT AS copies, list(row_id ORDER BY row_id) AS row_ids
FROM rx_obs
GROUP BY time, PRN, Carrier_Doppler_hz, Pseudorange_m, RX_time, TOW, Carrier_phase, EC, LC, PC, PIP, PQP, CN0, spoofed
HAVING count(*) > 1
"""


def repeated_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(PRN, RX_time) pairs held by two or more valid rows."""
    return reports.repeated_timestamps(valid_train(spark, data_dir))


REPEATED_TIMESTAMP_REPORT_SQL = f"""
WITH {valid_cte()}
SELECT PRN, RX_time, count(*)::BIGINT AS rows FROM v WHERE PRN IS NOT NULL GROUP BY PRN, RX_time HAVING count(*) > 1
"""


def engineer_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rx_obs rows with the 19 features appended, written sorted with the filter counts."""
    from spoofscan.plans.jobs import engineer_and_write

    path = output_dir(spark, data_dir, "train-engineered")
    return engineer_and_write(raw_train(spark, data_dir), path, TRAIN_TABLE)


ENGINEER_TRAIN_FEATURES_SQL = f"WITH {engineered_cte()} SELECT * FROM e"


def engineer_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rx_obs_test rows with the 19 features from the test table's own series,
    written sorted with the filter counts."""
    from spoofscan.plans.jobs import engineer_and_write

    path = output_dir(spark, data_dir, "test-engineered")
    return engineer_and_write(raw_test(spark, data_dir), path, TEST_TABLE)


ENGINEER_TEST_FEATURES_SQL = f"WITH {engineered_cte('rx_obs_test', labelled=False)} SELECT * FROM e"
