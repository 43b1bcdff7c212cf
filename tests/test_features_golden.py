"""A twelve-row observation log whose engineered values are worked out by hand.

It covers junk text, NaN text, a dead epoch (zero CN0, zero range), a missing
label, missing satellite ids, a repeated receiver time, a negative range, a
bridged gap, rows out of time order and one-row and constant series.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spoofscan.operators import cleaning, features
from spoofscan.operators.timeseries import dense_order_ids, time_bucket

RAW_SCHEMA = (
    "row_id bigint, time bigint, PRN string, Carrier_Doppler_hz string, Pseudorange_m double, RX_time double, "
    "TOW double, Carrier_phase double, EC double, LC double, PC double, PIP double, PQP double, CN0 string, spoofed int"
)

ROWS = [
    (0, 0, "G2", "100", 1000.0, 10.0, 9.5, 5.0, 4.0, 2.0, 12.0, 3.0, 4.0, "40", 0),
    (1, 1, "G2", "110", 960.0, 12.0, 11.5, 2.0, 4.0, 2.0, 12.0, -6.0, 8.0, "42", 0),
    (2, 1, "G2", "90", 950.0, 12.0, 11.0, 9.0, 4.0, 0.0, 12.0, 3.0, 4.0, "44", 1),
    (3, 2, "G2", "95", 940.0, 13.0, 12.5, 9.0, 4.0, 2.0, 12.0, 3.0, 4.0, "0", 0),
    (4, 3, "G2", "abc", 910.0, 16.0, 15.5, 9.0, 4.0, 2.0, 12.0, 3.0, 4.0, "42", None),
    (5, 0, "G10", "-50", -5.0, 10.0, 9.5, 1.0, 4.0, 2.0, 12.0, 3.0, 4.0, "30", 1),
    (6, 0, "G1", "10", 0.0, 10.0, 9.5, 1.0, 4.0, 2.0, 12.0, 3.0, 4.0, "41", 0),
    (7, 1, "G1", "10", 700.0, 11.0, 10.5, 1.0, 4.0, 2.0, 12.0, 3.0, 4.0, "NaN", 0),
    (8, 0, None, "20", 500.0, 10.0, 9.5, 1.0, 4.0, 2.0, 12.0, 3.0, 4.0, "33", 0),
    (9, 1, None, "30", 510.0, 11.0, 10.5, 4.0, 4.0, 2.0, 12.0, 3.0, 4.0, "37", 0),
    (10, 5, "G3", "10", 798.0, 21.0, 20.5, 3.0, 4.0, 2.0, 12.0, 3.0, 4.0, "35", 0),
    (11, 4, "G3", "10", 800.0, 20.0, 19.5, 1.0, 4.0, 2.0, 12.0, 3.0, 4.0, "35", 0),
]

# Id, row_id, PRN, pseudo_delta, time_delta, pseudo_rate, doppler_velocity, residual_PD,
# doppler_delta, phase_jump, cn0_zscore
EXPECTED_SERIES = [
    (0, 5, "G10", 0, 0, 0, -9.514684, 0, 0, 0, 0),
    (1, 0, "G2", 0, 0, 0, 19.029367, 0, 0, 0, -1.224744),
    (2, 1, "G2", -40, 2, -20, 20.932304, 0.932304, 10, 3, 0),
    (3, 2, "G2", -10, 0, 0, 17.126431, 17.126431, -20, 7, 1.224744),
    (4, 4, "G2", -40, 4, -10, 0, -10, -90, 0, 0),
    (5, 11, "G3", 0, 0, 0, 1.902937, 0, 0, 0, 0),
    (6, 10, "G3", -2, 1, -2, 1.902937, -0.097063, 0, 2, 0),
    (7, 8, "0", 0, 0, 0, 3.805873, 0, 0, 0, 0),
    (8, 9, "0", 0, 0, 0, 5.708810, 0, 0, 0, 0),
]

# PRN: CN0 mean, CN0 std, Doppler mean, Doppler std, range mean, range std
EXPECTED_STATS = {
    "0": (0, 0, 0, 0, 0, 0),
    "G10": (30, 0, -50, 0, -5, 0),
    "G2": (42, 1.632993, 75, 50.662281, 955, 36.968455),
    "G3": (35, 0, 10, 0, 799, 1.414214),
}


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


@pytest.fixture(scope="module", params=[1, 3, 7])
def engineered(request, raw):
    """The same rows spread over different partition counts give the same features."""
    return {r["row_id"]: r for r in features.engineer_features(raw.repartition(request.param)).collect()}


def test_filter_audit(raw):
    row = cleaning.filter_audit(raw).first()
    assert (row["rows_before"], row["rows_dropped"], row["pct_dropped"], row["rows_kept"]) == (12, 3, 25.0, 9)


def test_series_features(engineered):
    assert sorted(engineered) == sorted(r[1] for r in EXPECTED_SERIES)
    names = ["pseudo_delta", "time_delta", "pseudo_rate", "doppler_velocity", "residual_PD", "doppler_delta", "phase_jump", "cn0_zscore"]
    for expected in EXPECTED_SERIES:
        row = engineered[expected[1]]
        assert row["PRN"] == expected[2]
        for name, value in zip(names, expected[3:]):
            assert row[name] == pytest.approx(value, abs=1e-6), (expected[1], name)


def test_row_local_features(engineered):
    for row_id, row in engineered.items():
        diff, ratio, balance, magnitude, clock = {
            1: (2, 1.999999, 2, 10, 0.5),
            2: (4, 4000000, 2.999999, 5, 1),
        }.get(row_id, (2, 1.999999, 2, 5, 0.5))
        assert row["correlator_diff"] == pytest.approx(diff, abs=1e-6)
        assert row["correlator_ratio"] == pytest.approx(ratio, rel=1e-6)
        assert row["prompt_balance"] == pytest.approx(balance, abs=1e-6)
        assert row["PC_magnitude"] == pytest.approx(magnitude, abs=1e-6)
        assert row["clock_error"] == pytest.approx(clock, abs=1e-9)


def test_statistics_and_fill(engineered):
    names = [
        "CN0_prn_mean", "CN0_prn_std", "Carrier_Doppler_hz_prn_mean",
        "Carrier_Doppler_hz_prn_std", "Pseudorange_m_prn_mean", "Pseudorange_m_prn_std",
    ]
    for row in engineered.values():
        for name, value in zip(names, EXPECTED_STATS[row["PRN"]]):
            assert row[name] == pytest.approx(value, abs=1e-6)
    assert engineered[4]["spoofed"] == 0
    assert engineered[4]["Carrier_Doppler_hz"] == 0.0


def test_ordered_ids(raw):
    valid = cleaning.valid_observations(raw)
    numbered = dense_order_ids(valid, "PRN", ["RX_time", "row_id"], time_bucket(F.col("RX_time"), 1.0))
    ids = {r["row_id"]: r["Id"] for r in numbered.collect()}
    assert ids == {expected[1]: expected[0] for expected in EXPECTED_SERIES}


def test_zero_denominator_is_signed_infinity(spark):
    rows = [
        (0, 0, "G1", "1", 100.0, 1.0, 0.5, 1.0, 3.0, -1e-6, 1.0, 1.0, 1.0, "40", 0),
        (1, 0, "G1", "1", 100.0, 2.0, 1.5, 1.0, -3.0, -1e-6, 1.0, 1.0, 1.0, "40", 0),
        (2, 0, "G1", "1", 100.0, 3.0, 2.5, 1.0, 0.0, -1e-6, 0.0, 1.0, 1.0, "40", 0),
    ]
    out = {r["row_id"]: r for r in features.engineer_features(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert out[0]["correlator_ratio"] == float("inf")
    assert out[1]["correlator_ratio"] == float("-inf")
    assert out[2]["correlator_ratio"] == 0.0


def test_missing_column_stops_before_work(raw):
    from spoofscan.sources.tables import MissingColumnsError

    with pytest.raises(MissingColumnsError, match="TOW"):
        features.engineer_features(raw.drop("TOW"))


def test_empty_input(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    assert features.engineer_features(empty).count() == 0
    row = cleaning.filter_audit(empty).first()
    assert (row["rows_before"], row["rows_dropped"], row["pct_dropped"], row["rows_kept"]) == (0, 0, 0.0, 0)
