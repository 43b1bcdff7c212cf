"""Shared pieces of the reference SQL (DuckDB dialect) that restate what queries return.

The reference SQL is a plain, single-machine restatement of each query's
definition, used by the tests to check the Spark plans.  Tables are views
named after the Parquet tables.
"""

from __future__ import annotations

from spoofscan.functions.numbers import MEASUREMENT_COLUMNS, NUMBER_BODY

# Columns stored as text in the raw observation tables; the rest are doubles.
TEXT_MEASUREMENTS = ["Carrier_Doppler_hz", "CN0"]


def read_text_sql(column: str) -> str:
    t = f"trim(CAST({column} AS VARCHAR), ' \t')"
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '{NUMBER_BODY}') "
        f"AND NOT isnan(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END, 0e0)"
    )


def read_double_sql(column: str) -> str:
    return f"(CASE WHEN {column} IS NULL OR isnan({column}) THEN 0e0 ELSE {column} END)"


def read_sql(column: str) -> str:
    return read_text_sql(column) if column in TEXT_MEASUREMENTS else read_double_sql(column)


def coerced_select(table: str, extra: list[str]) -> str:
    """SELECT of a raw table with measurements read as doubles."""
    cols = ["row_id", "time", "PRN"] + [f"{read_sql(c)} AS {c}" for c in MEASUREMENT_COLUMNS] + extra
    return f"SELECT {', '.join(cols)} FROM {table}"


def valid_cte(table: str = "rx_obs", extra: list[str] | None = None, suffix: str = "") -> str:
    """CTEs ``r<suffix>`` (read rows) and ``v<suffix>`` (valid rows)."""
    extra = ["spoofed"] if extra is None else extra
    return (
        f"r{suffix} AS ({coerced_select(table, extra)}), "
        f"v{suffix} AS (SELECT * FROM r{suffix} WHERE CN0 > 0 AND Pseudorange_m <> 0)"
    )


def ieee_div_sql(a: str, b: str) -> str:
    return (
        f"(CASE WHEN ({b}) = 0 THEN (CASE WHEN isnan({a}) OR ({a}) = 0 THEN 'NaN'::DOUBLE "
        f"WHEN ({a}) > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END) ELSE ({a}) / ({b}) END)"
    )


def fill_sql(x: str) -> str:
    return f"(CASE WHEN ({x}) IS NULL OR isnan({x}) THEN 0e0 ELSE ({x}) END)"


def engineered_cte(table: str = "rx_obs", labelled: bool = True, name: str = "e") -> str:
    """CTEs ending in ``name``: the engineered feature table of a raw table.

    Helper CTEs are suffixed with ``name`` unless it is ``e``, so that two
    engineered tables can share one WITH clause.
    """
    label = ["spoofed"] if labelled else []
    suffix = "" if name == "e" else f"_{name}"
    s = "(PARTITION BY PRN ORDER BY RX_time, row_id)"

    def lag(c: str) -> str:
        return f"CASE WHEN PRN IS NOT NULL THEN lag({c}) OVER {s} END"

    def grp(fn: str, c: str) -> str:
        return f"CASE WHEN PRN IS NOT NULL THEN {fn}({c}) OVER (PARTITION BY PRN) END"

    w = (
        f"w{suffix} AS (SELECT *, "
        f"{lag('Pseudorange_m')} AS p_pr, {lag('RX_time')} AS p_rx, "
        f"{lag('Carrier_Doppler_hz')} AS p_dop, {lag('Carrier_phase')} AS p_ph, "
        f"{grp('avg', 'CN0')} AS m_cn0, {grp('stddev_samp', 'CN0')} AS s_cn0, "
        f"{grp('avg', 'Carrier_Doppler_hz')} AS m_dop, {grp('stddev_samp', 'Carrier_Doppler_hz')} AS s_dop, "
        f"{grp('avg', 'Pseudorange_m')} AS m_pr, {grp('stddev_samp', 'Pseudorange_m')} AS s_pr "
        f"FROM v{suffix})"
    )
    rate = (
        "(CASE WHEN p_rx IS NULL THEN NULL WHEN RX_time - p_rx = 0 THEN 0e0 ELSE "
        + ieee_div_sql("Pseudorange_m - p_pr", "RX_time - p_rx")
        + " END)"
    )
    dv = "0.190293672798e0 * Carrier_Doppler_hz"
    feats = [
        ("correlator_diff", "EC - LC"),
        ("correlator_ratio", ieee_div_sql("EC", "LC + 1e-6")),
        ("prompt_balance", ieee_div_sql("PC", "EC + LC + 1e-6")),
        ("PC_magnitude", "sqrt(PIP * PIP + PQP * PQP)"),
        ("pseudo_delta", "Pseudorange_m - p_pr"),
        ("time_delta", "RX_time - p_rx"),
        ("pseudo_rate", rate),
        ("doppler_velocity", dv),
        ("residual_PD", f"{rate} + {dv}"),
        ("doppler_delta", "Carrier_Doppler_hz - p_dop"),
        ("phase_jump", "abs(Carrier_phase - p_ph)"),
        ("cn0_zscore", "(CN0 - m_cn0) / (s_cn0 + 1e-6)"),
        ("clock_error", "RX_time - TOW"),
        ("CN0_prn_mean", "m_cn0"),
        ("CN0_prn_std", "s_cn0"),
        ("Carrier_Doppler_hz_prn_mean", "m_dop"),
        ("Carrier_Doppler_hz_prn_std", "s_dop"),
        ("Pseudorange_m_prn_mean", "m_pr"),
        ("Pseudorange_m_prn_std", "s_pr"),
    ]
    base = ["row_id", "coalesce(time, 0) AS time", "coalesce(PRN, '0') AS PRN"] + MEASUREMENT_COLUMNS
    if labelled:
        base.append("coalesce(spoofed, 0) AS spoofed")
    cols = base + [f"{fill_sql(x)} AS {n}" for n, x in feats]
    return f"{valid_cte(table, label, suffix)}, {w}, {name} AS (SELECT {', '.join(cols)} FROM w{suffix})"
