"""Queries on attacks over time, and the repaired log, over a data folder.

They read ``rx_obs``, the detector's probabilities ``log_scores`` (``row_id, p``) and ``fleet_obs``, the logs of
several receivers in one table.  The ``*_SQL`` constants restate the results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoofscan.operators import attacks, cleaning, fleet, smoothing
from spoofscan.plans.jobs import write_table
from spoofscan.plans.sql_text import valid_cte
from spoofscan.sources.tables import output_dir, read_table


def timed_valid(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Valid rows of a raw table whose receiver time is known."""
    raw = read_table(spark, data_dir, table)
    return cleaning.valid_observations(raw.where(cleaning.has_known_time(raw)))


KNOWN_TIME_SQL = "RX_time IS NOT NULL AND NOT isnan(RX_time) AND NOT isinf(RX_time)"


def detection_latency(spark: SparkSession, data_dir: str, threshold: float = attacks.ALARM_THRESHOLD) -> DataFrame:
    """Seconds from the start of each attack episode to the first row that the detector flags."""
    return attacks.detection_latency(timed_valid(spark, data_dir, "rx_obs"), read_table(spark, data_dir, "log_scores"), threshold)


DETECTION_LATENCY_SQL = f"""
WITH k AS (SELECT * FROM rx_obs WHERE {KNOWN_TIME_SQL}), {valid_cte('k')},
s AS (SELECT row_id, PRN, RX_time, coalesce(spoofed, 0) AS y, coalesce(p >= 0.18 AND NOT isnan(p), false) AS hit,
             row_number() OVER (PARTITION BY PRN ORDER BY RX_time, row_id) AS pos
      FROM v LEFT JOIN log_scores USING (row_id) WHERE PRN IS NOT NULL),
t AS (SELECT *, pos - row_number() OVER (PARTITION BY PRN ORDER BY RX_time, row_id) AS run FROM s WHERE y = 1)
SELECT PRN, arg_min(row_id, pos) AS first_row_id, min(RX_time) AS start_rx_time, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE hit)::BIGINT AS flagged_rows, min(RX_time) FILTER (WHERE hit) - min(RX_time) AS latency_s
FROM t GROUP BY PRN, run
"""


def fleet_attack_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacks per satellite over all receivers: span, episodes, and receivers hit and tracking."""
    return attacks.fleet_attacks(timed_valid(spark, data_dir, "fleet_obs"))


FLEET_ATTACK_EVENTS_SQL = f"""
WITH k AS (SELECT * FROM fleet_obs WHERE {KNOWN_TIME_SQL}), {valid_cte('k', ['receiver', 'spoofed'])},
s AS (SELECT row_id, receiver, PRN, RX_time, coalesce(spoofed, 0) AS y,
             row_number() OVER (PARTITION BY receiver, PRN ORDER BY RX_time, row_id) AS pos FROM v WHERE PRN IS NOT NULL),
t AS (SELECT *, pos - row_number() OVER (PARTITION BY receiver, PRN ORDER BY RX_time, row_id) AS run FROM s WHERE y = 1),
ep AS (SELECT receiver, PRN, min(row_id) AS id, min(RX_time) AS a, max(RX_time) AS b, count(*) AS n FROM t GROUP BY receiver, PRN, run),
o AS (SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY PRN ORDER BY a, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     THEN 0 ELSE 1 END AS opens FROM ep),
g AS (SELECT *, sum(opens) OVER (PARTITION BY PRN ORDER BY a, id ROWS UNBOUNDED PRECEDING) AS attack FROM o),
x AS (SELECT PRN, min(a) AS a, max(b) AS b, count(*) AS episodes, sum(n) AS n, count(DISTINCT receiver) AS hit FROM g GROUP BY PRN, attack)
SELECT x.PRN, a AS start_rx_time, b AS end_rx_time, episodes::BIGINT AS episodes, n::BIGINT AS spoofed_rows,
       hit::BIGINT AS receivers_hit, count(DISTINCT v.receiver)::BIGINT AS receivers_tracking
FROM x JOIN v ON v.PRN = x.PRN AND v.RX_time BETWEEN a AND b GROUP BY ALL
"""


def fleet_integrity_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast range and phase part per receiver, satellite and minute, beside the other receivers' median."""
    raw = read_table(spark, data_dir, "fleet_obs")
    known = cleaning.is_known(raw, "RX_time") & cleaning.is_known(raw, "Pseudorange_m") & cleaning.is_known(raw, "Carrier_phase")
    return fleet.range_drifts(cleaning.valid_observations(raw.where(F.col("PRN").isNotNull() & known)))


FLEET_INTEGRITY_MONITOR_SQL = f"""
WITH k AS (SELECT * FROM fleet_obs WHERE PRN IS NOT NULL AND isfinite(RX_time) AND isfinite(Pseudorange_m) AND isfinite(Carrier_phase)),
{valid_cte('k', ['receiver', 'spoofed'])},
m AS (SELECT receiver, PRN, floor(RX_time / 60)::BIGINT AS minute, count(*) AS rows, count(*) FILTER (WHERE spoofed = 1) AS spoofed,
             median(Pseudorange_m + 0.190293672798e0 * Carrier_phase) AS level FROM v GROUP BY ALL),
d AS (SELECT receiver, PRN, minute, rows, spoofed, (level - lag(level) OVER s) / (60 * (minute - lag(minute) OVER s)) AS drift
      FROM m WINDOW s AS (PARTITION BY receiver, PRN ORDER BY minute))
SELECT d.*, median(o.drift) AS fleet_drift
FROM d LEFT JOIN d o ON o.PRN = d.PRN AND o.minute = d.minute AND o.receiver <> d.receiver GROUP BY ALL
"""


def smooth_attack_scores(spark: SparkSession, data_dir: str, neutral: float = smoothing.NEUTRAL_SCORE, memory: float = smoothing.MEMORY) -> DataFrame:
    """Scores of the whole log with the attack probability that the scores around them support."""
    places = read_table(spark, data_dir, "rx_obs").select("row_id", "PRN", "RX_time")
    scored = read_table(spark, data_dir, "log_scores").join(places, "row_id", "left")
    return smoothing.smooth_scores(scored, neutral, memory).select("row_id", "PRN", "p", "p_attack")


def repair_observation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled log with one spelling per satellite and no repeated rows, written for the feature job."""
    path = output_dir(spark, data_dir, "repaired-log")
    write_table(cleaning.repair_log(read_table(spark, data_dir, "rx_obs")), path)
    return spark.read.parquet(path)


REPAIR_OBSERVATION_LOG_SQL = r"""
WITH n AS (SELECT * REPLACE (CASE WHEN regexp_full_match(PRN, '[ \t]*[A-Za-z][0-9]{1,2}[ \t]*')
                                  THEN upper(trim(PRN, ' ' || chr(9))[1]) || lpad(trim(PRN, ' ' || chr(9))[2:], 2, '0') ELSE PRN END AS PRN)
           FROM rx_obs)
SELECT min(row_id) AS row_id, time, PRN, Carrier_Doppler_hz, Pseudorange_m, RX_time, TOW, Carrier_phase, EC, LC, PC, PIP, PQP, CN0,
       spoofed, count(*)::BIGINT AS copies
FROM n GROUP BY ALL
"""
