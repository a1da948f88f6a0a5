"""Sweep jobs: where each curve's adaptive sweep stands and what to measure next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import sweeps as S
from loadcurve.plans.curves import CURVE_CTES, KEY, clean_curves, run_records
from loadcurve.schemas import (
    EXTRA_PCT,
    FLOOR_THRESHOLD_PCT,
    INCREMENTAL_START,
    INCREMENTAL_STEP,
    LATENCY_GAP_MS,
    MAX_COUNT,
    MIN_COUNT,
    MIN_IOPS,
)
from loadcurve.session import read_table


def probe_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curve, the max-probe outcome and the rounded peak adaptive sweeps start from."""
    return S.probe_peaks(run_records(spark, data_dir))


def saturation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rounded peak and a load a few percent beyond it, per curve with a peak."""
    return S.saturation_targets(run_records(spark, data_dir), EXTRA_PCT)


def latency_floor_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curve's halving-chain walk: plateau, floor, next halving or count reached."""
    return S.latency_floor_search(run_records(spark, data_dir), FLOOR_THRESHOLD_PCT, MIN_IOPS, MIN_COUNT)


def bisect_latency_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midpoint of each curve's largest latency jump, and whether to measure it."""
    return S.bisect_latency_gap(run_records(spark, data_dir), LATENCY_GAP_MS, MIN_COUNT, MAX_COUNT)


def bisect_load_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midpoint of each curve's widest load gap, proposed while points are too few."""
    return S.bisect_load_gap(run_records(spark, data_dir), MIN_COUNT)


def untried_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sweep rule's proposals that have not been tried on their curve."""
    return S.untried_candidates(run_records(spark, data_dir), EXTRA_PCT, FLOOR_THRESHOLD_PCT, MIN_IOPS,
                                LATENCY_GAP_MS, MIN_COUNT, MAX_COUNT)


def incremental_sweep_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incremental-mode load ladder of each curve with a peak, marking loads tried."""
    return S.incremental_targets(run_records(spark, data_dir), INCREMENTAL_START, INCREMENTAL_STEP)


def sweep_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curve: the adaptive sweep's phase, the next load to measure and its flags."""
    return S.sweep_status(run_records(spark, data_dir), EXTRA_PCT, FLOOR_THRESHOLD_PCT, MIN_IOPS,
                          LATENCY_GAP_MS, MIN_COUNT, MAX_COUNT)


def planned_workloads(spark: SparkSession, data_dir: str, scenario_list: Sequence[str] = ()) -> DataFrame:
    """Every planned workload of each live system in measuring order; a scenario list keeps only its names."""
    return S.planned_workloads(read_table(spark, data_dir, "run_logs"), scenario_list)


def campaign_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system and planned curve of the default campaign: measured, failed only or not started."""
    return S.campaign_progress(read_table(spark, data_dir, "run_logs"),
                               run_records(spark, data_dir), clean_curves(spark, data_dir))



# Reference SQL (DuckDB) for the sweep jobs; see loadcurve.plans.curves.
def round_load_sql(x: str) -> str:
    """round_load restated with exact decimal rounding, one literal scale per digit count."""
    # Whole-number rounding goes through the double's shortest text, which is exact
    # for the ties that matter there.  Below 10, rounding the binary value to one
    # decimal and truncating moves up exactly when the fraction exceeds 0.95.
    d = f"CAST(CAST(CAST({x} AS DOUBLE) AS VARCHAR) AS DECIMAL(38,10))"
    a = f"abs(CAST({x} AS DOUBLE))"
    one = f"sign({x}) * (floor({a}) + CASE WHEN {a} - floor({a}) > 0.95 THEN 1 ELSE 0 END)"
    ladder = [f"WHEN abs({x}) < 10 THEN CAST({one} AS DECIMAL(38,10))",
              f"WHEN abs({x}) < 100 THEN round_even({d}, 0)"]
    for digits in range(3, 19):
        scale = (3 - digits) if digits >= 6 else (2 - digits)
        ladder.append(f"WHEN abs({x}) < 1e{digits} THEN round_even({d}, {scale})")
    return f"CAST(trunc(CASE {' '.join(ladder)} END) AS BIGINT)"


_K = KEY
_SWEEP_CTES = f"""{CURVE_CTES},
probes AS (SELECT * FROM run_records WHERE is_max),
newest_ok_probe AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_K} ORDER BY run_ts DESC, run_id DESC) AS rn
    FROM probes WHERE iops > 0) WHERE rn = 1),
probe_peaks AS (
  SELECT a.system, a.dedup_ratio, a.compression_ratio, a.scenario_name, a.probe_attempts,
         o.run_id AS probe_run_id, o.iops AS probe_iops,
         {round_load_sql("o.iops")} AS peak_iops, o.run_id IS NULL AS no_peak
  FROM (SELECT {_K}, count(*) AS probe_attempts FROM probes GROUP BY ALL) a
  LEFT JOIN newest_ok_probe o USING ({_K})),
tried AS (SELECT DISTINCT {_K}, target_iops FROM run_records WHERE target_iops IS NOT NULL),
latest_attempts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_K}, target_iops
                                 ORDER BY run_ts DESC, run_id DESC) AS rn
    FROM run_records WHERE NOT is_max) WHERE rn = 1),
gap_points AS (
  SELECT *, row_number() OVER w AS pos, lag(iops) OVER w AS prev_iops,
         lag(resp_time) OVER w AS prev_resp, count(*) OVER (PARTITION BY {_K}) AS point_count
  FROM latest_attempts WHERE iops IS NOT NULL AND resp_time IS NOT NULL
  WINDOW w AS (PARTITION BY {_K} ORDER BY iops, target_iops)),
latency_gap AS (
  SELECT {_K}, point_count, latency_gap, midpoint_iops,
         point_count < 20 AND NOT (point_count > 10 AND latency_gap < 20)
           AND NOT EXISTS (SELECT 1 FROM tried t WHERE t.system = g.system
             AND t.dedup_ratio = g.dedup_ratio AND t.compression_ratio = g.compression_ratio
             AND t.scenario_name = g.scenario_name AND t.target_iops = g.midpoint_iops) AS proposed
  FROM (SELECT *, abs(resp_time - prev_resp) AS latency_gap,
               {round_load_sql("(iops + prev_iops) / 2")} AS midpoint_iops,
               row_number() OVER (PARTITION BY {_K} ORDER BY abs(resp_time - prev_resp) DESC, pos) AS r
        FROM gap_points WHERE pos >= 2) g WHERE r = 1),
load_gap AS (
  SELECT {_K}, point_count, iops_gap, midpoint_iops,
         point_count < 10
           AND NOT EXISTS (SELECT 1 FROM tried t WHERE t.system = g.system
             AND t.dedup_ratio = g.dedup_ratio AND t.compression_ratio = g.compression_ratio
             AND t.scenario_name = g.scenario_name AND t.target_iops = g.midpoint_iops) AS proposed
  FROM (SELECT *, iops - prev_iops AS iops_gap,
               {round_load_sql("(iops + prev_iops) / 2")} AS midpoint_iops,
               row_number() OVER (PARTITION BY {_K} ORDER BY iops - prev_iops DESC, pos) AS r
        FROM gap_points WHERE pos >= 2) g WHERE r = 1),
saturation AS (
  SELECT s.*, t.target_iops IS NOT NULL AS measured
  FROM (SELECT {_K}, 1 AS step, peak_iops AS target_iops FROM probe_peaks WHERE NOT no_peak
        UNION ALL
        SELECT {_K}, 2, beyond FROM (
          SELECT *, {round_load_sql("peak_iops * CAST(1.05 AS DOUBLE)")} AS beyond
          FROM probe_peaks WHERE NOT no_peak) WHERE beyond <> peak_iops) s
  LEFT JOIN tried t USING ({_K}, target_iops)),
chain AS (
  WITH RECURSIVE c(system, dedup_ratio, compression_ratio, scenario_name, k, target_iops) AS (
    SELECT {_K}, 0, peak_iops FROM probe_peaks WHERE NOT no_peak
    UNION ALL
    SELECT {_K}, k + 1, greatest({round_load_sql("target_iops / 2")}, 100) FROM c WHERE k < 64)
  SELECT * FROM c),
links AS (
  SELECT ch.*, coalesce(a.iops > 0 AND a.resp_time IS NOT NULL, false) AS ok, a.resp_time,
         EXISTS (SELECT 1 FROM chain e WHERE e.system = ch.system AND e.dedup_ratio = ch.dedup_ratio
                 AND e.compression_ratio = ch.compression_ratio
                 AND e.scenario_name = ch.scenario_name AND e.k < ch.k
                 AND e.target_iops = ch.target_iops) AS repeat
  FROM chain ch LEFT JOIN latest_attempts a USING ({_K}, target_iops)),
walk AS (
  SELECT *, lag(target_iops) OVER w AS prev_target,
         repeat OR NOT ok
           OR NOT coalesce(lag(CASE WHEN ok THEN resp_time END) OVER w - resp_time
                           > 0.05 * lag(CASE WHEN ok THEN resp_time END) OVER w, false) AS stop
  FROM links WINDOW w AS (PARTITION BY {_K} ORDER BY k)),
ends AS (
  SELECT {_K}, min(k) FILTER (WHERE k >= 1 AND stop) AS end_k FROM walk
  GROUP BY ALL HAVING bool_or(k = 0 AND ok)),
floor_search AS (
  SELECT w.system, w.dedup_ratio, w.compression_ratio, w.scenario_name,
         CASE WHEN w.repeat THEN 'floor'
              WHEN NOT w.ok THEN CASE WHEN coalesce(n.cnt, 0) < 10 THEN 'next' ELSE 'count_reached' END
              ELSE 'plateau' END AS status,
         CASE WHEN w.repeat THEN w.prev_target ELSE w.target_iops END AS target_iops,
         CAST((SELECT count(*) FROM walk v WHERE v.system = w.system AND v.dedup_ratio = w.dedup_ratio
               AND v.compression_ratio = w.compression_ratio AND v.scenario_name = w.scenario_name
               AND v.k BETWEEN 1 AND w.k AND v.ok) AS INTEGER) AS chain_points
  FROM walk w JOIN ends e USING ({_K})
  LEFT JOIN (SELECT {_K}, count(*) FILTER (WHERE iops > 0 AND resp_time IS NOT NULL) AS cnt
             FROM latest_attempts GROUP BY ALL) n USING ({_K})
  WHERE w.k = e.end_k)"""


def _sweep(select: str) -> str:
    return f"WITH {_SWEEP_CTES}\n{select}"


PROBE_PEAKS_SQL = _sweep("SELECT * FROM probe_peaks")
SATURATION_TARGETS_SQL = _sweep("SELECT * FROM saturation")
LATENCY_FLOOR_SEARCH_SQL = _sweep("SELECT * FROM floor_search")
BISECT_LATENCY_GAP_SQL = _sweep("SELECT * FROM latency_gap")
BISECT_LOAD_GAP_SQL = _sweep("SELECT * FROM load_gap")
INCREMENTAL_SWEEP_TARGETS_SQL = _sweep(f"""
SELECT l.system, l.dedup_ratio, l.compression_ratio, l.scenario_name, l.target_iops,
       l.peak_iops, t.target_iops IS NOT NULL AS measured
FROM (SELECT {_K}, probe_iops AS peak_iops,
             unnest(generate_series(10000, CAST((floor(probe_iops / 10000) + 2) * 10000 AS BIGINT),
                                    10000)) AS target_iops
      FROM probe_peaks WHERE NOT no_peak) l
LEFT JOIN tried t USING ({_K}, target_iops)""")
UNTRIED_CANDIDATES_SQL = _sweep(f"""
SELECT {_K}, target_iops, list_sort(list_distinct(list(source))) AS source
FROM (SELECT {_K}, target_iops, 'saturation' AS source FROM saturation
      UNION ALL SELECT {_K}, target_iops, 'floor' FROM floor_search WHERE status = 'next'
      UNION ALL SELECT {_K}, midpoint_iops, 'latency_gap' FROM latency_gap WHERE proposed
      UNION ALL SELECT {_K}, midpoint_iops, 'load_gap' FROM load_gap WHERE proposed) c
WHERE target_iops IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tried t WHERE t.system = c.system AND t.dedup_ratio = c.dedup_ratio
                  AND t.compression_ratio = c.compression_ratio
                  AND t.scenario_name = c.scenario_name AND t.target_iops = c.target_iops)
GROUP BY ALL""")
CAMPAIGN_PROGRESS_SQL = _sweep(f"""
, matrix AS (
  SELECT d AS dedup_ratio, c AS compression_ratio, pat || '-bs' || bs || 'k-read' || rd AS scenario_name
  FROM (SELECT unnest([1, 3, 5]) AS d) CROSS JOIN (SELECT unnest([1, 3, 5]) AS c)
  CROSS JOIN (SELECT 'rand' AS pat, unnest([4, 8, 16, 32]) AS bs
              UNION ALL SELECT 'seq', unnest([32, 64, 128]))
  CROSS JOIN (SELECT unnest([100, 70, 50, 30, 0]) AS rd))
SELECT p.system, p.dedup_ratio, p.compression_ratio, p.scenario_name,
       coalesce(r.runs, 0) AS runs, coalesce(c.points, 0) AS points,
       CASE WHEN coalesce(r.runs, 0) = 0 THEN 'not_started'
            WHEN coalesce(c.points, 0) = 0 THEN 'failed_only' ELSE 'measured' END AS status
FROM (SELECT s.system, m.* FROM (SELECT DISTINCT system FROM run_logs) s CROSS JOIN matrix m) p
LEFT JOIN (SELECT {_K}, count(*) AS runs FROM run_records GROUP BY ALL) r USING ({_K})
LEFT JOIN (SELECT {_K}, count(*) AS points FROM clean_points GROUP BY ALL) c USING ({_K})""")

REFERENCE_SQL = {
    "probe_peaks": PROBE_PEAKS_SQL,
    "saturation_targets": SATURATION_TARGETS_SQL,
    "latency_floor_search": LATENCY_FLOOR_SEARCH_SQL,
    "bisect_latency_gap": BISECT_LATENCY_GAP_SQL,
    "bisect_load_gap": BISECT_LOAD_GAP_SQL,
    "incremental_sweep_targets": INCREMENTAL_SWEEP_TARGETS_SQL,
    "untried_candidates": UNTRIED_CANDIDATES_SQL,
    "campaign_progress": CAMPAIGN_PROGRESS_SQL,
}
