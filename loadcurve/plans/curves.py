"""Curve jobs: run records, cleaned curves, cutoffs, peaks and the scenario summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions import format_run_path as fmt_path
from loadcurve.functions import parse_scenario as parse_scenario_fields
from loadcurve.functions import round_load as round_load_expr
from loadcurve.operators import curves as C
from loadcurve.operators.campaigns import campaign_sessions as sessions_of
from loadcurve.schemas import CURVE_KEY, MAX_RETRY, THRESHOLDS_MS, TOTALS_METRICS
from loadcurve.session import read_table
from loadcurve.sources import runs as R

CLEAN_COLUMNS = [*CURVE_KEY, "target_iops", "run_id", "run_ts", "iops", "throughput", "resp_time"]


def run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per run of the current report: keys from the path, metrics from the totals line."""
    return R.run_records(read_table(spark, data_dir, "run_logs"))


def discover_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed run directory with its status: current, set_aside or malformed."""
    return (R.discover_runs(read_table(spark, data_dir, "run_logs"))
            .drop("totals_line"))


def parse_run_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct run folder path decoded, with a validity flag."""
    return R.parse_run_paths(read_table(spark, data_dir, "run_logs"))


def parse_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct scenario folder decoded, with the sweep generation of renamed folders."""
    return R.parse_scenario_folders(read_table(spark, data_dir, "run_logs"))


def format_run_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's folder path rebuilt from its decoded fields."""
    runs = run_records(spark, data_dir)
    return runs.select("run_id", fmt_path("dedup_ratio", "compression_ratio", "scenario_name",
                                          "target_iops", "is_max", "run_ts").alias("formatted_path"))


def parse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen totals metrics of each run's latest totals line."""
    return R.parse_totals(read_table(spark, data_dir, "run_logs"))


def round_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's achieved load rounded the way sweeps choose target loads."""
    return (run_records(spark, data_dir).where(F.col("iops").isNotNull())
            .select("run_id", "iops", round_load_expr("iops").alias("rounded_iops")))


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned curve points with every run-record column."""
    return C.clean_curves(run_records(spark, data_dir))


def clean_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load/latency curves: failed runs and max probes dropped, newest run per target kept."""
    return clean_points(spark, data_dir).select(*CLEAN_COLUMNS)


def latency_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curve and threshold (1-4 ms), the lowest interpolated load meeting it."""
    return C.latency_cutoffs(clean_curves(spark, data_dir), THRESHOLDS_MS)


def pivot_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curve, one '<t>ms_cutoff' column per threshold."""
    return C.pivot_cutoffs(clean_curves(spark, data_dir), THRESHOLDS_MS)


def curve_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curve, the highest load with its latency and the highest latency with its load."""
    return C.curve_peaks(clean_curves(spark, data_dir))


PEAK_RUN_COLUMNS = ["run_id", "target_iops", "run_ts", *TOTALS_METRICS]


def peak_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curve, the full run record of the point with the highest achieved load."""
    return C.peak_run(clean_points(spark, data_dir), PEAK_RUN_COLUMNS)


def _with_scenario_fields(summary: DataFrame) -> DataFrame:
    s = parse_scenario_fields(F.col("scenario_name"))
    cols = summary.columns
    at = cols.index("scenario_name") + 1
    return summary.select(*cols[:at],
                          s.getField("random_sequential").alias("random_sequential"),
                          s.getField("block_size_kb").alias("block_size_kb"),
                          s.getField("read_ratio").alias("read_ratio"),
                          *cols[at:])


def summarise(points: DataFrame) -> DataFrame:
    """Scenario summary of cleaned points (with run_id), scenario fields included."""
    return _with_scenario_fields(C.scenario_summary(points, THRESHOLDS_MS))


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: one row per curve with scenario fields, cutoffs, peaks and the peak run."""
    return summarise(clean_curves(spark, data_dir))


def order_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curve's points numbered by achieved load."""
    return (C.order_curve(clean_curves(spark, data_dir))
            .select(*CURVE_KEY, "target_iops", "point_no", "iops", "resp_time"))


def adjacent_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load step and latency jump between neighbouring points of each curve."""
    return C.adjacent_gaps(clean_curves(spark, data_dir))


def curve_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crossing of each latency threshold along each curve."""
    return C.curve_crossings(clean_curves(spark, data_dir), THRESHOLDS_MS)


def report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report position of each curve summary within its profile."""
    return (C.report_order(scenario_summary(spark, data_dir))
            .select(*CURVE_KEY, "report_rank", "grid_row", "grid_col"))


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run attempts that fail the success test iops > 0."""
    return (C.failed_runs(run_records(spark, data_dir))
            .select("run_id", *CURVE_KEY, "target_iops", "is_max", "run_ts", "iops", "reason"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curve and target, attempts, first success and whether the retry budget ran out."""
    return C.retry_outcomes(run_records(spark, data_dir), max_retry=MAX_RETRY)


def merged_generation_runs(run_logs: DataFrame) -> DataFrame:
    """Runs of the current sweep plus earlier sweeps kept in '<scenario>.<digits>' folders.

    A run folder with its own suffix stays excluded; generation is 0 for the
    current sweep and the folder's suffix number for earlier ones.
    """
    found = R.discover_runs(run_logs)
    earlier_sweep = ((F.col("status") == "set_aside") & (F.col("generation") >= 1)
                     & ~F.split("run_path", "/", -1).getItem(2).contains("."))
    return (found.where((F.col("status") == "current") | earlier_sweep)
            .select("run_id", "system", "dedup_ratio", "compression_ratio", "scenario_name",
                    "target_iops", "is_max", "run_ts", "generation",
                    *R.totals_metrics("totals_line")))


def merged_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean curves in merge mode: earlier sweeps in renamed scenario folders count too."""
    runs = C.current_generation(merged_generation_runs(read_table(spark, data_dir, "run_logs")),
                                "merge")
    return (C.clean_curves(runs)
            .select(*CURVE_KEY, "target_iops", "run_id", "run_ts", "iops", "resp_time",
                    "generation"))


def sweep_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each scenario's current sweep compares with the sweep before it, to see drift of a system."""
    return C.sweep_changes(merged_generation_runs(read_table(spark, data_dir, "run_logs")))


def curve_knees(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every curve, the load beyond which latency climbs steeply, and the room left above it."""
    return C.curve_knees(clean_curves(spark, data_dir))


def campaign_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches in which each system was under test, with the time lost between its runs."""
    found = R.discover_runs(read_table(spark, data_dir, "run_logs"))
    return sessions_of(found.where("status <> 'malformed'"))


# Reference SQL (DuckDB, over the landed tables registered as views under their
# names).  Each statement restates a job's result independently of the Spark
# plan; tests compare the two.

NUMBER_RE = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
RUN_PATH_RE = (r"^dedup([0-9]+)_comp([0-9]+)/((rand|seq)-bs([0-9]+)k-read([0-9]+))/"
               r"((?:rand|seq)-bs[0-9]+k-read[0-9]+)-iops([0-9]+|max)_"
               r"([0-9]{8}-(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9])$")

LATEST_LANDINGS_CTE = """latest_landings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at DESC) AS rn
    FROM run_logs) WHERE rn = 1)"""

PARSED_PATHS_CTE = f"""parsed_paths AS (
  SELECT run_path,
         regexp_extract(run_path, '{RUN_PATH_RE}',
                        ['d', 'c', 's', 'pat', 'bs', 'rd', 's2', 't', 'stamp']) AS m,
         regexp_full_match(run_path, '{RUN_PATH_RE}')
           AND m['s'] = m['s2']
           AND try_strptime(m['stamp'], '%Y%m%d-%H%M%S') IS NOT NULL AS valid
  FROM (SELECT DISTINCT run_path FROM run_logs))"""

RUN_RECORDS_CTE = f"""{LATEST_LANDINGS_CTE},
{PARSED_PATHS_CTE},
run_records AS (
  SELECT run_id, system,
         TRY_CAST(m['d'] AS INTEGER) AS dedup_ratio, TRY_CAST(m['c'] AS INTEGER) AS compression_ratio,
         m['s'] AS scenario_name, m['pat'] AS random_sequential,
         TRY_CAST(m['bs'] AS INTEGER) AS block_size_kb, TRY_CAST(m['rd'] AS INTEGER) AS read_ratio,
         CASE WHEN m['t'] <> 'max' THEN TRY_CAST(m['t'] AS BIGINT) END AS target_iops,
         m['t'] = 'max' AS is_max,
         strptime(m['stamp'], '%Y%m%d-%H%M%S') AS run_ts,
         v[3] AS iops, v[4] AS throughput, v[5] AS blocksize, v[6] AS read_pct,
         v[7] AS resp_time, v[8] AS read_resp, v[9] AS write_resp, v[10] AS read_max,
         v[11] AS write_max, v[12] AS resp_stddev, v[13] AS queue_depth,
         v[14] AS cpu_sys_u, v[15] AS cpu_sys
  FROM (
    SELECT l.run_id, l.system, p.m, p.valid,
           list_transform(regexp_extract_all(coalesce(l.totals_line, ''), '\\S+'),
                          lambda t: CASE WHEN regexp_full_match(t, '{NUMBER_RE}')
                                         THEN TRY_CAST(t AS DOUBLE) END) AS v
    FROM latest_landings l JOIN parsed_paths p USING (run_path))
  WHERE valid)"""

CLEAN_POINTS_CTE = """clean_points AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY system, dedup_ratio, compression_ratio, scenario_name, target_iops
      ORDER BY run_ts DESC, run_id DESC) AS rn
    FROM run_records WHERE iops IS NOT NULL AND NOT is_max) WHERE rn = 1)"""

KEY = "system, dedup_ratio, compression_ratio, scenario_name"

LATENCY_SEGMENTS_CTE = f"""lat_points AS (
  SELECT *,
         CAST(row_number() OVER w AS INTEGER) AS point_no,
         lead(iops) OVER w AS next_iops, lead(resp_time) OVER w AS next_resp
  FROM clean_points WHERE resp_time IS NOT NULL
  WINDOW w AS (PARTITION BY {KEY} ORDER BY iops, target_iops)),
thresholds AS (SELECT unnest([1.0, 2.0, 3.0, 4.0]) AS threshold_ms),
crossings AS (
  SELECT {KEY}, threshold_ms, point_no,
         iops + (resp_time - threshold_ms) * (next_iops - iops)
              / ((resp_time - threshold_ms) - (next_resp - threshold_ms)) AS crossing_iops,
         CASE WHEN next_resp > resp_time THEN 'up' ELSE 'down' END AS direction
  FROM lat_points CROSS JOIN thresholds
  WHERE next_resp IS NOT NULL
    AND sign(resp_time - threshold_ms) <> sign(next_resp - threshold_ms)),
latency_cutoffs AS (
  SELECT c.system, c.dedup_ratio, c.compression_ratio, c.scenario_name, t.threshold_ms,
         min(x.crossing_iops) AS cutoff_iops
  FROM (SELECT DISTINCT {KEY} FROM lat_points) c CROSS JOIN thresholds t
  LEFT JOIN crossings x USING ({KEY}, threshold_ms)
  GROUP BY ALL)"""

PIVOT_CUTOFFS_CTE = f"""pivot_cutoffs AS (
  SELECT {KEY},
         max(cutoff_iops) FILTER (WHERE threshold_ms = 1.0) AS "1ms_cutoff",
         max(cutoff_iops) FILTER (WHERE threshold_ms = 2.0) AS "2ms_cutoff",
         max(cutoff_iops) FILTER (WHERE threshold_ms = 3.0) AS "3ms_cutoff",
         max(cutoff_iops) FILTER (WHERE threshold_ms = 4.0) AS "4ms_cutoff"
  FROM latency_cutoffs GROUP BY ALL)"""

PEAKS_CTE = f"""peak_run AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY iops DESC, run_ts, run_id) AS rn
    FROM clean_points) WHERE rn = 1),
slowest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY resp_time DESC, run_ts, run_id) AS rn
    FROM clean_points WHERE resp_time IS NOT NULL) WHERE rn = 1),
curve_peaks AS (
  SELECT p.system, p.dedup_ratio, p.compression_ratio, p.scenario_name,
         p.iops AS max_iops, p.resp_time AS latency_at_max_iops,
         s.resp_time AS max_latency, s.iops AS iops_at_max_latency
  FROM peak_run p LEFT JOIN slowest s USING ({KEY}))"""

SCENARIO_SUMMARY_CTE = f"""scenario_summary AS (
  SELECT p.system, p.dedup_ratio, p.compression_ratio, p.scenario_name,
         p.random_sequential, p.block_size_kb, p.read_ratio,
         c."1ms_cutoff", c."2ms_cutoff", c."3ms_cutoff", c."4ms_cutoff",
         k.max_iops, k.latency_at_max_iops, k.max_latency, k.iops_at_max_latency,
         p.run_id AS peak_run_id, p.target_iops AS peak_target_iops,
         p.run_ts AS peak_run_ts, p.throughput AS peak_throughput
  FROM peak_run p JOIN curve_peaks k USING ({KEY})
  LEFT JOIN pivot_cutoffs c USING ({KEY}))"""

REPORT_ORDER_CTE = """report_order AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY system, dedup_ratio, compression_ratio
      ORDER BY random_sequential, block_size_kb, read_ratio DESC, scenario_name) AS INTEGER)
      AS report_rank,
    CAST(dense_rank() OVER (PARTITION BY system, dedup_ratio, compression_ratio
      ORDER BY random_sequential, block_size_kb) AS INTEGER) AS grid_row,
    CAST(row_number() OVER (PARTITION BY system, dedup_ratio, compression_ratio,
      random_sequential, block_size_kb ORDER BY read_ratio DESC, scenario_name) AS INTEGER)
      AS grid_col
  FROM scenario_summary)"""

CURVE_CTES = ",\n".join([RUN_RECORDS_CTE, CLEAN_POINTS_CTE, LATENCY_SEGMENTS_CTE,
                         PIVOT_CUTOFFS_CTE, PEAKS_CTE, SCENARIO_SUMMARY_CTE, REPORT_ORDER_CTE])


def _with(select: str) -> str:
    return f"WITH {CURVE_CTES}\n{select}"


RUN_RECORDS_SQL = _with("SELECT * FROM run_records")

PARSE_RUN_PATH_SQL = _with("""
SELECT run_path, valid,
       CASE WHEN valid THEN TRY_CAST(m['d'] AS INTEGER) END AS dedup_ratio,
       CASE WHEN valid THEN TRY_CAST(m['c'] AS INTEGER) END AS compression_ratio,
       CASE WHEN valid THEN m['s'] END AS scenario_name,
       CASE WHEN valid AND m['t'] <> 'max' THEN TRY_CAST(m['t'] AS BIGINT) END AS target_iops,
       CASE WHEN valid THEN m['t'] = 'max' END AS is_max,
       CASE WHEN valid THEN strptime(m['stamp'], '%Y%m%d-%H%M%S') END AS run_ts
FROM parsed_paths""")

PARSE_SCENARIO_SQL = """
WITH folders AS (
  SELECT DISTINCT split_part(run_path, '/', 2) AS scenario_folder
  FROM run_logs WHERE len(string_split(run_path, '/')) >= 2),
m AS (
  SELECT scenario_folder,
         regexp_full_match(scenario_folder, '((rand|seq)-bs([0-9]+)k-read([0-9]+))([.]([0-9]+))?') AS ok,
         regexp_extract(scenario_folder, '^((rand|seq)-bs([0-9]+)k-read([0-9]+))([.]([0-9]+))?$',
                        ['s', 'pat', 'bs', 'rd', 'dot', 'gen']) AS g
  FROM folders)
SELECT scenario_folder,
       CASE WHEN ok THEN g['s'] END AS scenario_name,
       CASE WHEN ok THEN g['pat'] END AS random_sequential,
       CASE WHEN ok THEN TRY_CAST(g['bs'] AS INTEGER) END AS block_size_kb,
       CASE WHEN ok THEN TRY_CAST(g['rd'] AS INTEGER) END AS read_ratio,
       CASE WHEN ok THEN coalesce(TRY_CAST(nullif(g['gen'], '') AS INTEGER), 0) END AS generation
FROM m"""

DISCOVER_RUNS_SQL = f"""
WITH {LATEST_LANDINGS_CTE},
stripped AS (
  SELECT *,
    CASE WHEN len(string_split(run_path, '/')) = 3
         THEN split_part(run_path, '/', 1) || '/'
              || regexp_replace(split_part(run_path, '/', 2), '[.][^/]+$', '') || '/'
              || regexp_replace(split_part(run_path, '/', 3), '[.][^/]+$', '')
         ELSE run_path END AS bare
  FROM latest_landings),
checked AS (
  SELECT *,
    regexp_extract(run_path, '{RUN_PATH_RE}', ['d','c','s','pat','bs','rd','s2','t','stamp']) AS a,
    regexp_extract(bare, '{RUN_PATH_RE}', ['d','c','s','pat','bs','rd','s2','t','stamp']) AS b
  FROM stripped),
status AS (
  SELECT *,
    CASE WHEN regexp_full_match(run_path, '{RUN_PATH_RE}') AND a['s'] = a['s2']
              AND try_strptime(a['stamp'], '%Y%m%d-%H%M%S') IS NOT NULL THEN 'current'
         WHEN regexp_full_match(bare, '{RUN_PATH_RE}') AND b['s'] = b['s2']
              AND try_strptime(b['stamp'], '%Y%m%d-%H%M%S') IS NOT NULL THEN 'set_aside'
         ELSE 'malformed' END AS status
  FROM checked)
SELECT run_id, system, run_path, status,
       CASE WHEN status <> 'malformed' THEN TRY_CAST(b['d'] AS INTEGER) END AS dedup_ratio,
       CASE WHEN status <> 'malformed' THEN TRY_CAST(b['c'] AS INTEGER) END AS compression_ratio,
       CASE WHEN status <> 'malformed' THEN b['s'] END AS scenario_name,
       CASE WHEN status <> 'malformed' AND b['t'] <> 'max' THEN TRY_CAST(b['t'] AS BIGINT) END AS target_iops,
       CASE WHEN status <> 'malformed' THEN b['t'] = 'max' END AS is_max,
       CASE WHEN status <> 'malformed' THEN strptime(b['stamp'], '%Y%m%d-%H%M%S') END AS run_ts,
       CASE WHEN status = 'malformed' THEN NULL
            WHEN NOT contains(split_part(run_path, '/', 2), '.') THEN 0
            WHEN regexp_full_match(split_part(run_path, '/', 2), '[^.]*[.][0-9]+')
              THEN TRY_CAST(regexp_extract(split_part(run_path, '/', 2), '[.]([0-9]+)$', 1) AS INTEGER)
       END AS generation
FROM status"""

FORMAT_RUN_PATH_SQL = _with("""
SELECT run_id,
       'dedup' || dedup_ratio || '_comp' || compression_ratio || '/' || scenario_name || '/'
       || scenario_name || '-iops' || CASE WHEN is_max THEN 'max' ELSE CAST(target_iops AS VARCHAR) END
       || '_' || strftime(run_ts, '%Y%m%d-%H%M%S') AS formatted_path
FROM run_records""")

PARSE_TOTALS_SQL = f"""
WITH {LATEST_LANDINGS_CTE}
SELECT run_id, v[3] AS iops, v[4] AS throughput, v[5] AS blocksize, v[6] AS read_pct,
       v[7] AS resp_time, v[8] AS read_resp, v[9] AS write_resp, v[10] AS read_max,
       v[11] AS write_max, v[12] AS resp_stddev, v[13] AS queue_depth, v[14] AS cpu_sys_u,
       v[15] AS cpu_sys
FROM (SELECT run_id,
             list_transform(regexp_extract_all(coalesce(totals_line, ''), '\\S+'),
                            lambda t: CASE WHEN regexp_full_match(t, '{NUMBER_RE}')
                                           THEN TRY_CAST(t AS DOUBLE) END) AS v
      FROM latest_landings)"""

CLEAN_CURVES_SQL = _with(f"""
SELECT {KEY}, target_iops, run_id, run_ts, iops, throughput, resp_time FROM clean_points""")

LATENCY_CUTOFFS_SQL = _with("SELECT * FROM latency_cutoffs")

PIVOT_CUTOFFS_SQL = _with("SELECT * FROM pivot_cutoffs")

CURVE_PEAKS_SQL = _with("SELECT * FROM curve_peaks")

PEAK_RUN_SQL = _with(f"""
SELECT {KEY}, run_id, target_iops, run_ts, iops, throughput, blocksize, read_pct, resp_time,
       read_resp, write_resp, read_max, write_max, resp_stddev, queue_depth, cpu_sys_u, cpu_sys
FROM peak_run""")

SCENARIO_SUMMARY_SQL = _with("SELECT * FROM scenario_summary")

ORDER_CURVE_SQL = _with(f"""
SELECT {KEY}, target_iops,
       CAST(row_number() OVER (PARTITION BY {KEY} ORDER BY iops, target_iops) AS INTEGER) AS point_no,
       iops, resp_time
FROM clean_points""")

ADJACENT_GAPS_SQL = _with(f"""
SELECT {KEY}, point_no, target_iops, prev_target_iops, iops - prev_iops AS iops_gap,
       abs(resp_time - prev_resp) AS latency_gap
FROM (SELECT *, lag(target_iops) OVER w AS prev_target_iops, lag(iops) OVER w AS prev_iops,
             lag(resp_time) OVER w AS prev_resp
      FROM lat_points WINDOW w AS (PARTITION BY {KEY} ORDER BY point_no))
WHERE point_no >= 2""")

CURVE_CROSSINGS_SQL = _with("SELECT * FROM crossings")

REPORT_ORDER_SQL = _with(f"SELECT {KEY}, report_rank, grid_row, grid_col FROM report_order")

FAILED_RUNS_SQL = _with(f"""
SELECT run_id, {KEY}, target_iops, is_max, run_ts, iops,
       CASE WHEN iops IS NULL THEN 'no_result' ELSE 'no_load' END AS reason
FROM run_records WHERE NOT coalesce(iops > 0, false)""")

RETRY_OUTCOMES_SQL = _with(f"""
SELECT {KEY}, is_max, target_iops, count(*) AS attempts,
       CAST(min(attempt) FILTER (WHERE ok) AS INTEGER) AS first_success,
       NOT coalesce(bool_or(ok AND attempt <= 3), false) AS exhausted,
       arg_max(ok, attempt) AS last_ok
FROM (SELECT *, row_number() OVER (PARTITION BY {KEY}, is_max, target_iops
                                   ORDER BY run_ts, run_id) AS attempt,
             coalesce(iops > 0, false) AS ok
      FROM run_records)
GROUP BY ALL""")

MERGED_GENERATIONS_SQL = f"""
WITH found AS ({DISCOVER_RUNS_SQL}),
{LATEST_LANDINGS_CTE},
runs AS (
  SELECT f.*, v[3] AS iops, v[7] AS resp_time
  FROM found f JOIN (
    SELECT run_id, list_transform(regexp_extract_all(coalesce(totals_line, ''), '\\S+'),
                                  lambda t: CASE WHEN regexp_full_match(t, '{NUMBER_RE}')
                                                 THEN TRY_CAST(t AS DOUBLE) END) AS v
    FROM latest_landings) USING (run_id)
  WHERE status = 'current'
     OR (status = 'set_aside' AND generation >= 1
         AND NOT contains(split_part(run_path, '/', 3), '.')))
SELECT {KEY}, target_iops, run_id, run_ts, iops, resp_time, generation
FROM (SELECT *, row_number() OVER (PARTITION BY {KEY}, target_iops
                                   ORDER BY run_ts DESC, run_id DESC) AS rn
      FROM runs WHERE iops IS NOT NULL AND NOT is_max)
WHERE rn = 1"""

CURVE_KNEES_SQL = f"""WITH {CURVE_CTES},
loads AS (SELECT {KEY}, iops, avg(resp_time) AS resp_time FROM clean_points WHERE resp_time IS NOT NULL GROUP BY ALL),
ends AS (SELECT {KEY}, min(iops) AS x0, max(iops) AS x1, arg_min(resp_time, iops) AS y0, arg_max(resp_time, iops) AS y1
         FROM loads GROUP BY ALL),
below AS (SELECT l.*, x1, CASE WHEN x1 > x0 THEN y0 + (iops - x0) * (y1 - y0) / (x1 - x0) - resp_time END AS depth
          FROM loads l JOIN ends USING ({KEY})),
deepest AS (SELECT *, max(depth) OVER (PARTITION BY {KEY}) AS most FROM below),
knees AS (SELECT {KEY}, min(iops) AS knee_iops, arg_min(resp_time, iops) AS knee_ms
          FROM deepest WHERE most > 1e-9 AND depth >= most - 1e-9 GROUP BY ALL)
SELECT {KEY}, knee_iops, knee_ms, x1 AS max_iops, 100 * (x1 - knee_iops) / x1 AS headroom_pct
FROM ends LEFT JOIN knees USING ({KEY})"""

CAMPAIGN_SESSIONS_SQL = f"""WITH found AS ({DISCOVER_RUNS_SQL}),
starts AS (SELECT system, run_ts, count(*) AS runs FROM found WHERE status <> 'malformed' GROUP BY ALL),
gaps AS (SELECT *, date_diff('second', lag(run_ts) OVER w, run_ts) AS since FROM starts WINDOW w AS (PARTITION BY system ORDER BY run_ts)),
numbered AS (SELECT *, sum(CASE WHEN since <= 3990 THEN 0 ELSE 1 END) OVER (PARTITION BY system ORDER BY run_ts) AS session_no FROM gaps),
sessions AS (SELECT system, CAST(session_no AS INTEGER) AS session_no, min(run_ts) AS started_at,
                    max(run_ts) + INTERVAL 390 SECOND AS ended_at, CAST(sum(runs) AS BIGINT) AS runs,
                    CAST(sum(CASE WHEN since <= 3990 THEN least(since, 390) ELSE 390 END) AS BIGINT) AS busy_seconds
             FROM numbered GROUP BY ALL)
SELECT *, date_diff('second', started_at, ended_at) - busy_seconds AS idle_seconds FROM sessions"""

REFERENCE_SQL = {
    "curve_knees": CURVE_KNEES_SQL,
    "campaign_sessions": CAMPAIGN_SESSIONS_SQL,
    "run_records": RUN_RECORDS_SQL,
    "parse_run_path": PARSE_RUN_PATH_SQL,
    "parse_scenario": PARSE_SCENARIO_SQL,
    "discover_runs": DISCOVER_RUNS_SQL,
    "format_run_path": FORMAT_RUN_PATH_SQL,
    "parse_totals": PARSE_TOTALS_SQL,
    "clean_curves": CLEAN_CURVES_SQL,
    "merged_generations": MERGED_GENERATIONS_SQL,
    "latency_cutoffs": LATENCY_CUTOFFS_SQL,
    "pivot_cutoffs": PIVOT_CUTOFFS_SQL,
    "curve_peaks": CURVE_PEAKS_SQL,
    "peak_run": PEAK_RUN_SQL,
    "scenario_summary": SCENARIO_SUMMARY_SQL,
    "order_curve": ORDER_CURVE_SQL,
    "adjacent_gaps": ADJACENT_GAPS_SQL,
    "curve_crossings": CURVE_CROSSINGS_SQL,
    "report_order": REPORT_ORDER_SQL,
    "failed_runs": FAILED_RUNS_SQL,
    "retry_outcomes": RETRY_OUTCOMES_SQL,
}
