"""Report jobs: archived systems, cross-system comparison, chart data, landing quality,
and the written report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions import latency_to_ms
from loadcurve.operators import compare as CMP
from loadcurve.operators import curves as C
from loadcurve.operators import fitting as FT
from loadcurve.plans import curves as PC
from loadcurve.plans.curves import (
    CURVE_CTES,
    DISCOVER_RUNS_SQL,
    KEY,
    LATEST_LANDINGS_CTE,
    NUMBER_RE,
    PARSE_TOTALS_SQL,
)
from loadcurve.schemas import CURVE_KEY, GRID_POINTS, MAX_DEGREE, MAX_FIT_ERROR, THRESHOLDS_MS
from loadcurve.session import data_key, read_table, work_dir
from loadcurve.sources import archives as A
from loadcurve.sources import runs as R
from loadcurve.sources import telemetry as ST
from loadcurve.sources.runs import tokens
from loadcurve.sources.sinks import new_version, publish, write_curves, write_report


def read_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished curve files of archived systems, one labelled point per line."""
    return A.read_curves(read_table(spark, data_dir, "result_files"))


def import_archived_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run result files of archived systems as run records, read by header name."""
    return A.import_archived_runs(read_table(spark, data_dir, "result_files"))


ARCHIVED_PEAK_FIELDS = ("target_iops", "run_ts", "throughput")


def archived_summary(runs: DataFrame) -> DataFrame:
    """Scenario summaries of archived run records (no run_id: newest and peak ties by run_ts)."""
    points = C.clean_curves(runs, newest_first=[F.col("run_ts").desc()])
    return PC._with_scenario_fields(C.scenario_summary(
        points, THRESHOLDS_MS, tiebreak=("run_ts",), peak_fields=ARCHIVED_PEAK_FIELDS))


def archived_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived systems summarised like live ones: one row per curve with a clean point."""
    return archived_summary(import_archived_runs(spark, data_dir))


def all_system_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and archived curve summaries stacked by column name, tagged by source."""
    live = PC.scenario_summary(spark, data_dir).withColumn("source", F.lit("live"))
    archived = archived_report(spark, data_dir).withColumn("source", F.lit("archived"))
    return CMP.union_results(archived, live).select(
        *[c for c in archived.columns if c != "source"], "peak_run_id", "source")


def system_points(spark: SparkSession, data_dir: str, measured_only: bool = True) -> DataFrame:
    """Every system's curve points: clean curves of live systems, finished curves of the others.

    A system found in run_logs is live; a system only in the archived files
    contributes its read_curves points, with `measured_only` those that have a load.
    """
    live = (PC.clean_curves(spark, data_dir)
            .select(*CURVE_KEY, F.lit(None).cast("int").alias("line_no"), "target_iops", "iops", "resp_time"))
    live_systems = read_table(spark, data_dir, "run_logs").select("system").distinct()
    archived = (read_curves(spark, data_dir).where(F.col("iops").isNotNull() | F.lit(not measured_only))
                .join(live_systems, "system", "left_anti")
                .select(*CURVE_KEY, "line_no", "target_iops", "iops", "resp_time"))
    return live.unionByName(archived)


def chosen_systems(spark: SparkSession, data_dir: str,
                   systems: Sequence[str] | None) -> DataFrame:
    """The systems to compare: the given names, or every live system when None."""
    if systems is None:
        return read_table(spark, data_dir, "run_logs").select("system").distinct()
    if len(set(systems)) < 2:
        raise ValueError("a comparison needs two or more distinct systems")
    return spark.createDataFrame([(s,) for s in sorted(set(systems))], "system string")


def common_scenarios(spark: SparkSession, data_dir: str,
                     systems: Sequence[str] | None = None) -> DataFrame:
    """Profile and scenario pairs that every chosen system measured."""
    return CMP.common_triples(system_points(spark, data_dir),
                              chosen_systems(spark, data_dir, systems))


def cutoff_comparison_matrix(spark: SparkSession, data_dir: str,
                             systems: Sequence[str] | None = None) -> DataFrame:
    """Side-by-side latency cutoffs of the chosen systems on every common scenario."""
    return CMP.cutoff_matrix(system_points(spark, data_dir),
                             chosen_systems(spark, data_dir, systems), THRESHOLDS_MS)


def comparison_report(spark: SparkSession, data_dir: str,
                      systems: Sequence[str] | None = None) -> DataFrame:
    """Chosen systems' curves and cutoffs overlaid on every common scenario."""
    return CMP.comparison_rows(system_points(spark, data_dir, measured_only=False),
                               chosen_systems(spark, data_dir, systems), THRESHOLDS_MS)


def system_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All systems, live and archived, ranked by load at each latency on every scenario they share."""
    return CMP.rank_systems(system_points(spark, data_dir), THRESHOLDS_MS)


def write_repaired_curves(spark: SparkSession, runs: DataFrame, found: DataFrame, out_dir: str) -> DataFrame:
    """Check finished curves against archived runs and write anew those missing or stale.

    Each call writes a new version below `out_dir`: 'status', which is returned, and 'curves' with the
    points of repaired curves, oldest run first. The archived files themselves are left alone.
    """
    points = C.clean_curves(runs, newest_first=[F.col("run_ts").desc()])
    version = new_version()
    checked = CMP.check_curves(points, found)
    checked.write.parquet(f"{out_dir}/{version}/status")
    status = spark.read.schema(checked.schema).parquet(f"{out_dir}/{version}/status")
    broken = status.where("status IN ('missing', 'stale')")
    write_curves(points.join(broken, list(CURVE_KEY), "left_semi")
                 .select(*CURVE_KEY, "target_iops", "run_ts", "iops", "throughput", "resp_time"),
                 f"{out_dir}/{version}/curves")
    publish(spark, out_dir, version)
    return status


def repair_archived_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every archived system's finished curves; those missing or stale are written anew."""
    return write_repaired_curves(spark, import_archived_runs(spark, data_dir), read_curves(spark, data_dir),
                                 f"{work_dir(spark)}/repaired_curves/{data_key(data_dir)}")


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data behind each curve's chart: actual points, cutoffs, guide lines and the fit."""
    points = PC.clean_curves(spark, data_dir)
    # One row per curve has all that its points give; those without a measured latency have guide lines too.
    along = F.array_sort(F.collect_list(F.struct("iops", "target_iops", "resp_time")))
    series = C.with_next_measured(points).groupBy(*CURVE_KEY).agg(
        along.alias("points"), F.max("iops").alias("max_iops"),
        *C.cutoff_aggs(THRESHOLDS_MS, F.col("iops"), F.col("resp_time"), F.col("next_iops"), F.col("next_resp")))

    def row(name: str, seq: Column, threshold: Column, iops: Column, latency: Column) -> Column:
        return F.struct(F.lit(name).alias("series"), seq.cast("int").alias("seq"), threshold.cast("double").alias("threshold_ms"),
                        iops.alias("iops"), latency.alias("resp_time"))

    actual = F.transform("points", lambda p, i: row("actual", i + 1, F.lit(None), p["iops"], p["resp_time"]))
    lines = []
    for t in THRESHOLDS_MS:
        level, cutoff = F.lit(float(t)), F.col(f"`{C.threshold_name(t)}`")
        lines += [row("cutoff", level, level, cutoff, level),
                  row("guide", level, level, F.coalesce(cutoff, F.col("max_iops")), level)]
    drawn = F.filter(F.array(*lines), lambda r: r["iops"].isNotNull())
    measured = series.select(*CURVE_KEY, F.inline(F.concat(actual, drawn)))
    fits = FT.fit_polynomial(points, MAX_DEGREE, GRID_POINTS)
    polyfit = FT.fitted_curve(fits, MAX_FIT_ERROR, GRID_POINTS).select(
        *CURVE_KEY, F.lit("polyfit").alias("series"), F.col("grid_no").alias("seq"),
        F.lit(None).cast("double").alias("threshold_ms"), "iops", "resp_time")
    return measured.unionByName(polyfit)


def bad_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ingest sets aside or repairs in each raw table, counted by reason.

    Each raw table is reduced to per-run counts before the one join against the
    landed run ids, then to a handful of totals.
    """
    run_logs = read_table(spark, data_dir, "run_logs")
    landed = run_logs.select("run_id").distinct().withColumn("landed", F.lit(True))
    found = R.discover_runs(run_logs)
    totals = R.parse_totals(run_logs).select("run_id", "iops")
    blank = F.coalesce(F.col("totals_line").rlike(r"^\s*\z"), F.lit(True))
    runs = (found.join(totals, "run_id", "left")
            .agg(F.count(F.when(F.col("status") == "set_aside", 1)).alias("set_aside"),
                 F.count(F.when(F.col("status") == "malformed", 1)).alias("malformed"),
                 F.count(F.when((F.col("status") == "current")
                                & blank, 1))
                 .alias("no_totals"),
                 F.count(F.when((F.col("status") == "current")
                                & ~blank
                                & F.col("iops").isNull(), 1)).alias("bad_totals")))
    relanded = run_logs.agg((F.count(F.lit(1)) - F.count_distinct("run_id")).alias("relanded"))
    run_reasons = runs.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).cast("bigint").alias("row_count"))
        for r in ("set_aside", "malformed", "no_totals", "bad_totals")])))
    relanded_rows = relanded.select(F.lit("relanded").alias("reason"),
                                    F.col("relanded").cast("bigint").alias("row_count"))

    # Copies share their identity, so each line is reduced to its identity and
    # flags before the shuffle; the line text never crosses the network.
    named = ST.node_id("file_name").isNotNull()
    short = named & F.col("line").contains("%") & (F.size(tokens("line")) < 30)
    node = (read_table(spark, data_dir, "node_lines")
            .select("run_id", "file_name", "line_no", named.alias("named"), short.alias("short"))
            .groupBy("run_id", "file_name", "line_no", "named", "short")
            .agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("run_id")
            .agg(F.sum(F.col("copies") - 1).alias("redelivered"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(~F.col("named"), 1)).alias("no_node_id"),
                 F.count(F.when(F.col("short"), 1)).alias("short_sample"))
            .join(landed, "run_id", "left")
            .agg(F.sum("redelivered").alias("redelivered"),
                 F.sum(F.when(F.col("landed").isNull(), F.col("lines"))).alias("orphan"),
                 F.sum("no_node_id").alias("no_node_id"),
                 F.sum("short_sample").alias("short_sample")))
    node_reasons = node.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).cast("bigint").alias("row_count"))
        for r in ("redelivered", "orphan", "no_node_id", "short_sample")])))

    bad_tokens = F.size(F.filter(F.slice(tokens("line"), 2, 13),
                                 lambda t: latency_to_ms(t).isNull()))
    bad = F.when(F.col("line").contains("total-"), bad_tokens).otherwise(F.lit(0))
    qos = (read_table(spark, data_dir, "qos_lines")
           .select("run_id", "line_no", bad.alias("bad"))
           .groupBy("run_id", "line_no", "bad")
           .agg(F.count(F.lit(1)).alias("copies"))
           .groupBy("run_id")
           .agg(F.sum(F.col("copies") - 1).alias("redelivered"),
                F.count(F.lit(1)).alias("lines"),
                F.sum("bad").alias("bad_duration"))
           .join(landed, "run_id", "left")
           .agg(F.sum("redelivered").alias("redelivered"),
                F.sum(F.when(F.col("landed").isNull(), F.col("lines"))).alias("orphan"),
                F.sum("bad_duration").alias("bad_duration")))
    qos_reasons = qos.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).cast("bigint").alias("row_count"))
        for r in ("redelivered", "orphan", "bad_duration")])))

    def tagged(df, table):
        return df.select(F.lit(table).alias("table_name"), "reason", "row_count")

    return (tagged(relanded_rows.unionByName(run_reasons), "run_logs")
            .unionByName(tagged(node_reasons, "node_lines"))
            .unionByName(tagged(qos_reasons, "qos_lines"))
            .where(F.col("row_count") > 0))


REPORT_COLUMNS = [
    *CURVE_KEY, "random_sequential", "block_size_kb", "read_ratio",
    "1ms_cutoff", "2ms_cutoff", "3ms_cutoff", "4ms_cutoff", "max_iops", "latency_at_max_iops",
    "max_latency", "iops_at_max_latency", "peak_run_id", "peak_target_iops", "peak_run_ts",
    "peak_throughput", "report_rank", "grid_row",
]


def build_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(cleaned points, ordered summaries) of the current report."""
    points = PC.clean_curves(spark, data_dir)
    summaries = C.report_order(PC.summarise(points))
    return points, summaries.select(*[F.col(f"`{c}`") for c in REPORT_COLUMNS])


def create_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the whole report; return the stacked summaries in report order.

    Written under out_dir (default: the shared working folder): each curve's
    cleaned points oldest first, replacing curves recomputed; one summary per
    scenario; summaries stacked per profile and overall (no overall file when
    no curve has points).
    """
    target = out_dir or f"{work_dir(spark)}/report/{data_key(data_dir)}"
    points, summaries = build_report(spark, data_dir)
    return write_report(spark, points, summaries, target).select(
        *[F.col(f"`{c}`") for c in REPORT_COLUMNS])



# Reference SQL (DuckDB) for the report jobs; see loadcurve.plans.curves.
def _num_sql(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '{NUMBER_RE}') THEN TRY_CAST({v} AS DOUBLE) END"


_CURVE_FILE_RE = (r"^([^/]+)/dedup([0-9]+)_comp([0-9]+)/((?:rand|seq)-bs[0-9]+k-read[0-9]+)"
                  r"/results[.]csv$")
_RUN_FILE_RE = (r"^([^/]+)/dedup([0-9]+)_comp([0-9]+)/((?:rand|seq)-bs[0-9]+k-read[0-9]+)/"
                r"((?:rand|seq)-bs[0-9]+k-read[0-9]+)-iops([0-9]+|max)_"
                r"([0-9]{8}-(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9])/result[.]csv$")
_STAMP_RE = r"[0-9]{8}-(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"
_F = "vals[list_position(names, '{0}')]"

ARCHIVE_CTES = f"""result_lines AS (SELECT DISTINCT ON (file_path, line_no) * FROM result_files),
headers AS (SELECT file_path, string_split(line, ',') AS names FROM result_lines WHERE line_no = 1),
read_curves AS (
  SELECT k['sys'] AS system, TRY_CAST(k['d'] AS INTEGER) AS dedup_ratio,
         TRY_CAST(k['c'] AS INTEGER) AS compression_ratio, k['s'] AS scenario_name, line_no,
         CASE WHEN regexp_full_match({_F.format("target_iops")}, '[+-]?[0-9]+')
              THEN TRY_CAST({_F.format("target_iops")} AS BIGINT) END AS target_iops,
         CASE WHEN regexp_full_match({_F.format("timestamp")}, '{_STAMP_RE}')
              THEN try_strptime({_F.format("timestamp")}, '%Y%m%d-%H%M%S') END AS run_ts,
         {_num_sql(_F.format("iops"))} AS iops,
         {_num_sql(_F.format("throughput"))} AS throughput,
         {_num_sql(_F.format("resp_time"))} AS resp_time
  FROM (SELECT l.file_path, l.line_no, string_split(l.line, ',') AS vals, h.names,
               regexp_extract(l.file_path, '{_CURVE_FILE_RE}', ['sys', 'd', 'c', 's']) AS k
        FROM result_lines l LEFT JOIN headers h USING (file_path)
        WHERE regexp_full_match(l.file_path, '{_CURVE_FILE_RE}')
          AND l.line_no > 1 AND l.line <> '')),
run_files AS (
  SELECT file_path, regexp_extract(file_path, '{_RUN_FILE_RE}',
                                   ['sys', 'd', 'c', 's', 's2', 't', 'stamp']) AS k
  FROM (SELECT DISTINCT file_path FROM result_lines)
  WHERE regexp_full_match(file_path, '{_RUN_FILE_RE}')),
archived_runs AS (
  SELECT k['sys'] AS system, TRY_CAST(k['d'] AS INTEGER) AS dedup_ratio,
         TRY_CAST(k['c'] AS INTEGER) AS compression_ratio, k['s'] AS scenario_name,
         CASE WHEN k['t'] <> 'max' THEN TRY_CAST(k['t'] AS BIGINT) END AS target_iops,
         k['t'] = 'max' AS is_max, strptime(k['stamp'], '%Y%m%d-%H%M%S') AS run_ts,
         {_num_sql(_F.format("iops"))} AS iops,
         {_num_sql(_F.format("throughput"))} AS throughput,
         {_num_sql(_F.format("resp_time"))} AS resp_time,
         CASE WHEN names IS NOT NULL THEN map_from_entries(list_transform(
           list_filter(range(1, len(names) + 1),
                       lambda i: names[i] NOT IN ('target_iops', 'timestamp')
                                 AND list_position(names, names[i]) = i),
           lambda i: {{'key': names[i], 'value': {_num_sql("vals[i]")}}})) END AS metrics
  FROM (SELECT f.*, h.names, string_split(v.line, ',') AS vals
        FROM run_files f LEFT JOIN headers h USING (file_path)
        LEFT JOIN (SELECT * FROM result_lines WHERE line_no = 2) v USING (file_path))
  WHERE k['s'] = k['s2'] AND try_strptime(k['stamp'], '%Y%m%d-%H%M%S') IS NOT NULL),
archived_clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEY}, target_iops ORDER BY run_ts DESC) AS rn
    FROM archived_runs WHERE iops IS NOT NULL AND NOT is_max) WHERE rn = 1),
a_lat AS (
  SELECT *, lead(iops) OVER w AS next_iops, lead(resp_time) OVER w AS next_resp
  FROM archived_clean WHERE resp_time IS NOT NULL
  WINDOW w AS (PARTITION BY {KEY} ORDER BY iops, target_iops)),
a_cut AS (
  SELECT {KEY},
         min(CASE WHEN sign(resp_time - 1) <> sign(next_resp - 1)
             THEN iops + (resp_time - 1) * (next_iops - iops) / (resp_time - next_resp) END) AS c1,
         min(CASE WHEN sign(resp_time - 2) <> sign(next_resp - 2)
             THEN iops + (resp_time - 2) * (next_iops - iops) / (resp_time - next_resp) END) AS c2,
         min(CASE WHEN sign(resp_time - 3) <> sign(next_resp - 3)
             THEN iops + (resp_time - 3) * (next_iops - iops) / (resp_time - next_resp) END) AS c3,
         min(CASE WHEN sign(resp_time - 4) <> sign(next_resp - 4)
             THEN iops + (resp_time - 4) * (next_iops - iops) / (resp_time - next_resp) END) AS c4
  FROM a_lat GROUP BY ALL),
a_peak AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY iops DESC, run_ts) AS rn
    FROM archived_clean) WHERE rn = 1),
a_slow AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY resp_time DESC, run_ts) AS rn
    FROM archived_clean WHERE resp_time IS NOT NULL) WHERE rn = 1),
archived_report AS (
  SELECT p.system, p.dedup_ratio, p.compression_ratio, p.scenario_name,
         split_part(p.scenario_name, '-', 1) AS random_sequential,
         TRY_CAST(regexp_extract(p.scenario_name, '-bs([0-9]+)k', 1) AS INTEGER) AS block_size_kb,
         TRY_CAST(regexp_extract(p.scenario_name, '-read([0-9]+)$', 1) AS INTEGER) AS read_ratio,
         c.c1 AS "1ms_cutoff", c.c2 AS "2ms_cutoff", c.c3 AS "3ms_cutoff", c.c4 AS "4ms_cutoff",
         p.iops AS max_iops, p.resp_time AS latency_at_max_iops,
         s.resp_time AS max_latency, s.iops AS iops_at_max_latency,
         p.target_iops AS peak_target_iops, p.run_ts AS peak_run_ts,
         p.throughput AS peak_throughput
  FROM a_peak p LEFT JOIN a_cut c USING ({KEY}) LEFT JOIN a_slow s USING ({KEY})),
live_systems AS (SELECT DISTINCT system FROM run_logs),
system_points AS (
  SELECT {KEY}, target_iops, iops, resp_time FROM clean_points
  UNION ALL
  SELECT {KEY}, target_iops, iops, resp_time FROM read_curves
  WHERE iops IS NOT NULL AND system NOT IN (SELECT system FROM live_systems)),
chosen AS (SELECT system FROM live_systems),
common AS (
  SELECT dedup_ratio, compression_ratio, scenario_name
  FROM (SELECT DISTINCT p.system, dedup_ratio, compression_ratio, scenario_name
        FROM system_points p JOIN chosen USING (system))
  GROUP BY ALL HAVING count(*) = (SELECT count(*) FROM chosen)),
common_points AS (
  SELECT p.* FROM system_points p JOIN chosen USING (system)
  JOIN common USING (dedup_ratio, compression_ratio, scenario_name)),
cp_lat AS (
  SELECT *, lead(iops) OVER w AS next_iops, lead(resp_time) OVER w AS next_resp
  FROM common_points WHERE resp_time IS NOT NULL
  WINDOW w AS (PARTITION BY {KEY} ORDER BY iops, target_iops)),
common_cutoffs AS (
  SELECT c.system, c.dedup_ratio, c.compression_ratio, c.scenario_name, t.threshold_ms,
         min(CASE WHEN sign(l.resp_time - t.threshold_ms) <> sign(l.next_resp - t.threshold_ms)
             THEN l.iops + (l.resp_time - t.threshold_ms) * (l.next_iops - l.iops)
                  / (l.resp_time - l.next_resp) END) AS cutoff_iops
  FROM (SELECT DISTINCT {KEY} FROM cp_lat) c
  CROSS JOIN (SELECT unnest([1.0, 2.0, 3.0, 4.0]) AS threshold_ms) t
  LEFT JOIN cp_lat l USING ({KEY})
  GROUP BY ALL)"""


def _report(select: str) -> str:
    return f"WITH {CURVE_CTES},\n{ARCHIVE_CTES}\n{select}"


READ_CURVES_SQL = _report("SELECT * FROM read_curves")
IMPORT_ARCHIVED_RUNS_SQL = _report("SELECT * FROM archived_runs")
ARCHIVED_REPORT_SQL = _report("SELECT * FROM archived_report")
ALL_SYSTEM_SUMMARIES_SQL = _report("""
SELECT *, NULL::BIGINT AS peak_run_id, 'archived' AS source FROM archived_report
UNION ALL
SELECT system, dedup_ratio, compression_ratio, scenario_name, random_sequential, block_size_kb,
       read_ratio, "1ms_cutoff", "2ms_cutoff", "3ms_cutoff", "4ms_cutoff", max_iops,
       latency_at_max_iops, max_latency, iops_at_max_latency, peak_target_iops, peak_run_ts,
       peak_throughput, peak_run_id, 'live' FROM scenario_summary""")
COMMON_SCENARIOS_SQL = _report("SELECT * FROM common")
CUTOFF_COMPARISON_MATRIX_SQL = _report("""
SELECT dedup_ratio, compression_ratio, scenario_name, threshold_ms,
       map_from_entries(list({'key': system, 'value': cutoff_iops})) AS cutoffs
FROM common_cutoffs GROUP BY ALL""")
COMPARISON_REPORT_SQL = _report(f"""
SELECT {KEY}, 'actual' AS kind, NULL::DOUBLE AS threshold_ms, target_iops, iops, resp_time
FROM common_points
UNION ALL
SELECT {KEY}, 'cutoff', threshold_ms, NULL::BIGINT, cutoff_iops, threshold_ms FROM common_cutoffs""")
CREATE_REPORT_SQL = _report("""
SELECT * EXCLUDE (grid_col) FROM report_order""")
_BAD_LINES = """
WITH {latest},
parse_totals AS ({totals}),
landed AS (SELECT DISTINCT run_id FROM run_logs),
n AS (SELECT run_id, file_name, line_no, count(*) AS copies, any_value(line) AS line
      FROM node_lines GROUP BY ALL),
q AS (SELECT run_id, line_no, count(*) AS copies, any_value(line) AS line
      FROM qos_lines GROUP BY ALL),
found AS ({discover}),
counts AS (
  SELECT 'run_logs' AS table_name, 'relanded' AS reason,
         (SELECT count(*) - count(DISTINCT run_id) FROM run_logs) AS row_count
  UNION ALL SELECT 'run_logs', 'set_aside', count(*) FILTER (WHERE status = 'set_aside') FROM found
  UNION ALL SELECT 'run_logs', 'malformed', count(*) FILTER (WHERE status = 'malformed') FROM found
  UNION ALL SELECT 'run_logs', 'no_totals', count(*) FROM found f JOIN latest_landings l USING (run_id)
            WHERE f.status = 'current' AND coalesce(trim(l.totals_line) = '', true)
  UNION ALL SELECT 'run_logs', 'bad_totals', count(*) FROM found f JOIN latest_landings l USING (run_id)
            JOIN parse_totals t USING (run_id)
            WHERE f.status = 'current' AND NOT coalesce(trim(l.totals_line) = '', true)
              AND t.iops IS NULL
  UNION ALL SELECT 'node_lines', 'redelivered', sum(copies - 1) FROM n
  UNION ALL SELECT 'node_lines', 'orphan', count(*) FILTER (WHERE run_id NOT IN (SELECT run_id FROM landed)) FROM n
  UNION ALL SELECT 'node_lines', 'no_node_id',
            count(*) FILTER (WHERE NOT regexp_full_match(file_name, '.*-[0-9]+_sysstat-x[.]log')) FROM n
  UNION ALL SELECT 'node_lines', 'short_sample',
            count(*) FILTER (WHERE regexp_full_match(file_name, '.*-[0-9]+_sysstat-x[.]log')
                             AND contains(line, '%') AND len(regexp_extract_all(line, '\\S+')) < 30) FROM n
  UNION ALL SELECT 'qos_lines', 'redelivered', sum(copies - 1) FROM q
  UNION ALL SELECT 'qos_lines', 'orphan', count(*) FILTER (WHERE run_id NOT IN (SELECT run_id FROM landed)) FROM q
  UNION ALL SELECT 'qos_lines', 'bad_duration', sum(len(list_filter(regexp_extract_all(line, '\\S+')[2:14],
            lambda t: regexp_extract(t, '([0-9.]+)(us|ms)', 2) = ''
                      OR TRY_CAST(regexp_extract(t, '([0-9.]+)(us|ms)', 1) AS DOUBLE) IS NULL)))
            FROM q WHERE contains(line, 'total-'))
SELECT table_name, reason, CAST(row_count AS BIGINT) AS row_count FROM counts WHERE row_count > 0"""
BAD_LINE_REPORT_SQL = (_BAD_LINES.replace("{latest}", LATEST_LANDINGS_CTE)
                       .replace("{totals}", PARSE_TOTALS_SQL)
                       .replace("{discover}", DISCOVER_RUNS_SQL))

REFERENCE_SQL = {
    "read_curves": READ_CURVES_SQL,
    "import_archived_runs": IMPORT_ARCHIVED_RUNS_SQL,
    "archived_report": ARCHIVED_REPORT_SQL,
    "all_system_summaries": ALL_SYSTEM_SUMMARIES_SQL,
    "common_scenarios": COMMON_SCENARIOS_SQL,
    "cutoff_comparison_matrix": CUTOFF_COMPARISON_MATRIX_SQL,
    "comparison_report": COMPARISON_REPORT_SQL,
    "create_report": CREATE_REPORT_SQL,
    "bad_line_report": BAD_LINE_REPORT_SQL,
}
