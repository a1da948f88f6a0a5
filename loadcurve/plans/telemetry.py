"""Telemetry jobs: samples, means, pivots, coverage and the persisted run-record ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve import functions as FN
from loadcurve.operators import curves as C
from loadcurve.operators import telemetry as TM
from loadcurve.operators.curves import threshold_name
from loadcurve.plans import curves as PC
from loadcurve.plans.curves import NUMBER_RE
from loadcurve.schemas import (
    CURVE_KEY,
    NODE_DROPPED,
    NODE_FIELDS,
    NODE_METRICS,
    NODE_PERCENT,
    QOS_METRICS,
    THRESHOLDS_MS,
)
from loadcurve.session import data_key, read_table, work_dir
from loadcurve.sources import runs as R
from loadcurve.sources import telemetry as ST
from loadcurve.sources.sinks import latest_version, new_version, publish, write_runs
from loadcurve.sources.runs import tokens


def parse_node_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-node log sample lines as typed samples, node id from the file name."""
    return ST.parse_node_samples(read_table(spark, data_dir, "node_lines"))


def parse_qos_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-system latency-breakdown sample lines as thirteen latencies in ms."""
    return ST.parse_qos_samples(read_table(spark, data_dir, "qos_lines"))


def node_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each node metric over active samples, per run and node."""
    return TM.node_averages(parse_node_samples(spark, data_dir))


def qos_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each latency component over active samples, per run."""
    return TM.qos_averages(parse_qos_samples(spark, data_dir))


def pivot_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's per-node means gathered into one map keyed '<node>_<metric>'."""
    return TM.pivot_nodes(TM.node_means_wide(parse_node_samples(spark, data_dir)))


def active_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples read, idle and active per run and log, to check collector health."""
    return TM.sample_counts(parse_node_samples(spark, data_dir),
                            parse_qos_samples(spark, data_dir))


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct percentage token of node samples with its value.

    Repeated deliveries of a line add no new token, so tokens are taken straight
    from the sample lines and de-duplicated map-side; no line shuffle is needed.
    """
    lines = (read_table(spark, data_dir, "node_lines")
             .where(F.col("line").contains("%") & F.col("file_name").rlike(ST.NODE_FILE_PATTERN)))
    # The line is split once: the lambda's argument stands for the finished token array.
    picked = F.flatten(F.transform(F.array(tokens("line")),
                                   lambda t: F.array(*[F.get(t, i) for i in (0, 12, 13, 16)])))
    return (lines.select(F.explode(picked).alias("token")).where(F.col("token").isNotNull())
            .distinct().select("token", FN.parse_percent("token").alias("value")))


def latency_to_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct duration token of whole-system samples in milliseconds (no line shuffle)."""
    lines = read_table(spark, data_dir, "qos_lines").where(F.col("line").contains("total-"))
    toks = tokens("line")
    return (lines.select(F.explode(F.slice(toks, 2, 13)).alias("token"))
            .distinct().select("token", FN.latency_to_ms("token").alias("ms")))


def telemetry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs without telemetry logs and logs whose run never landed.

    Line identities are de-duplicated with a one-byte sample flag instead of the
    line text, so the shuffle of the largest table carries only the identity.
    """
    landed = (read_table(spark, data_dir, "run_logs").select("run_id").distinct()
              .withColumn("landed", F.lit(True)))
    node_lines = (read_table(spark, data_dir, "node_lines")
                  .select("run_id", "file_name", "line_no",
                          F.col("line").contains("%").alias("sample"))
                  .distinct()
                  .withColumn("named", ST.node_id("file_name").isNotNull()))
    node = node_lines.groupBy("run_id").agg(
        F.count_distinct(F.when(F.col("named"), F.col("file_name"))).alias("node_files"),
        F.count_distinct(F.when(~F.col("named"), F.col("file_name"))).alias("unnamed_files"),
        F.count(F.when(F.col("named") & F.col("sample"), F.lit(1))).alias("node_samples"))
    qos = (read_table(spark, data_dir, "qos_lines")
           .select("run_id", "line_no", F.col("line").contains("total-").alias("sample"))
           .distinct()
           .groupBy("run_id")
           .agg(F.count(F.when(F.col("sample"), F.lit(1))).alias("qos_samples")))
    return (landed.join(node, "run_id", "full").join(qos, "run_id", "full")
            .select("run_id",
                    F.coalesce("landed", F.lit(False)).alias("landed"),
                    F.coalesce("node_files", F.lit(0)).cast("bigint").alias("node_files"),
                    F.coalesce("unnamed_files", F.lit(0)).cast("bigint").alias("unnamed_files"),
                    F.coalesce("node_samples", F.lit(0)).cast("bigint").alias("node_samples"),
                    F.coalesce("qos_samples", F.lit(0)).cast("bigint").alias("qos_samples")))


def qos_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and p99 storage latency per run over active samples."""
    return TM.latency_quantiles(parse_qos_samples(spark, data_dir))


def steady_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's latency means with and without its warm-up, so that caches still filling don't count."""
    return TM.steady_averages(parse_qos_samples(spark, data_dir))


def store_latency_sketches(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write one latency sketch per run as a new version below `out_dir`, and return the stored table."""
    version = new_version()
    TM.latency_sketches(parse_qos_samples(spark, data_dir)).write.parquet(f"{out_dir}/{version}")
    publish(spark, out_dir, version)
    return spark.read.schema("run_id bigint, sketch binary").parquet(latest_version(spark, out_dir))


def latency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage latency quantiles of every measured run, curve, data profile and system, from stored sketches."""
    sketches = store_latency_sketches(spark, data_dir, f"{work_dir(spark)}/latency_sketches/{data_key(data_dir)}")
    return TM.latency_levels(PC.clean_points(spark, data_dir), sketches)


def metrics_of(spark: SparkSession, data_dir: str, ids: DataFrame) -> DataFrame:
    """Telemetry means of the given runs, one row per metric; other runs' lines are dropped unparsed."""
    node_lines, qos_lines = (read_table(spark, data_dir, name).join(ids, "run_id", "left_semi") for name in ("node_lines", "qos_lines"))
    return TM.run_metrics(ST.parse_node_samples(node_lines), ST.parse_qos_samples(qos_lines))


def peak_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency-breakdown and per-node means of each curve's peak run, one row per metric.

    Telemetry lines are semi-joined to the peak runs before they are parsed and
    averaged, so only the peak runs' lines are aggregated. The peak runs, one row
    per curve, are found once and checkpointed, since both logs and the result need them.
    """
    peaks = PC.peak_run(spark, data_dir).select(*CURVE_KEY, F.col("run_id").alias("peak_run_id")).checkpoint()
    metrics = metrics_of(spark, data_dir, peaks.select(F.col("peak_run_id").alias("run_id"))).withColumnRenamed("run_id", "peak_run_id")
    return peaks.join(metrics, "peak_run_id").select(*CURVE_KEY, "peak_run_id", "metric", "value")


def load_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What holds the storage back at every measured load of every curve."""
    points = PC.clean_points(spark, data_dir).select(*CURVE_KEY, "target_iops", "run_id", "iops", "resp_time")
    return TM.load_bottlenecks(points, parse_node_samples(spark, data_dir), parse_qos_samples(spark, data_dir))


def latency_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every system, how closely each storage metric follows latency over all measured loads."""
    points = PC.clean_points(spark, data_dir).select("system", "run_id", "resp_time").checkpoint()
    return TM.latency_drivers(points, metrics_of(spark, data_dir, points.select("run_id")))


def workload_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve summaries totalled by every combination of system, data profile and workload setting."""
    summaries = PC.scenario_summary(spark, data_dir)
    lines = read_table(spark, data_dir, "node_lines").join(summaries.select(F.col("peak_run_id").alias("run_id")), "run_id", "left_semi")
    cpu = (TM.node_means_wide(ST.parse_node_samples(lines)).groupBy(F.col("run_id").alias("peak_run_id"))
           .agg(F.avg("CPU").alias("peak_cpu")))
    means = ["max_iops", "latency_at_max_iops", *map(threshold_name, THRESHOLDS_MS), "peak_cpu"]
    return C.workload_pivot(summaries.join(cpu, "peak_run_id", "left"), means)


INGEST_COLUMNS = [
    "run_id", "system", "dedup_ratio", "compression_ratio", "scenario_name",
    "random_sequential", "block_size_kb", "read_ratio", "target_iops", "is_max", "run_ts",
    "iops", "throughput", "resp_time", "qos_means", "node_means",
]


def run_records_with_telemetry(run_logs: DataFrame, node_lines: DataFrame,
                               qos_lines: DataFrame) -> DataFrame:
    """Run records joined with their latency-breakdown and per-node mean maps.

    Samples are reduced to one row per run (and node) before the join, and logs
    of runs that never landed drop out of the left joins.
    """
    runs = R.run_records(run_logs)
    qos = TM.qos_map(TM.qos_means_wide(ST.parse_qos_samples(qos_lines)))
    nodes = TM.pivot_nodes(TM.node_means_wide(ST.parse_node_samples(node_lines))).drop("nodes")
    return (runs.join(qos, "run_id", "left").join(nodes, "run_id", "left")
            .select(*INGEST_COLUMNS))


def set_aside_runs(run_logs: DataFrame) -> DataFrame:
    """Landed run folders that are not runs of the current report, with the reason."""
    return (R.discover_runs(run_logs).where(F.col("status") != "current")
            .select("run_id", "system", "run_path", F.col("status").alias("reason")))


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build run records with telemetry and persist them under out_dir.

    Each ingest writes a whole new version: 'runs', partitioned by system and
    profile, and 'set_aside', the run folders left out and why.  It is published
    when complete, so a rerun or a restart never returns a run twice.  Returns
    the persisted run table.
    """
    run_logs = read_table(spark, data_dir, "run_logs")
    records = run_records_with_telemetry(run_logs, read_table(spark, data_dir, "node_lines"),
                                         read_table(spark, data_dir, "qos_lines"))
    version = new_version()
    write_runs(records, f"{out_dir}/{version}/runs")
    set_aside_runs(run_logs).write.parquet(f"{out_dir}/{version}/set_aside")
    publish(spark, out_dir, version)
    return read_ingested(spark, out_dir)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The run table of the newest complete ingest, with declared types: names like '007' stay text."""
    schema = ", ".join(f"{c} {t}" for c, t in INGEST_TYPES)
    return (spark.read.schema(schema).parquet(f"{latest_version(spark, out_dir)}/runs")
            .select(*[c for c, _ in INGEST_TYPES]))


INGEST_TYPES = [
    ("run_id", "bigint"), ("system", "string"), ("dedup_ratio", "int"),
    ("compression_ratio", "int"), ("scenario_name", "string"), ("random_sequential", "string"),
    ("block_size_kb", "int"), ("read_ratio", "int"), ("target_iops", "bigint"),
    ("is_max", "boolean"), ("run_ts", "timestamp_ntz"), ("iops", "double"),
    ("throughput", "double"), ("resp_time", "double"),
    ("qos_means", "map<string,double>"), ("node_means", "map<string,double>"),
]


def ingest_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run records with telemetry means, persisted in the shared working folder."""
    return ingest(spark, data_dir, f"{work_dir(spark)}/ingest/{data_key(data_dir)}")




# Reference SQL (DuckDB) for the telemetry jobs; see loadcurve.plans.curves.


def _num(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') THEN TRY_CAST({t} AS DOUBLE) END"


def _ms(t: str) -> str:
    unit = f"regexp_extract({t}, '([0-9.]+)(us|ms)', 2)"
    value = f"TRY_CAST(regexp_extract({t}, '([0-9.]+)(us|ms)', 1) AS DOUBLE)"
    return f"CASE {unit} WHEN 'us' THEN {value} / 1000.0 WHEN 'ms' THEN {value} END"


_NODE_VALUES = ",\n         ".join(
    (_num(f"regexp_replace(toks[{i + 1}], '%$', '')") if f in NODE_PERCENT
     else _num(f"toks[{i + 1}]")) + f' AS "{f}"'
    for i, f in enumerate(NODE_FIELDS) if f not in NODE_DROPPED)
_QOS_VALUES = ",\n         ".join(_ms(f"toks[{i + 1}]") + f' AS "{f}"'
                                   for i, f in enumerate(QOS_METRICS, start=1))

NODE_SAMPLES_CTE = f"""node_samples AS (
  SELECT run_id, file_name,
         regexp_extract(file_name, '-([0-9]+)_sysstat-x[.]log$', 1) AS node, line_no,
         {_NODE_VALUES}
  FROM (SELECT *, regexp_extract_all(line, '\\S+') AS toks
        FROM (SELECT DISTINCT ON (run_id, file_name, line_no) * FROM node_lines)
        WHERE contains(line, '%')
          AND regexp_full_match(file_name, '.*-[0-9]+_sysstat-x[.]log')))"""

QOS_SAMPLES_CTE = f"""qos_samples AS (
  SELECT run_id, line_no,
         {_QOS_VALUES}
  FROM (SELECT *, regexp_extract_all(line, '\\S+') AS toks
        FROM (SELECT DISTINCT ON (run_id, line_no) * FROM qos_lines)
        WHERE contains(line, 'total-')))"""

_NODE_AVGS = ", ".join(f'avg("{m}") FILTER (WHERE storage_iops IS DISTINCT FROM 0) AS "{m}"'
                       for m in NODE_METRICS)
_QOS_AVGS = ", ".join(f'avg("{m}") FILTER (WHERE storage_latency IS DISTINCT FROM 0) AS "{m}"'
                      for m in QOS_METRICS)
NODE_WIDE_CTE = f"""node_wide AS (
  SELECT run_id, node, {_NODE_AVGS},
         count(*) FILTER (WHERE storage_iops IS DISTINCT FROM 0) AS active_samples
  FROM node_samples GROUP BY run_id, node)"""
QOS_WIDE_CTE = f"""qos_wide AS (
  SELECT run_id, {_QOS_AVGS},
         count(*) FILTER (WHERE storage_latency IS DISTINCT FROM 0) AS active_samples
  FROM qos_samples GROUP BY run_id)"""


def _long(table: str, keys: str, metrics: list[str], value: str) -> str:
    cases = " ".join(f"WHEN '{m}' THEN \"{m}\"" for m in metrics)
    names = ", ".join(f"'{m}'" for m in metrics)
    return (f"SELECT {keys}, metric, CAST(CASE metric {cases} END AS DOUBLE) AS {value}, "
            f"active_samples FROM {table} CROSS JOIN (SELECT unnest([{names}]) AS metric)")


TELEMETRY_CTES = ",\n".join([NODE_SAMPLES_CTE, QOS_SAMPLES_CTE, NODE_WIDE_CTE, QOS_WIDE_CTE])
CURVE_CTES_FOR_TELEMETRY = PC.CURVE_CTES

PARSE_NODE_SAMPLES_SQL = f"WITH {TELEMETRY_CTES}\nSELECT * FROM node_samples"
PARSE_QOS_SAMPLES_SQL = f"WITH {TELEMETRY_CTES}\nSELECT * FROM qos_samples"
NODE_AVERAGES_SQL = (f"WITH {TELEMETRY_CTES}\n"
                     + _long("node_wide", "run_id, node", NODE_METRICS, "mean_value"))
QOS_AVERAGES_SQL = (f"WITH {TELEMETRY_CTES}\n"
                    + _long("qos_wide", "run_id", QOS_METRICS, "mean_ms"))

PIVOT_NODES_SQL = f"""WITH {TELEMETRY_CTES},
node_long AS ({_long("node_wide", "run_id, node", NODE_METRICS, "mean_value")})
SELECT run_id, list_sort(list_distinct(list(node))) AS nodes,
       map_from_entries(list({{'key': node || '_' || metric, 'value': mean_value}})) AS node_means
FROM node_long GROUP BY run_id"""

ACTIVE_SAMPLES_SQL = f"""WITH {TELEMETRY_CTES}
SELECT run_id, 'node' AS source, node, count(*) AS samples,
       count(*) FILTER (WHERE storage_iops = 0) AS idle,
       count(*) - count(*) FILTER (WHERE storage_iops = 0) AS active
FROM node_samples GROUP BY run_id, node
UNION ALL
SELECT run_id, 'qos', NULL, count(*), count(*) FILTER (WHERE storage_latency = 0),
       count(*) - count(*) FILTER (WHERE storage_latency = 0)
FROM qos_samples GROUP BY run_id"""

PARSE_PERCENT_SQL = f"""
SELECT DISTINCT token, {_num("regexp_replace(token, '%$', '')")} AS value
FROM (SELECT unnest([toks[1], toks[13], toks[14], toks[17]]) AS token
      FROM (SELECT regexp_extract_all(line, '\\S+') AS toks
            FROM (SELECT DISTINCT ON (run_id, file_name, line_no) * FROM node_lines)
            WHERE contains(line, '%')
              AND regexp_full_match(file_name, '.*-[0-9]+_sysstat-x[.]log')))
WHERE token IS NOT NULL"""

LATENCY_TO_MS_SQL = f"""
SELECT DISTINCT token, {_ms("token")} AS ms
FROM (SELECT unnest(toks[2:14]) AS token
      FROM (SELECT regexp_extract_all(line, '\\S+') AS toks
            FROM (SELECT DISTINCT ON (run_id, line_no) * FROM qos_lines)
            WHERE contains(line, 'total-')))"""

TELEMETRY_COVERAGE_SQL = """
WITH ids AS (SELECT run_id FROM run_logs UNION SELECT run_id FROM node_lines
             UNION SELECT run_id FROM qos_lines),
n AS (SELECT run_id,
             count(DISTINCT file_name) FILTER (WHERE named) AS node_files,
             count(DISTINCT file_name) FILTER (WHERE NOT named) AS unnamed_files,
             count(*) FILTER (WHERE named AND contains(line, '%')) AS node_samples
      FROM (SELECT *, regexp_full_match(file_name, '.*-[0-9]+_sysstat-x[.]log') AS named
            FROM (SELECT DISTINCT ON (run_id, file_name, line_no) * FROM node_lines))
      GROUP BY run_id),
q AS (SELECT run_id, count(*) FILTER (WHERE contains(line, 'total-')) AS qos_samples
      FROM (SELECT DISTINCT ON (run_id, line_no) * FROM qos_lines) GROUP BY run_id)
SELECT ids.run_id, ids.run_id IN (SELECT run_id FROM run_logs) AS landed,
       coalesce(node_files, 0) AS node_files, coalesce(unnamed_files, 0) AS unnamed_files,
       coalesce(node_samples, 0) AS node_samples, coalesce(qos_samples, 0) AS qos_samples
FROM ids LEFT JOIN n USING (run_id) LEFT JOIN q USING (run_id)"""

PEAK_TELEMETRY_SQL = f"""WITH {TELEMETRY_CTES},
{CURVE_CTES_FOR_TELEMETRY},
node_long AS ({_long("node_wide", "run_id, node", NODE_METRICS, "mean_value")}),
qos_long AS ({_long("qos_wide", "run_id", QOS_METRICS, "mean_ms")})
SELECT p.system, p.dedup_ratio, p.compression_ratio, p.scenario_name, p.run_id AS peak_run_id,
       m.metric, m.value
FROM peak_run p JOIN (
  SELECT run_id, metric, mean_ms AS value FROM qos_long
  UNION ALL SELECT run_id, node || '_' || metric, mean_value FROM node_long) m
ON m.run_id = p.run_id"""

INGEST_RUN_RECORDS_SQL = f"""WITH {TELEMETRY_CTES},
{CURVE_CTES_FOR_TELEMETRY},
node_long AS ({_long("node_wide", "run_id, node", NODE_METRICS, "mean_value")}),
qos_long AS ({_long("qos_wide", "run_id", QOS_METRICS, "mean_ms")}),
qos_maps AS (SELECT run_id, map_from_entries(list({{'key': metric, 'value': mean_ms}})) AS qos_means
             FROM qos_long GROUP BY run_id),
node_maps AS (SELECT run_id, map_from_entries(list({{'key': node || '_' || metric,
                                                     'value': mean_value}})) AS node_means
              FROM node_long GROUP BY run_id)
SELECT r.run_id, r.system, r.dedup_ratio, r.compression_ratio, r.scenario_name,
       r.random_sequential, r.block_size_kb, r.read_ratio, r.target_iops, r.is_max, r.run_ts,
       r.iops, r.throughput, r.resp_time, q.qos_means, n.node_means
FROM run_records r LEFT JOIN qos_maps q USING (run_id) LEFT JOIN node_maps n USING (run_id)"""

LATENCY_DRIVERS_SQL = f"""WITH {TELEMETRY_CTES},
{CURVE_CTES_FOR_TELEMETRY},
node_long AS ({_long("node_wide", "run_id, node", NODE_METRICS, "mean_value")}),
qos_long AS ({_long("qos_wide", "run_id", QOS_METRICS, "mean_ms")}),
metrics AS (SELECT run_id, metric, mean_ms AS value FROM qos_long
            UNION ALL SELECT run_id, node || '_' || metric, mean_value FROM node_long),
both_values AS (SELECT system, metric, value, CASE WHEN value IS NOT NULL THEN resp_time END AS latency
                FROM clean_points JOIN metrics USING (run_id) WHERE resp_time IS NOT NULL)
SELECT system, metric, count(value) AS points,
       CASE WHEN max(value) - min(value) > 1e-9 * greatest(abs(max(value)), abs(min(value)))
             AND max(latency) - min(latency) > 1e-9 * greatest(abs(max(latency)), abs(min(latency)))
            THEN corr(value, latency) END AS correlation
FROM both_values GROUP BY ALL"""

WORKLOAD_PIVOT_SQL = f"""WITH {TELEMETRY_CTES},
{CURVE_CTES_FOR_TELEMETRY},
summaries AS (SELECT s.*, c.peak_cpu FROM scenario_summary s LEFT JOIN
  (SELECT run_id, avg("CPU") AS peak_cpu FROM node_wide GROUP BY run_id) c ON c.run_id = s.peak_run_id)
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in C.WORKLOAD)}) AS grouped_by,
       {", ".join(C.WORKLOAD)}, count(*) AS curves, max(max_iops) AS best_max_iops, avg(max_iops) AS mean_max_iops,
       avg(latency_at_max_iops) AS mean_latency_at_max_iops, avg("1ms_cutoff") AS mean_1ms_cutoff,
       avg("2ms_cutoff") AS mean_2ms_cutoff, avg("3ms_cutoff") AS mean_3ms_cutoff, avg("4ms_cutoff") AS mean_4ms_cutoff,
       avg(peak_cpu) AS mean_peak_cpu
FROM summaries GROUP BY CUBE ({", ".join(C.WORKLOAD)})"""

REFERENCE_SQL = {
    "latency_drivers": LATENCY_DRIVERS_SQL,
    "workload_pivot": WORKLOAD_PIVOT_SQL,
    "peak_telemetry": PEAK_TELEMETRY_SQL,
    "ingest_run_records": INGEST_RUN_RECORDS_SQL,
    "parse_node_samples": PARSE_NODE_SAMPLES_SQL,
    "parse_qos_samples": PARSE_QOS_SAMPLES_SQL,
    "node_averages": NODE_AVERAGES_SQL,
    "qos_averages": QOS_AVERAGES_SQL,
    "pivot_nodes": PIVOT_NODES_SQL,
    "active_samples": ACTIVE_SAMPLES_SQL,
    "parse_percent": PARSE_PERCENT_SQL,
    "latency_to_ms": LATENCY_TO_MS_SQL,
    "telemetry_coverage": TELEMETRY_COVERAGE_SQL,
}
