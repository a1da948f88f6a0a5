"""Test-plan jobs: reading plans, where test files must be rebuilt, and resuming."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions import parse_scenario
from loadcurve.operators import fitting
from loadcurve.operators.ordering import previous_within
from loadcurve.operators.sweeps import next_measurements, numbered_plan, scenario_names
from loadcurve.plans.curves import CURVE_CTES, KEY, clean_curves, run_records
from loadcurve.schemas import CURVE_KEY
from loadcurve.session import data_key, read_table, work_dir
from loadcurve.sources.sinks import new_version, publish
from loadcurve.sources.testplans import read_test_plan as parse_plan

PLAN_COLUMNS = ["plan_file", "system", "seq", "dedup_ratio", "compression_ratio",
                "scenario_name", "target_iops", "is_max"]


def read_test_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan CSV files as ordered requested runs."""
    return parse_plan(read_table(spark, data_dir, "plan_lines")).select(*PLAN_COLUMNS)


def mark_profile_changes(plan: DataFrame) -> DataFrame:
    """profile_change: first row of a plan, or a row whose (dedup, compression) differs from
    the previous row's (NULL equal to NULL, unequal to any number)."""
    prev = previous_within(plan, ["plan_file"], "seq", ["dedup_ratio", "compression_ratio"],
                           "_prev")
    same = (F.col("dedup_ratio").eqNullSafe(F.col("_prev.dedup_ratio"))
            & F.col("compression_ratio").eqNullSafe(F.col("_prev.compression_ratio")))
    return prev.withColumn("profile_change", F.col("_prev").isNull() | ~same).drop("_prev")


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows where the data profile changes and test files must be rebuilt."""
    return (mark_profile_changes(read_test_plan(spark, data_dir))
            .select("plan_file", "seq", "dedup_ratio", "compression_ratio", "profile_change"))


def pending_runs(plan: DataFrame, runs: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Plan rows with no attempt since `since` (any outcome counts as attempted).

    Rows with a NULL field never match an attempt and are always pending.
    """
    attempts = runs if since is None else runs.where(F.col("run_ts") >= F.lit(since))
    attempts = attempts.select("system", "dedup_ratio", "compression_ratio", "scenario_name",
                               "is_max", "target_iops").distinct()
    p, a = plan.alias("p"), attempts.alias("a")
    cond = [F.col(f"p.{c}") == F.col(f"a.{c}")
            for c in ("system", "dedup_ratio", "compression_ratio", "scenario_name", "is_max")]
    cond.append(F.col("p.is_max") | (F.col("p.target_iops") == F.col("a.target_iops")))
    return p.join(a, cond, "left_anti")


def resume_test_plan(spark: SparkSession, data_dir: str,
                     since: dt.datetime | None = None) -> DataFrame:
    """Plan rows not yet attempted since `since` (all time when None), in plan order."""
    return pending_runs(read_test_plan(spark, data_dir), run_records(spark, data_dir),
                        since).select(*PLAN_COLUMNS)


def run_definitions(plan: DataFrame) -> DataFrame:
    """Plan rows as the load tool's run definitions, with a status that says which can run.

    Rows without a data profile, a scenario the tool knows, or a load are set aside in that order of
    reasons and carry no settings.
    """
    s = parse_scenario("scenario_name")
    status = (F.when(F.col("dedup_ratio").isNull() | F.col("compression_ratio").isNull(), "no_profile")
              .when(~F.coalesce(F.col("scenario_name").isin(scenario_names()), F.lit(False)), "undefined_scenario")
              .when(F.col("is_max").isNull(), "no_load").otherwise("ready"))
    settings = {"iorate": F.when(F.col("is_max"), "max").otherwise(F.col("target_iops").cast("string")),
                "seekpct": F.when(s["random_sequential"] == "rand", 100).otherwise(0),
                "xfersize_kb": s["block_size_kb"], "rdpct": s["read_ratio"]}
    return (plan.withColumn("status", status)
            .select("plan_file", "seq", "dedup_ratio", "compression_ratio", "scenario_name", "status",
                    *(F.when(F.col("status") == "ready", c).alias(name) for name, c in settings.items())))


def write_run_definitions(spark: SparkSession, plan: DataFrame, out_dir: str) -> DataFrame:
    """Write run definitions as a new version below `out_dir`, and return them with the rows set aside.

    'ready' has one folder of CSV files per plan file; taken in order of name, they hold the plan's
    order, which is sorted in ranges as one plan may hold most rows. 'set_aside' has the other rows.
    """
    version, runs = new_version(), run_definitions(plan)
    runs.write.parquet(f"{out_dir}/{version}/definitions")
    stored = spark.read.schema(runs.schema).parquet(f"{out_dir}/{version}/definitions")
    (stored.where("status = 'ready'").drop("status").orderBy("plan_file", "seq")
     .write.partitionBy("plan_file").option("header", True).csv(f"{out_dir}/{version}/ready"))
    (stored.where("status <> 'ready'").select("plan_file", "seq", "dedup_ratio", "compression_ratio", "scenario_name", "status")
     .write.option("header", True).csv(f"{out_dir}/{version}/set_aside"))
    publish(spark, out_dir, version)
    return stored


def compile_test_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run definitions of all landed test plans, written per plan file."""
    return write_run_definitions(spark, read_test_plan(spark, data_dir),
                                 f"{work_dir(spark)}/run_definitions/{data_key(data_dir)}")


def write_plans(spark: SparkSession, plan: DataFrame, out_dir: str) -> DataFrame:
    """Write one plan CSV per system as a new version below `out_dir`, and return all plans' rows."""
    version = new_version()
    plan.write.parquet(f"{out_dir}/{version}/rows")
    stored = spark.read.schema(plan.schema).parquet(f"{out_dir}/{version}/rows")
    (stored.repartition("system").sortWithinPartitions("system", "seq").drop("seq")
     .write.partitionBy("system").option("header", True).csv(f"{out_dir}/{version}/plans"))
    publish(spark, out_dir, version)
    return stored


def next_test_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live system's next test plan: probes owed, loads that never succeeded and loads the sweep proposes."""
    plan = next_measurements(read_table(spark, data_dir, "run_logs"), run_records(spark, data_dir))
    return write_plans(spark, plan, f"{work_dir(spark)}/next_plans/{data_key(data_dir)}")


def plan_retests(spark: SparkSession, reviewed: DataFrame, out_dir: str) -> DataFrame:
    """Write the reviewed points to measure again as one test plan per system, and return all reviewed points.

    Each call writes a new version below `out_dir`, so plans of earlier reviews no longer count.
    """
    path = f"{out_dir}/reviews/{new_version()}"
    reviewed.write.parquet(path)
    stored = spark.read.schema(reviewed.schema).parquet(path)
    write_plans(spark, numbered_plan(stored.where("retest").select(*CURVE_KEY, F.col("target_iops").alias("iops"))), out_dir)
    return stored


def review_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measured point against the latency that its curve leads to expect; outliers go into retest plans."""
    return plan_retests(spark, fitting.review_curves(clean_curves(spark, data_dir)),
                        f"{work_dir(spark)}/retests/{data_key(data_dir)}")


# Reference SQL (DuckDB) for the test-plan jobs; see loadcurve.plans.curves.
def _int_sql(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"


_FIELD = "vals[list_position(names, '{0}')]"
PLAN_CTE = f"""plan_text AS (
  SELECT plan_file, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS text
  FROM plan_lines),
plan_kept AS (
  SELECT *, row_number() OVER (PARTITION BY plan_file ORDER BY line_no) AS pos
  FROM plan_text WHERE text <> ''),
plan_rows AS (
  SELECT k.plan_file, k.pos - 1 AS seq,
         list_transform(string_split(k.text, ','), lambda v: trim(v)) AS vals,
         list_transform(string_split(h.text, ','), lambda v: trim(v)) AS names
  FROM plan_kept k JOIN plan_kept h ON h.plan_file = k.plan_file AND h.pos = 1
  WHERE k.pos > 1),
plan AS (
  SELECT plan_file, split_part(plan_file, '/', 1) AS system, CAST(seq AS INTEGER) AS seq,
         CAST({_int_sql(_FIELD.format("dedup_ratio"))} AS INTEGER) AS dedup_ratio,
         CAST({_int_sql(_FIELD.format("compression_ratio"))} AS INTEGER) AS compression_ratio,
         CASE WHEN regexp_full_match(replace({_FIELD.format("scenario")}, '_', '-'),
                                     '(rand|seq)-bs[0-9]+k-read[0-9]+')
              THEN replace({_FIELD.format("scenario")}, '_', '-') END AS scenario_name,
         CASE WHEN {_int_sql(_FIELD.format("iops"))} <> 0
              THEN {_int_sql(_FIELD.format("iops"))} END AS target_iops,
         {_int_sql(_FIELD.format("iops"))} = 0 AS is_max
  FROM plan_rows)"""

READ_TEST_PLAN_SQL = f"WITH {PLAN_CTE}\nSELECT * FROM plan"

PROFILE_CHANGES_SQL = f"""WITH {PLAN_CTE}
SELECT plan_file, seq, dedup_ratio, compression_ratio,
       row_number() OVER w = 1
         OR dedup_ratio IS DISTINCT FROM lag(dedup_ratio) OVER w
         OR compression_ratio IS DISTINCT FROM lag(compression_ratio) OVER w AS profile_change
FROM plan WINDOW w AS (PARTITION BY plan_file ORDER BY seq)"""

RESUME_TEST_PLAN_SQL = f"""WITH {CURVE_CTES}, {PLAN_CTE}
SELECT * FROM plan p
WHERE NOT EXISTS (
  SELECT 1 FROM run_records r
  WHERE r.system = p.system AND r.dedup_ratio = p.dedup_ratio
    AND r.compression_ratio = p.compression_ratio AND r.scenario_name = p.scenario_name
    AND r.is_max = p.is_max AND (p.is_max OR r.target_iops = p.target_iops))"""

# The least-squares series that never falls, by its closed form: at each load the largest, over all
# starts up to it, of the smallest mean from that start to any end from it on.
REVIEW_CURVES_SQL = f"""WITH {CURVE_CTES},
points AS (SELECT * FROM clean_points WHERE resp_time IS NOT NULL),
loads AS (SELECT {KEY}, iops, sum(resp_time) AS total, count(*) AS n FROM points GROUP BY ALL),
ranges AS (SELECT a.system, a.dedup_ratio, a.compression_ratio, a.scenario_name, a.iops AS first_iops, b.iops AS last_iops,
                  (SELECT sum(total) / sum(n) FROM loads c WHERE c.system = a.system AND c.dedup_ratio = a.dedup_ratio
                   AND c.compression_ratio = a.compression_ratio AND c.scenario_name = a.scenario_name
                   AND c.iops BETWEEN a.iops AND b.iops) AS mean
           FROM loads a JOIN loads b USING ({KEY}) WHERE a.iops <= b.iops),
expected AS (SELECT {KEY}, iops, max(least_mean) AS expected_ms
             FROM (SELECT {KEY}, l.iops, r.first_iops, min(r.mean) AS least_mean
                   FROM loads l JOIN ranges r USING ({KEY}) WHERE l.iops BETWEEN r.first_iops AND r.last_iops GROUP BY ALL)
             GROUP BY ALL)
SELECT {KEY}, target_iops, iops, resp_time, expected_ms,
       target_iops <> 0 AND abs(resp_time - expected_ms) > 0.05 * expected_ms * (1 + 1e-9) AS retest
FROM points JOIN expected USING ({KEY}, iops)"""

REFERENCE_SQL = {
    "review_curves": REVIEW_CURVES_SQL,
    "read_test_plan": READ_TEST_PLAN_SQL,
    "profile_changes": PROFILE_CHANGES_SQL,
    "resume_test_plan": RESUME_TEST_PLAN_SQL,
}
