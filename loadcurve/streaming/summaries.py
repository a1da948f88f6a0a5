"""Curve summaries kept current as run directories land.

The stream's state holds each run's latest landing and every curve the run ever
belonged to, so a batch brings only the runs it changed and no earlier landing is
read again.  Each micro-batch then goes through three steps:

1. Store the changed runs before anything is summarised.
2. Upsert each run's record into the run table, once for every curve it ever
   belonged to.  In a curve that a re-landed run has left, its row is a deletion.
3. Recompute only the touched curves from the run table and upsert their
   summaries.  A curve left without points gets a deletion row.

The run table is split by a hash bucket of the curve.  The touched buckets are at
most BUCKETS small integers, a proven bound, so they are fetched and used as a
partition filter that Spark prunes at planning time.  There is no watermark: a late
retest or re-landing simply touches its curve again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.functions import parse_run_path
from loadcurve.operators.curves import clean_curves
from loadcurve.plans.curves import CURVE_CTES, summarise
from loadcurve.schemas import CURVE_KEY, RUN_LOGS
from loadcurve.session import source_key, work_dir
from loadcurve.sources import runs as R
from loadcurve.streaming.tables import LAYOUT, UpsertTable, file_stream, run_until_caught_up, stored_batch

# Hash buckets of the run table.
BUCKETS = 64

SUMMARY_COLUMNS = [
    ("system", T.StringType()), ("dedup_ratio", T.IntegerType()),
    ("compression_ratio", T.IntegerType()), ("scenario_name", T.StringType()),
    ("1ms_cutoff", T.DoubleType()), ("2ms_cutoff", T.DoubleType()),
    ("3ms_cutoff", T.DoubleType()), ("4ms_cutoff", T.DoubleType()),
    ("max_iops", T.DoubleType()), ("latency_at_max_iops", T.DoubleType()),
    ("max_latency", T.DoubleType()), ("iops_at_max_latency", T.DoubleType()),
    ("peak_run_id", T.LongType()),
]
SUMMARY_TABLE = T.StructType([T.StructField(n, t) for n, t in SUMMARY_COLUMNS]
                             + [T.StructField("live", T.BooleanType())])
KEY_FIELDS = [T.StructField("dedup_ratio", T.IntegerType()),
              T.StructField("compression_ratio", T.IntegerType()),
              T.StructField("scenario_name", T.StringType())]
RECORD_FIELDS = ["target_iops", "is_max", "run_ts", "iops", "throughput", "resp_time"]
RUN_STATE = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("system", T.StringType()), *KEY_FIELDS,
    T.StructField("target_iops", T.LongType()), T.StructField("is_max", T.BooleanType()),
    T.StructField("run_ts", T.TimestampNTZType()), T.StructField("iops", T.DoubleType()),
    T.StructField("throughput", T.DoubleType()), T.StructField("resp_time", T.DoubleType()),
    T.StructField("live", T.BooleanType()), T.StructField("curve_bucket", T.IntegerType())])


def curve_bucket() -> F.Column:
    return F.pmod(F.xxhash64(*CURVE_KEY), F.lit(BUCKETS)).cast("int")


def run_table(out_dir: str) -> UpsertTable:
    return UpsertTable(f"{out_dir}/runs", ["run_id", *CURVE_KEY], RUN_STATE, partition_by=["curve_bucket"])


def summary_table(out_dir: str) -> UpsertTable:
    return UpsertTable(f"{out_dir}/summaries", CURVE_KEY, SUMMARY_TABLE)


def changed_runs(landings: DataFrame) -> DataFrame:
    """Aggregate of a stream of landings: each run's latest landing, and the `curves` it ever belonged to."""
    p = parse_run_path("run_path")
    curve = F.struct("system", *(p.getField(c).alias(c) for c in CURVE_KEY if c != "system"))
    latest = F.struct(*(c for c in landings.columns if c != "run_id"))
    return (landings.groupBy("run_id")
            .agg(F.max_by(latest, "landed_at").alias("_l"),
                 F.collect_set(F.when(p.getField("valid"), curve)).alias("curves"))
            .select("run_id", "_l.*", "curves"))


def run_states(changed: DataFrame) -> DataFrame:
    """For each changed run and each curve it ever belonged to: its record, live only in the curve
    of its latest landing when that landing is valid."""
    records = R.run_records(changed.drop("curves")).select("run_id", *CURVE_KEY, *RECORD_FIELDS)
    member_of = changed.select("run_id", F.inline("curves"))
    return (member_of.join(records, ["run_id", *CURVE_KEY], "left")
            .withColumn("live", F.col("run_ts").isNotNull()).withColumn("curve_bucket", curve_bucket()))


def summaries_for(curves: DataFrame, runs: DataFrame) -> DataFrame:
    """Summary rows for `curves`, with a deletion row for a curve left without points."""
    summary = summarise(clean_curves(runs.join(curves, list(CURVE_KEY), "left_semi")))
    names = [n for n, _ in SUMMARY_COLUMNS]
    return (curves.join(summary, list(CURVE_KEY), "left")
            .select(*[F.col(f"`{n}`") for n in names],
                    F.col("max_iops").isNotNull().alias("live")))


def refresh_batch(spark: SparkSession, changed: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store the runs that a batch changed, then upsert their records and the summaries they touch."""
    states = run_states(stored_batch(spark, changed, f"{out_dir}/landings", batch_id))
    runs = run_table(out_dir)
    runs.upsert(spark, states, batch_id)
    stored = runs.rows(spark)
    curves = stored.where(F.col("batch_id") == batch_id).select(*CURVE_KEY, "curve_bucket").distinct()
    touched = sorted(r[0] for r in curves.select("curve_bucket").distinct().collect())
    current = runs.resolve(stored.where(F.col("curve_bucket").isin(touched)))
    summary_table(out_dir).upsert(spark, summaries_for(curves.drop("curve_bucket"), current), batch_id)


def start_refresh_summaries(spark: SparkSession, source: str, out_dir: str,
                            max_files_per_trigger: int | None = None):
    """Start the summary stream over run_logs files under `source`; tables under out_dir."""
    landings = file_stream(spark, source, RUN_LOGS, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, batch, batch_id, out_dir)

    return (changed_runs(landings).writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start())


def read_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary table as of the last completed batch."""
    return summary_table(out_dir).read(spark)


def refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve summaries maintained by the stream over the landed run_logs."""
    source = f"{data_dir}/run_logs.parquet"
    out_dir = f"{work_dir(spark)}/streams/summaries/{LAYOUT}/{source_key(spark, source)}"
    run_until_caught_up(start_refresh_summaries(spark, source, out_dir))
    return read_summaries(spark, out_dir)


# Reference SQL (DuckDB): after the whole table has streamed in, the summary
# table equals the batch scenario summary; see loadcurve.plans.curves.
def _reference_sql() -> dict[str, str]:
    cols = ", ".join(f'"{n}"' for n, _ in SUMMARY_COLUMNS)
    return {"refresh_summaries": f"WITH {CURVE_CTES}\nSELECT {cols} FROM scenario_summary"}


REFERENCE_SQL = _reference_sql()
