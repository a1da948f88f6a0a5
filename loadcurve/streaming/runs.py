"""Run records kept current as run directories land.

The latest landing per run_id is a streaming aggregate (max_by landed_at)
held in the query's state store, so every landing is considered however late
it arrives and an exact copy changes nothing.  Each micro-batch emits the runs
whose latest landing changed; they are decoded and upserted into the run table
keyed by run_id.  Landings whose path breaks the layout are recorded in a
set-aside table and delete any earlier record of that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.plans.curves import CURVE_CTES
from loadcurve.schemas import RUN_LOGS
from loadcurve.session import source_key, work_dir
from loadcurve.sources import runs as R
from loadcurve.streaming.tables import LAYOUT, UpsertTable, file_stream, run_until_caught_up, stored_batch

STREAM_RUN_COLUMNS = [
    ("run_id", T.LongType()), ("system", T.StringType()), ("dedup_ratio", T.IntegerType()),
    ("compression_ratio", T.IntegerType()), ("scenario_name", T.StringType()),
    ("target_iops", T.LongType()), ("is_max", T.BooleanType()),
    ("run_ts", T.TimestampNTZType()), ("iops", T.DoubleType()),
    ("throughput", T.DoubleType()), ("resp_time", T.DoubleType()),
]
RUN_TABLE = T.StructType([T.StructField(n, t) for n, t in STREAM_RUN_COLUMNS]
                         + [T.StructField("live", T.BooleanType())])
SET_ASIDE = T.StructType([T.StructField("run_id", T.LongType()),
                          T.StructField("system", T.StringType()),
                          T.StructField("run_path", T.StringType()),
                          T.StructField("reason", T.StringType()),
                          T.StructField("live", T.BooleanType())])


def latest_landing_stream(landings: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest landing of each run_id (update mode emits changed runs)."""
    cols = [c for c in landings.columns if c != "run_id"]
    return (landings.groupBy("run_id")
            .agg(F.max_by(F.struct(*cols), "landed_at").alias("_l"))
            .select("run_id", "_l.*"))


def run_table(out_dir: str) -> UpsertTable:
    return UpsertTable(f"{out_dir}/runs", ["run_id"], RUN_TABLE)


def set_aside_table(out_dir: str) -> UpsertTable:
    return UpsertTable(f"{out_dir}/set_aside", ["run_id"], SET_ASIDE)


def upsert_runs(spark: SparkSession, latest: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write the new state of the runs in `latest` to the run and set-aside tables."""
    latest = stored_batch(spark, latest, f"{out_dir}/landings", batch_id)
    found = R.discover_runs(latest)
    records = R.run_records(latest)
    runs = (found.select("run_id", (F.col("status") == "current").alias("live"))
            .join(records, "run_id", "left")
            .select(*[n for n, _ in STREAM_RUN_COLUMNS], "live"))
    aside = found.select("run_id", "system", "run_path", F.col("status").alias("reason"),
                         (F.col("status") != "current").alias("live"))
    run_table(out_dir).upsert(spark, runs, batch_id)
    set_aside_table(out_dir).upsert(spark, aside, batch_id)


def start_run_records_stream(spark: SparkSession, source: str, out_dir: str,
                             max_files_per_trigger: int | None = None):
    """Start the stream over run_logs files under `source`; state and tables under out_dir."""
    landings = file_stream(spark, source, RUN_LOGS, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_runs(spark, batch, out_dir, batch_id)

    return (latest_landing_stream(landings).writeStream.outputMode("update")
            .foreachBatch(each_batch)
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start())


def read_run_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The run table as of the last completed batch."""
    return run_table(out_dir).read(spark)


def read_set_aside(spark: SparkSession, out_dir: str) -> DataFrame:
    """Run folders whose latest landing breaks the layout, with the reason."""
    return set_aside_table(out_dir).read(spark)


def run_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run records built by the stream over the landed run_logs, resumed from its checkpoint."""
    source = f"{data_dir}/run_logs.parquet"
    out_dir = f"{work_dir(spark)}/streams/run_records/{LAYOUT}/{source_key(spark, source)}"
    run_until_caught_up(start_run_records_stream(spark, source, out_dir))
    return read_run_table(spark, out_dir)


# Reference SQL (DuckDB): after the whole table has streamed in, the run table
# equals the batch run records; see loadcurve.plans.curves.
def _reference_sql() -> dict[str, str]:
    cols = ", ".join(n for n, _ in STREAM_RUN_COLUMNS)
    return {"run_records_stream": f"WITH {CURVE_CTES}\nSELECT {cols} FROM run_records"}


REFERENCE_SQL = _reference_sql()
