"""The latest state of every landed run directory, stored as batches arrive and kept in few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.plans.curves import LATEST_LANDINGS_CTE
from loadcurve.schemas import RUN_LOGS
from loadcurve.session import source_key, work_dir
from loadcurve.streaming.tables import LAYOUT, UpsertTable, file_stream, run_until_caught_up

LANDINGS = T.StructType([*RUN_LOGS.fields, T.StructField("live", T.BooleanType())])


def landing_table(out_dir: str) -> UpsertTable:
    """Landings as delivered, one per run_id: that with the greatest landed_at, however late it came."""
    return UpsertTable(f"{out_dir}/store", ["run_id"], LANDINGS, newest_by=["landed_at"])


def start_landing_store(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Start the stream that stores each batch of run_logs files under `source`."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        landing_table(out_dir).upsert(spark, batch.withColumn("live", F.lit(True)), batch_id)

    return (file_stream(spark, source, RUN_LOGS, max_files_per_trigger).writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())


def compact(spark: SparkSession, out_dir: str) -> None:
    """Fold the batches stored since the last time. Run it while the stream is stopped."""
    table = landing_table(out_dir)
    if not table.rows(spark).where("batch_id >= 0").isEmpty():
        table.fold(spark)


def compact_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed directory's latest state, from the compacted store of all batches."""
    source = f"{data_dir}/run_logs.parquet"
    out_dir = f"{work_dir(spark)}/streams/landings/{LAYOUT}/{source_key(spark, source)}"
    run_until_caught_up(start_landing_store(spark, source, out_dir))
    compact(spark, out_dir)
    return landing_table(out_dir).read(spark)


# Reference SQL (DuckDB): the store holds the latest landing of each run.
REFERENCE_SQL = {"compact_landings": f"""WITH {LATEST_LANDINGS_CTE}
SELECT run_id, system, run_path, totals_line, landed_at FROM latest_landings"""}
