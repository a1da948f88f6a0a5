"""Per-run, per-node means kept current as node log lines arrive.

Re-delivered lines are dropped by a streaming de-duplication on the line
identity (run_id, file_name, line_no), whose state remembers every identity
seen, so a copy arriving many batches later still counts once.  Means are a
streaming aggregation (sums and counts in the state store) emitted in update
mode and upserted per (run_id, node).  Neither operator has a watermark: a
run's lines may arrive long after the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.operators.telemetry import node_means_wide
from loadcurve.schemas import NODE_LINES, NODE_METRICS
from loadcurve.plans.telemetry import NODE_AVERAGES_SQL
from loadcurve.session import source_key, work_dir
from loadcurve.sources.telemetry import node_columns, node_id
from loadcurve.streaming.tables import LAYOUT, UpsertTable, file_stream, run_until_caught_up

MEANS_TABLE = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("node", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in NODE_METRICS]
    + [T.StructField("active_samples", T.LongType()), T.StructField("live", T.BooleanType())])


def node_means_stream(lines: DataFrame) -> DataFrame:
    """Streaming per-(run_id, node) means over distinct sample lines."""
    samples = (lines.where(F.col("line").contains("%"))
               .withColumn("node", node_id("file_name"))
               .where(F.col("node").isNotNull())
               .dropDuplicates(["run_id", "file_name", "line_no"])
               .select("run_id", "node", *node_columns("line")))
    return node_means_wide(samples)


def means_table(out_dir: str) -> UpsertTable:
    return UpsertTable(f"{out_dir}/means", ["run_id", "node"], MEANS_TABLE)


def start_node_averages_stream(spark: SparkSession, source: str, out_dir: str,
                               max_files_per_trigger: int | None = None):
    """Start the stream over node_lines files under `source`; state and table under out_dir."""
    lines = file_stream(spark, source, NODE_LINES, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        means_table(out_dir).upsert(spark, batch.withColumn("live", F.lit(True)), batch_id)

    return (node_means_stream(lines).writeStream.outputMode("update")
            .foreachBatch(each_batch)
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start())


def read_node_averages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Long form (run_id, node, metric, mean_value, active_samples) as of the last batch."""
    wide = means_table(out_dir).read(spark)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("mean_value"))
                      for m in NODE_METRICS])
    return wide.select("run_id", "node", F.inline(pairs), "active_samples")


def node_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-node means maintained by the stream over the landed node_lines."""
    source = f"{data_dir}/node_lines.parquet"
    out_dir = f"{work_dir(spark)}/streams/node_averages/{LAYOUT}/{source_key(spark, source)}"
    run_until_caught_up(start_node_averages_stream(spark, source, out_dir))
    return read_node_averages(spark, out_dir)


# Reference SQL (DuckDB): after the whole table has streamed in, the means equal
# the batch node averages; see loadcurve.plans.telemetry.
def _reference_sql() -> dict[str, str]:
    return {"node_averages_stream": NODE_AVERAGES_SQL}


REFERENCE_SQL = _reference_sql()
