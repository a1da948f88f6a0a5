"""Stream plumbing: file-stream sources and replay-safe keyed upsert tables.

An upsert table is a folder with one generation of rows in use.  A generation
holds 'folded', each key's newest row when the generation began, and
'batches/batch_id=<n>', the rows of each micro-batch since.  A micro-batch
writes the new state of every key it touched into its own folder, overwriting
that folder, so replaying a batch after a failure changes nothing.  Reading
resolves each key to its newest row (merge on read); a row whose `live` flag is
false is a deletion.

Every FOLD_EVERY batches the table is folded into a new generation, which
readers see once it is complete.  They therefore never read more than that many
batches, however many have come.  Generations take turns in two folders, so each
replaces the one before last and files don't pile up.  Only the job that writes a
table may fold it, and a reader should finish before the table is folded twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

# Batches after which a table is folded.
FOLD_EVERY = 16
# Version of the tables' layout under the working folder; state of another layout is not reused.
LAYOUT = "folded-v4"
TURNS = ("even", "odd")


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under `path` with a declared schema.

    A file source watches a folder; a single landed file is watched through a
    glob that matches only that file.
    """
    reader: DataStreamReader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    target = path.rstrip("/")
    if _is_single_file(spark, target, schema):
        head, name = target.rsplit("/", 1)
        target = f"{head}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(target)


def _is_single_file(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    files = spark.read.schema(schema).parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path)


def stored_batch(spark: SparkSession, batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to disk and read it back, in place of the batch before last.

    What is derived from the batch then reads those rows, however often it needs
    them, and the stream's own plan runs once.
    """
    target = f"{path}/{TURNS[batch_id % 2]}"
    batch.write.mode("overwrite").parquet(target)
    return spark.read.schema(batch.schema).parquet(target)


@dataclass(frozen=True)
class UpsertTable:
    """A keyed table below `path` whose rows are replaced batch by batch.

    `schema` includes the boolean `live`.  A key's newest row is the one with the
    greatest `newest_by` columns, then of the latest batch.  `partition_by`
    splits the files, so that readers filtering on it skip the others.
    """

    path: str
    keys: Sequence[str]
    schema: T.StructType
    newest_by: Sequence[str] = ()
    partition_by: Sequence[str] = field(default=())

    def generation(self, spark: SparkSession) -> int:
        """Number of the generation in use: how often the table has been folded."""
        # A number that is being replaced belongs to the generation that isn't in use yet.
        done = self._read(spark, f"{self.path}/*/done", T.StructType([T.StructField("number", T.LongType())]))
        return done.agg(F.max("number")).first()[0] or 0

    def _folder(self, number: int) -> str:
        return f"{self.path}/{TURNS[number % 2]}"

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every row of the generation in use, with its batch_id (-1 for folded rows)."""
        number = self.generation(spark)
        since = self._read(spark, f"{self._folder(number)}/batches",
                           T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())]))
        if not number:
            return since
        folded = self._read(spark, f"{self._folder(number)}/folded", self.schema)
        return folded.withColumn("batch_id", F.lit(-1).cast("bigint")).unionByName(since)

    @staticmethod
    def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
        try:
            return spark.read.schema(schema).option("ignoreMissingFiles", path.endswith("done")).parquet(path).select(*schema.names)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def resolve(self, rows: DataFrame) -> DataFrame:
        """Each key's newest row, deleted keys left out."""
        w = Window.partitionBy(*self.keys).orderBy(*(F.desc(c) for c in [*self.newest_by, "batch_id"]))
        return (rows.withColumn("_newest", F.row_number().over(w))
                .where((F.col("_newest") == 1) & F.col("live"))
                .select(*self.schema.names))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the last completed batch; empty before the first."""
        return self.resolve(self.rows(spark)).drop("live", *self.partition_by)

    def upsert(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, replacing a previous attempt at the same batch."""
        if batch_id and batch_id % FOLD_EVERY == 0:
            self.fold(spark)
        self._write(rows, f"{self._folder(self.generation(spark))}/batches/batch_id={batch_id}")

    def fold(self, spark: SparkSession) -> None:
        """Begin a new generation from each key's newest row, in the folder of the one before last."""
        number = self.generation(spark) + 1
        folder = self._folder(number)
        self._write(self.resolve(self.rows(spark)), f"{folder}/folded")
        none = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        spark.createDataFrame([], none).write.mode("overwrite").partitionBy("batch_id").parquet(f"{folder}/batches")
        spark.createDataFrame([(number,)], "number long").coalesce(1).write.mode("overwrite").parquet(f"{folder}/done")

    def _write(self, rows: DataFrame, path: str) -> None:
        rows = rows.select(*self.schema.names)
        if self.partition_by:
            # One file a part, and several for a part too large for one task.
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(*self.partition_by) if self.partition_by else writer).parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
