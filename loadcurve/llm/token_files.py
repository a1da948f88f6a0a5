"""Token ids in Parquet files that readers can search by document and read by column."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.tables import range_totals, stored
from loadcurve.llm.tokens import PieceEncoder
from loadcurve.session import read_table, work_dir

END = 2
# Small row groups and pages let a reader fetch few documents; ids repeat, so a dictionary packs
# them in 16 bits, while ascending document ids take a byte or less as differences.
LAYOUT = {"parquet.block.size": 32 << 20, "parquet.page.size": 256 << 10, "parquet.page.row.count.limit": 2000,
          "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true",
          "parquet.enable.dictionary#doc_id": "false", "parquet.enable.dictionary#n_tokens": "false",
          "compression": "zstd"}


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end: int | None = END) -> None:
    """Encode whole texts and write (doc_id, n_tokens, ids, range_no) in ascending doc_id order.

    Files hold consecutive ranges of documents, numbered by `range_no`; rows ascend within each, so
    page indexes find a document, and counts can be read without ids. A null text is an empty one;
    null ids come first. `end` is appended to each document.
    """
    with open(tokenizer, encoding="utf-8") as f:
        config = docs.sparkSession.sparkContext.broadcast(f.read())
    last = b"" if end is None else end.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.from_text(config.value)
        for rows in batches:
            for part in (rows.slice(i, 1000) for i in range(0, rows.num_rows, 1000)):
                ids = [encoder.encode(t or "") + last for t in part["text"].to_pylist()]
                counts = [len(i) // 4 for i in ids]
                starts = pa.array([0, *counts], pa.int64()).to_numpy().cumsum().astype("int32")
                flat = pa.Array.from_buffers(pa.int32(), int(starts[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(starts), flat), part["range_no"]],
                    ["doc_id", "n_tokens", "ids", "range_no"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("range_no", F.spark_partition_id())
     .mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, range_no int").write.options(**LAYOUT).parquet(path))


def read_tokens(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Token files as a table; naming columns reads no others."""
    table = spark.read.schema("doc_id long, n_tokens long, ids array<int>, range_no int").parquet(path)
    return table.select(*columns) if columns else table


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: `start`, the ids of all documents before it, and a checksum of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows["ids"]
            flat = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
            ends = ids.offsets.to_pylist()
            sums = [zlib.crc32(flat[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["n_tokens"], pa.array(sums, pa.int64()), rows["range_no"]],
                                             ["doc_id", "n_tokens", "ids_crc32", "range_no"])

    rows = stored(read_tokens(spark, path).mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long, range_no int"), "offsets")
    return range_totals(rows, [], ["doc_id"], {"start": "n_tokens"})


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents of a landed folder and return what they hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{work_dir(spark)}/llm/tokens-{uuid.uuid4().hex}"
    write_tokens(read_table(spark, data_dir, "documents"), tokenizer, path)
    return token_offsets(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
