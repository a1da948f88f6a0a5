"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.tables import running_totals, stored
from loadcurve.session import read_table

SHARDS = 24
# Bytes each document takes in a shard besides its text.
OVERHEAD = 8


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, id_col: str = "doc_id",
                       source_col: str = "source") -> DataFrame:
    """Add `shard` and `slot`: shards differ by one row at most and mirror the sources' shares.

    Each source is shuffled by a seeded hash. A document's rank there, as a fraction of its source,
    is its place in the common order, so every stretch of that order holds all sources in
    proportion. Cutting it evenly makes the shards; slots count from 0 in each. A null source is a
    source of its own, and repeated rows each get a slot.
    """
    # The documents' own columns travel in one struct, so that their names can't clash with these.
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"), F.lit(1).alias("one"))
    ranked = running_totals(keyed, ["source"], ["key", "id"], {"rank": "one"})
    sizes = ranked.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("n"))
    placed = (ranked.join(sizes, F.col("source").eqNullSafe(F.col("of")))
              .select("row", "id", "key", "one", ((F.col("rank") + 0.5) / F.col("n")).alias("place")))
    ordered = stored(running_totals(placed, [], ["place", "key", "id"], {"at": "one"}), "order")
    n = ordered.count()
    # Whole-number division, as doubles would misplace rows at the cuts of very long tables.
    return (ordered.withColumn("shard", F.expr(f"int(at * {shards} div {max(n, 1)})"))
            .withColumn("slot", F.expr(f"at - (shard * {n}L + {shards - 1}) div {shards}"))
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")), "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Every document of a landed folder with its shard and slot, size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleaved_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
