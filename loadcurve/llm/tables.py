"""Helpers shared by the operators: intermediate tables, running totals and connected groups."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.session import work_dir

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it back.

    This cuts the lineage: executors lost later cost no more than a new read. Tables stay in
    that folder, under a name of their own, since results still read them.
    """
    path = f"{work_dir(df.sparkSession)}/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, group: list[str], order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, for each row, exclusive running sums within its group, however large the group is.

    Rows are range-sorted over all tasks by `group` and `order` (ascending, nulls first) and summed
    by `range_totals`. `totals` maps each new column to the numeric column that it sums. Rows equal
    in all sort columns get an arbitrary order among themselves. The ranges are stored once, so
    every later read sees the same ones.
    """
    keys = [F.col(c) for c in [*group, *order]]
    ranged = stored(df.repartitionByRange(*keys).withColumn("range_no", F.spark_partition_id()), "ranges")
    return range_totals(ranged, group, order, totals).drop("range_no")


def range_totals(ranged: DataFrame, group: list[str], order: list[str], totals: dict[str, str]) -> DataFrame:
    """Running sums over a stored table whose `range_no` numbers ranges of the sort order.

    Rows are summed within their range, then shifted by the sums of the group's ranges before.
    """
    sums = ranged.groupBy(*group, "range_no").agg(*(F.sum(v).alias(f"{k}_range") for k, v in totals.items()))
    earlier = Window.partitionBy(*group).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select(*(F.col(g).alias(f"{g}_of") for g in group), F.col("range_no").alias("range_of"),
                         *(F.coalesce(F.sum(f"{k}_range").over(earlier), F.lit(0)).alias(f"{k}_shift") for k in totals))
    inside = (Window.partitionBy("range_no", *group).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.select("*", *(F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(k) for k, v in totals.items()))
    same = F.col("range_no") == F.col("range_of")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"{g}_of"))
    return local.join(shifts, same).select(
        *ranged.columns, *((F.col(k) + F.col(f"{k}_shift")).alias(k) for k in totals))


def split_large_groups(df: DataFrame, key: list[str], member: str, limit: int) -> DataFrame:
    """Deal groups of more than `limit` rows into blocks, so that no task holds a whole large group.

    Adds `block` (of the row) and `low` and `high`, the pair of blocks to compare. A group of b
    blocks becomes b(b+1)/2 parts, and each row goes to the b parts that involve its block: every
    pair of rows meets in one part, within a block where `low` equals `high`, else across.
    """
    large = (df.groupBy(*key).count().where(F.col("count") > limit)
             .select(*(F.col(k).alias(f"{k}_of") for k in key), F.ceil(F.col("count") / limit).cast("int").alias("blocks")))
    same = F.lit(True)
    for k in key:
        same = same & (F.col(k) == F.col(f"{k}_of"))
    blocks = F.coalesce("blocks", F.lit(1))
    return (df.join(large, same, "left")
            .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop(*(f"{k}_of" for k in key), "blocks", "other"))


def connected_groups(links: DataFrame, a: Column, b: Column) -> DataFrame:
    """The smallest id that each linked id reaches: columns `id` and `component_id`.

    `links` has one row per link between the ids `a` and `b`, in any direction and order. Rounds
    of two steps run until nothing changes: each id points to its smallest neighbour and passes
    that on to its other neighbours; then each pointer skips one id. The number of rounds grows
    with the logarithm of the longest chain. Ids without a link to another id have no row.
    """
    edges = stored(links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
                   .where("child > parent").distinct(), "links")
    mark = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()) != mark:
        mark = now
        least = edges.groupBy("child").agg(F.min("parent").alias("root"))
        passed = (edges.join(least, "child")
                  .select(F.explode(F.array(F.struct(F.col("child"), F.col("root").alias("parent")),
                                            F.struct(F.col("parent").alias("child"), F.col("root").alias("parent")))).alias("e"))
                  .select("e.*").where("child > parent").distinct())
        passed = stored(passed, "links")
        above = passed.groupBy(F.col("child").alias("parent")).agg(F.min("parent").alias("root"))
        edges = stored(passed.join(above, "parent", "left")
                       .select("child", F.coalesce("root", "parent").alias("parent")).distinct(), "links")
    roots = edges.select(F.col("parent").alias("id"), F.col("parent").alias("component_id")).distinct()
    return edges.select(F.col("child").alias("id"), F.col("parent").alias("component_id")).union(roots)
