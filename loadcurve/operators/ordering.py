"""Row positions and previous rows within groups that may be very large.

A window partitioned by a group puts the whole group in one task.  These
helpers split each group into buckets of consecutive values of an integer
order column, number or pair rows inside each bucket, and stitch buckets
together with a small per-bucket table (one row per bucket), so the work of a
hot group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Order-column values per bucket.
BUCKET_WIDTH = 1 << 16


def _bucketed(df: DataFrame, order: str, width: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col(order) / width))


def number_within(df: DataFrame, group: Sequence[str], order: str, name: str,
                  width: int = BUCKET_WIDTH) -> DataFrame:
    """Add `name`: the 1-based position of each row in its group by `order` (unique per group)."""
    t = _bucketed(df, order, width)
    counts = t.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *group, "_bucket",
        (F.sum("_n").over(Window.partitionBy(*group).orderBy("_bucket")) - F.col("_n"))
        .alias("_offset"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(order)
    return (t.join(offsets, [*group, "_bucket"])
            .withColumn(name, (F.row_number().over(inside) + F.col("_offset")).cast("int"))
            .drop("_bucket", "_offset"))


def total_within(df: DataFrame, group: Sequence[str], order: str, column: str, name: str,
                 width: int = BUCKET_WIDTH) -> DataFrame:
    """Add `name`: the sum of `column` up to and including each row of its group by `order` (unique per group)."""
    t = _bucketed(df, order, width)
    sums = t.groupBy(*group, "_bucket").agg(F.sum(column).alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_bucket")
    offsets = sums.select(*group, "_bucket", (F.sum("_sum").over(before) - F.col("_sum")).alias("_offset"))
    inside = Window.partitionBy(*group, "_bucket").orderBy(order)
    return (t.join(offsets, [*group, "_bucket"])
            .withColumn(name, F.sum(column).over(inside) + F.col("_offset")).drop("_bucket", "_offset"))


def previous_within(df: DataFrame, group: Sequence[str], order: str, columns: Sequence[str],
                    name: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """Add `name`: struct of `columns` of the previous row in the group by `order`, NULL for the first."""
    t = _bucketed(df, order, width)
    values = F.struct(*[F.col(c) for c in columns])
    last = (t.groupBy(*group, "_bucket").agg(F.max_by(values, F.col(order)).alias("_last"))
            .select(*group, "_bucket",
                    F.lag("_last").over(Window.partitionBy(*group).orderBy("_bucket"))
                    .alias("_before")))
    inside = Window.partitionBy(*group, "_bucket").orderBy(order)
    return (t.join(last, [*group, "_bucket"])
            .withColumn(name, F.coalesce(F.lag(values).over(inside), F.col("_before")))
            .drop("_bucket", "_before"))
