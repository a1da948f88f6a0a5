"""Mixing sources to target weights, in words, with whole epochs repeated where a source is short."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.tables import WORD, running_totals, stored
from loadcurve.session import read_table

# Shares of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
# A source is used at most this many times over.
MAX_EPOCHS = 3


def word_count(text: str | Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add `target` to a table of (source, source_size): what each source gives to the mix.

    Sources in code-point order, null last, take the weights in turn and share `share` of all
    sizes. A target stops at `max_epochs` times its source's size; the excess goes to the others by
    weight until none is above. Only totals come to the driver, never the sources.
    """
    ranked = running_totals(sizes.withColumn("one", F.lit(1)).withColumn("last", F.col("source").isNull()),
                            [], ["last", "source"], {"place": "one"})
    turn = F.array(*(F.lit(float(w)) for w in weights))
    sized = stored(ranked.select("source", "source_size", (F.col("source_size") * max_epochs).cast("double").alias("most"),
                                 F.element_at(turn, (F.col("place") % len(weights) + 1).cast("int")).alias("weight")), "sources")
    total = (sized.agg(F.sum("source_size")).first()[0] or 0) * share
    rate, full = 0.0, -1
    while True:
        above = F.col("most") < F.col("weight") * F.lit(rate)
        capped, kept, weight = sized.agg(F.count_if(above), F.sum(F.when(above, F.col("most"))),
                                         F.sum(F.when(~above, F.col("weight")))).first()
        if capped == full or not weight:
            break
        full, rate = capped, (total - (kept or 0.0)) / weight
    return sized.select("source", "source_size", F.least("most", F.col("weight") * F.lit(rate)).alias("target"))


def mixing_plan(docs: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS, share: float = 1.0,
                max_epochs: int = MAX_EPOCHS, seed: int = 0, id_col: str = "doc_id",
                source_col: str = "source") -> DataFrame:
    """One row per source: its size and target, whole `epochs`, and where the last epoch is cut.

    Documents of a source are ordered by a hash of their id. Running totals over that order, summed
    across all tasks, find the last document (`cut_key`, `cut_id`) that brings the source nearest
    to its target, so whole documents are taken and a source misses by half a document at most.
    """
    slim = docs.select(F.col(source_col).alias("source"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
                       F.col(id_col).alias("id"), size.alias("size"))
    # Before anything is summed by position, sizes of the sources alone set the targets.
    slim = stored(slim, "sizes")
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    placed = running_totals(slim, ["source"], ["key", "id"], {"before": "size"})
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.select(F.col("source").alias("of"), "source_size", "target", epochs.alias("epochs"))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    cut = F.when(F.col("before") + F.col("size") / 2 < rest, F.struct("key", "id"))
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .groupBy(F.col("of")).agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                                      F.first("epochs").alias("epochs"), F.max(cut).alias("cut")))


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 0, id_col: str = "doc_id",
                source_col: str = "source") -> DataFrame:
    """Add `mix`: the row's source plan and `copies`, how often the mix takes the document.

    Only the plan's row per source is joined, so no text moves when the sources are few.
    """
    place = F.struct(F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"), F.col(id_col).alias("id"))
    # The plan is packed in one column, whose name the documents' own columns can't clash with.
    packed = stored(plan, "plan").select(F.struct("*").alias("_mixing_plan"))
    joined = docs.join(packed, F.col(source_col).eqNullSafe(F.col("_mixing_plan.of")))
    extra = F.coalesce((place <= F.col("_mixing_plan.cut")).cast("long"), F.lit(0))
    return joined.withColumn("_mixing_plan", F.struct(
        F.col("_mixing_plan.source_size"), F.col("_mixing_plan.target"),
        (F.col("_mixing_plan.epochs") + extra).cast("long").alias("copies")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0,
                  max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mix itself: documents with their own columns, each as often as the mix takes it."""
    plan = mixing_plan(docs, word_count("text"), weights, share, max_epochs, seed)
    copies = with_copies(docs, plan, seed).where("_mixing_plan.copies > 0")
    return (copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mixing_plan.copies").cast("int"))))
            .drop("_copy", "_mixing_plan"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document of a landed folder the mix takes, repeats counted.

    Documents without words count 0; a null source is a source of its own.
    """
    docs = stored(read_table(spark, data_dir, "documents")
                  .select("doc_id", "source", word_count("text").alias("size")), "words")
    mixed = with_copies(docs, mixing_plan(docs, F.col("size")))
    return mixed.select("doc_id", "size", F.col("_mixing_plan.source_size").alias("source_size"),
                        F.col("_mixing_plan.target").alias("target"),
                        (F.col("size") * F.col("_mixing_plan.copies")).alias("taken"), "source")
