"""Prepare landed documents for training: filter, remove near copies, mix and encode.

Run it with `run(spark, data_dir)`, where the folder holds the tables `documents` and `labels`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm import chunks, language, mixing, quality, simhash
from loadcurve.llm.tables import stored
from loadcurve.session import read_table

# Documents whose language is less certain than this go.
LEAST_CERTAINTY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rule and the trees learned from the folder's labels."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.with_quality(docs, model).where("_quality.kept").drop("_quality")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled documents have."""
    model = language.fit_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return (language.with_language(docs, model)
            .where((F.col("_language.lang") != language.UNKNOWN) & (F.col("_language.score") >= LEAST_CERTAINTY))
            .drop("_language"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id from each group of near copies; one row of it if it repeats.

    Documents without an id can't stand for a group, so they stay, but for exact repeats of a text.
    """
    groups = simhash.near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id")
    unnamed = docs.where("doc_id IS NULL").dropDuplicates(["text"])
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns).unionAll(unnamed)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: some not at all, some several times."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the token ids of their whole text."""
    return chunks.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("text")


STAGES = [("quality", keep_good_quality), ("language", keep_known_languages), ("near copies", keep_one_of_near_copies),
          ("mixture", mix_sources), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each reads what the stage before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
