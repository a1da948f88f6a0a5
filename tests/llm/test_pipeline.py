"""The corpus pipeline on small made-up rows: every stage alone, with odd rows, and all in a row."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

# Columns besides those of `documents` carry names that the operators use themselves.
DOC = ("doc_id long, text string, lang string, source string, n_chars int, id long, key string, quality int, "
       "component_id long, n long")
SYLLABLES = {"en": ["th", "ing", "wh", "er"], "fr": ["é", "eau", "ç", "ou"]}


def prose(seed: int, n: int, lang: str = "en") -> str:
    """Made-up words of a language's syllables."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose in two languages, then copies, rows without an id, repeated rows, and texts that no stage can use."""
    texts = [prose(i, 60 + i, "en" if i % 2 else "fr") for i in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(50, texts[3]), (51, texts[3]), (52, texts[4].upper().lower()), (5, texts[5]), (None, prose(70, 80)),
             (None, prose(70, 80)), (60, None), (61, ""), (62, "too short"), (63, "12 34 " * 40), (64, prose(80, 40_000))]
    full = [(i, t, None if i in (7, None) else "fr" if i < 50 and i % 2 == 0 else "en", None if i in (8, None) else f"s{i % 3}",
             None, 1, "k", 0, 2, 3) for i, t in rows]
    return spark.createDataFrame(full, DOC).repartition(4)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(30)] + [(30, None, None), (None, 1, 0), (999, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_quality_keeps_clean_documents(spark, docs, folder):
    out = pipeline.keep_good_quality(spark, docs, folder)
    assert out.columns == docs.columns
    assert ids(out) == [*range(6), *range(5, 40), 50, 51, 52, 64, None, None]


def test_language_drops_only_what_has_no_letters(spark, docs, folder):
    out = pipeline.keep_known_languages(spark, docs, folder)
    assert out.columns == docs.columns
    assert set(ids(out)) >= {*range(40), 50, 51, 52, 64, None} and not set(ids(out)) & {60, 61, 63}


def test_one_of_each_group_stays(spark, docs, folder):
    out = pipeline.keep_one_of_near_copies(spark, docs, folder)
    assert out.columns == docs.columns
    # 60 and 61 have no words, so they are copies of each other.
    assert ids(out) == [*range(40), 60, 62, 63, 64, None]


def test_mixture_returns_whole_documents(spark, docs, folder):
    out = pipeline.mix_sources(spark, docs, folder)
    assert out.columns == docs.columns and out.subtract(docs).isEmpty() and not out.isEmpty()


def test_all_stages_take_an_empty_table(spark, docs, folder):
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).isEmpty(), name


def test_stages_work_on_what_the_stage_before_kept(spark, docs, folder):
    out = pipeline.run(spark, folder)
    assert set(ids(out)) <= {*range(40), 64, None}
    assert out.where(F.size("tokens") != F.col("n_tokens")).isEmpty() and "text" not in out.columns
