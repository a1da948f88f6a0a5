"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from loadcurve.llm import ranking

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {i: i + 32 for i in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERMS.findall((text or "").translate(CAPITALS))


def plain_ranking(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    counted = [(i, c, sum(c.values())) for i, t in docs if (c := Counter(terms(t)))]
    n, total = len(counted), sum(size for *_, size in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    out = []
    for query, text in set(queries):
        scores = []
        for i, c, size in counted:
            norm = 10 + 90 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * norm))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts of common and rare words, with copies, odd characters and texts without a term."""
    pick = random.Random(4)
    words = [f"w{int(pick.paretovariate(0.7)) % 900}" for _ in range(4000)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(700)]
    texts += [texts[0]] * 30 + ["Été É-été x2 X2", None, "", " -- !", "w1 " * 20_000, "w2\x00w3\x7fw4_w5"]
    queries = [(i, " ".join(pick.choices(words, k=pick.randint(1, 40)))) for i in range(40)]
    queries += [(90, "ÉTÉ x2 été"), (91, None), (92, "nowhere"), (None, "w1 w2"), (93, texts[0]), (93, texts[0])]
    return list(enumerate(texts)), queries


@pytest.mark.parametrize("limits", [{}, {"DOCUMENTS": 50}, {"POSTINGS": 300, "QUERIES": 10}])
def test_ranking_equals_scoring_every_document(spark, corpus, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranking, name, value)
    docs, queries = corpus
    given = spark.createDataFrame([(*d, "s", 0) for d in docs], "doc_id long, text string, id string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    got = ranking.rank_documents(given, asked, top=7).collect()
    assert sorted(map(tuple, got), key=str) == plain_ranking(docs, queries, 7)


def test_pair_bounds_skip_documents_that_single_bounds_do_not(spark):
    # "a" and "b" never meet, so no document scores the sum of their largest impacts.
    texts = ["a"] * 8 + ["b"] * 8 + ["rare"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    blocks = ranking.postings(docs, ["a", "b", "rare"])
    n, total, weights = ranking.term_weights(blocks)
    block = ranking.IndexBlock(ranking.with_impacts(blocks, n, total, weights, [["a", "b"]]).first())
    assert block.bound(("a", "b")) == max(block.most["a"], block.most["b"]) < block.most["a"] + block.most["b"]


def test_empty_tables_give_no_ranking(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string")
    asked = spark.createDataFrame(corpus[1], "item_id int, text string")
    assert ranking.rank_documents(docs.limit(0), asked).count() == 0
    assert ranking.rank_documents(docs, asked.limit(0)).count() == 0
