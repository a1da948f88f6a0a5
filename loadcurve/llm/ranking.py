"""Ranked lexical search: the documents that score highest for a query, without scoring them all.

Documents are indexed where they lie, in blocks that hold the postings of each term. A term can add
at most its largest impact in the block, so documents that only have terms which together stay below
the worst score still wanted are never looked at. Two terms seldom have their largest impact in one
document. Each block therefore also stores the largest joint impact of pairs of terms, which allows
more of them to be skipped than bounds of single terms do.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcurve.llm.tables import stored
from loadcurve.session import read_table

# Results a query gets.
TOP = 10
# Queries answered in one pass over the documents; their terms and weights are sent to all tasks.
QUERIES = 2000
# Postings of a block, about, and documents at most.
POSTINGS = 500_000
DOCUMENTS = 4096

# What parts terms: all ASCII characters but digits and letters, of which capitals become small.
_PARTS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

BLOCK = "ids binary, lengths binary, terms array<string>, sizes array<int>, places binary, counts binary"
INDEX = ("ids binary, terms array<string>, sizes array<int>, places binary, impacts binary, "
         "lefts binary, rights binary, joint binary")


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text in UTF-8: runs of digits, letters and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PARTS).split()


def postings(docs: DataFrame, vocabulary: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of documents with their lengths in terms, and how often each has which term of the vocabulary.

    Every document with a term of any kind is in a block, also if it has none of the vocabulary.
    """
    sent = docs.sparkSession.sparkContext.broadcast({t.encode(): i for i, t in enumerate(vocabulary)})

    def block(ids: list[int], lengths: list[int], found: list[Counter]) -> pd.DataFrame:
        places = np.repeat(np.arange(len(ids), dtype=np.int32), [len(f) for f in found])
        terms = np.array([t for f in found for t in f], np.int64)
        counts = np.array([n for f in found for n in f.values()], np.int32)
        order = np.argsort(terms, kind="stable")
        used, sizes = np.unique(terms, return_counts=True)
        return pd.DataFrame({"ids": [np.array(ids, np.int64).tobytes()], "lengths": [np.array(lengths, np.int64).tobytes()],
                             "terms": [[vocabulary[t] for t in used]], "sizes": [sizes.astype(np.int32)],
                             "places": [places[order].tobytes()], "counts": [counts[order].tobytes()]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held = sent.value.get, 0
        ids, lengths, found = [], [], []
        for rows in batches:
            for i, text in zip(rows["id"], rows["text"]):
                if not (terms := terms_of(text)):
                    continue
                seen = Counter(map(number, terms))
                seen.pop(None, None)
                ids.append(i)
                lengths.append(len(terms))
                found.append(seen)
                held += len(seen)
                if held >= POSTINGS or len(ids) == DOCUMENTS:
                    yield block(ids, lengths, found)
                    ids, lengths, found, held = [], [], [], 0
        if ids:
            yield block(ids, lengths, found)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
            .mapInPandas(run, BLOCK))


def _numbers(raw: bytes, kind=np.int64) -> np.ndarray:
    return np.frombuffer(raw, kind)


def neighbours(terms: list[str], weights: dict[str, int]) -> list[tuple[str, ...]]:
    """A query's terms two by two, from the most common to the rarest, as their bounds are combined."""
    ranked = sorted((t for t in terms if weights.get(t)), key=lambda t: (weights[t], t))
    return [tuple(ranked[i:i + 2]) for i in range(0, len(ranked), 2)]


def term_weights(blocks: DataFrame) -> tuple[int, int, dict[str, int]]:
    """Documents with a term, all their terms, and the weight of each term of the vocabulary."""
    n, total = blocks.select((F.length("ids") / 8).cast("long").alias("n"), F.col("lengths")).mapInPandas(
        lambda parts: (pd.DataFrame({"n": p["n"], "terms": [int(_numbers(x).sum()) for x in p["lengths"]]}) for p in parts),
        "n long, terms long").agg(F.sum("n"), F.sum("terms")).first()
    holders = (blocks.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms")
               .agg(F.sum("t.sizes").alias("df")).collect())
    return n or 0, total or 0, {r["terms"]: math.floor(1000 * math.log((2 * n + 2) / (2 * r["df"] + 1))) for r in holders}


def with_impacts(blocks: DataFrame, n: int, total: int, weights: dict[str, int], queries: list[list[str]]) -> DataFrame:
    """The index: what each posting adds to a score, and the largest joint impact of the queries' pairs of terms."""
    pairs = sorted({p for terms in queries for p in neighbours(terms, weights) if len(p) == 2})
    sent = blocks.sparkSession.sparkContext.broadcast((weights, pairs))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight_of, wanted = sent.value
        for rows in parts:
            for b in rows.itertuples(index=False):
                places, tf = _numbers(b.places, np.int32), _numbers(b.counts, np.int32).astype(np.int64)
                norm = 10 + 90 * _numbers(b.lengths) * n // total
                weight = np.repeat(np.array([weight_of[t] for t in b.terms], np.int64), b.sizes)
                impacts = weight * (1_000_000_000 * tf // (1000 * tf + 8 * norm[places]))
                ends = np.cumsum(b.sizes).tolist()
                spans = {t: (slice(e - s, e), i) for i, (t, s, e) in enumerate(zip(b.terms, b.sizes, ends))}
                one, lefts, rights, joint = np.zeros(len(norm), np.int64), [], [], []
                last = None
                for left, right in wanted:
                    if left not in spans or right not in spans:
                        continue
                    (at, i), (to, j) = spans[left], spans[right]
                    if left != last:
                        one[:] = 0
                        one[places[at]] = impacts[at]
                        last = left
                    other = one[places[to]]
                    lefts.append(i)
                    rights.append(j)
                    joint.append(int(np.where(other > 0, other + impacts[to], 0).max()))
                yield pd.DataFrame({"ids": [b.ids], "terms": [b.terms], "sizes": [b.sizes], "places": [b.places],
                                    "impacts": [impacts.tobytes()], "lefts": [np.array(lefts, np.int32).tobytes()],
                                    "rights": [np.array(rights, np.int32).tobytes()], "joint": [np.array(joint, np.int64).tobytes()]})

    return blocks.mapInPandas(run, INDEX)


class IndexBlock:
    """One block of the index, opened for searching."""

    def __init__(self, row):
        self.ids, places, impacts = _numbers(row.ids), _numbers(row.places, np.int32), _numbers(row.impacts)
        cuts = np.cumsum(row.sizes)[:-1]
        lists = list(zip(np.split(places, cuts), np.split(impacts, cuts))) if len(row.terms) else []
        self.lists = dict(zip(row.terms, lists))
        self.most = {t: int(i.max()) for t, (_, i) in self.lists.items()}
        self.joint = {(row.terms[a], row.terms[b]): j for a, b, j in zip(
            _numbers(row.lefts, np.int32).tolist(), _numbers(row.rights, np.int32).tolist(), _numbers(row.joint).tolist())}

    def bound(self, pair: tuple[str, ...]) -> int:
        """The most that a document can score by these one or two terms."""
        single = [self.most.get(t, 0) for t in pair]
        return max(*single, self.joint.get(pair, sum(single))) if all(single) and len(pair) == 2 else max(single)

    def search(self, pairs: list[tuple[str, ...]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that score `least` or more, `least` being above 0."""
        groups = sorted((b, p) for p in pairs if (b := self.bound(p)))
        below = np.cumsum([0, *(b for b, _ in groups)])
        skipped = int(np.searchsorted(below[1:], least))  # these groups together stay below `least`
        scores = np.zeros(len(self.ids), np.int64)
        for _, pair in groups[skipped:]:
            for places, impacts in (self.lists[t] for t in pair if t in self.lists):
                scores[places] += impacts
        found = np.flatnonzero(scores)
        for i in range(skipped, 0, -1):
            found = found[scores[found] + below[i] >= least]
            if not len(found):
                break
            for places, impacts in (self.lists[t] for t in groups[i - 1][1] if t in self.lists):
                at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                scores[found] += np.where(places[at] == found, impacts[at], 0)
        found = found[scores[found] >= least]
        return self.ids[found], scores[found]


def best_documents(index: DataFrame, queries: list[list[tuple[str, ...]]], top: int) -> DataFrame:
    """The `top` documents of each query, given as pairs of terms: `query` (its place), `id` and `score`.

    Each task carries the worst score still wanted from block to block; the tasks' best are then merged.
    """
    sent = index.sparkSession.sparkContext.broadcast(queries)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in sent.value]
        for rows in parts:
            for row in rows.itertuples(index=False):
                block = IndexBlock(row)
                for q, pairs in enumerate(sent.value):
                    ids, scores = best[q]
                    more, their = block.search(pairs, max(1, int(scores[-1]) if len(scores) == top else 1))
                    if len(more):
                        ids, scores = np.concatenate((ids, more)), np.concatenate((scores, their))
                        order = np.lexsort((ids, -scores))[:top]
                        best[q] = ids[order], scores[order]
        yield pd.DataFrame({"query": np.repeat(np.arange(len(best)), [len(i) for i, _ in best]),
                            "id": np.concatenate([np.zeros(0, np.int64), *(i for i, _ in best)]),
                            "score": np.concatenate([np.zeros(0, np.int64), *(s for _, s in best)])})

    highest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (index.mapInPandas(run, "query int, id long, score long")
            .withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= top))


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The `top` documents for every query: the query's id, `rank` from 1, the document's id and `score`.

    A term scores by its rarity and by its share of the document, repeats in the query count once.
    Documents of equal scores are ranked by id; those without any of the query's terms aren't ranked,
    nor are those without an id. Repeated query rows count once; a null text has no terms. If there
    are many queries, they are answered in blocks of at most about QUERIES.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_col).alias("query_id"), F.col(query_text_col).alias("query_text")).distinct()
    blocks = max(1, -(-asked.count() // QUERIES))
    kind = asked.schema["query_id"].dataType.simpleString()
    answers = spark.createDataFrame([], f"{query_col} {kind}, rank int, {id_col} long, score long")
    for b in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query_id", "query_text"), F.lit(blocks)) == b).collect()
        terms = [sorted({t.decode() for t in terms_of(r["query_text"])}) for r in part]
        counted = stored(postings(docs, sorted(set().union(*terms)), id_col, text_col), "postings")
        n, total, weights = term_weights(counted)
        index = stored(with_impacts(counted, n, total, weights, terms), "index")
        found = best_documents(index, [neighbours(t, weights) for t in terms], top)
        names = spark.createDataFrame([(i, r["query_id"]) for i, r in enumerate(part)], f"number int, {query_col} {kind}")
        answers = answers.union(found.join(F.broadcast(names), F.col("query") == F.col("number"))
                                .select(query_col, "rank", F.col("id").alias(id_col), "score"))
    return answers


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a landed folder that are closest in words to each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
