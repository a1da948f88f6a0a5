"""SimHash near-duplicates: fingerprints of word shingles, linked where few bits differ."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.tables import connected_groups, split_large_groups, stored
from loadcurve.session import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Most fingerprints that one task compares at once.
BLOCK = 20_000
# Shingles whose bits are counted at once, so that long texts need little memory.
COUNTED = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text, ASCII letters in lower case.

    A bit is set if over half of the shingles' hashes have it; repeated shingles count again. A
    text with fewer words than a shingle is one shingle. Null texts and texts without words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    first, last = starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    digest, n, ones = xxhash.xxh64_intdigest, len(first), np.zeros(64, np.int64)
    for i in range(0, n, COUNTED):
        hashes = np.array([digest(line[s:e], HASH_SEED) for s, e in zip(first[i:i + COUNTED], last[i:i + COUNTED])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """Start and length of the ring's segments: one more than the bits that may differ."""
    cuts = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(s, e - s) for s, e in zip(cuts, cuts[1:])]


def _mask(start: int, length: int) -> int:
    """Bits `start` to `start + length` of the 64, round the ring, counted from the lowest."""
    bits = ((1 << length) - 1) << start
    return (bits | bits >> 64) & (1 << 64) - 1


def candidate_masks(max_bits: int, parts: int = 3) -> list[tuple[int, int]]:
    """(first segment, mask) pairs: fingerprints within `max_bits` agree on one mask at least.

    If at most `max_bits` bits differ over a ring of one more segments, some segment starts a chain
    whose first l segments differ in fewer than l bits, for every l. So the first is equal, and the
    next two differ in two bits at most: cut into `parts`, all but two of those parts are equal.
    """
    found, ring = [], segments(max_bits)
    for i, (start, length) in enumerate(ring):
        if max_bits < 2:
            found.append((i, _mask(start, length)))
            continue
        span = sum(ring[(i + j) % len(ring)][1] for j in (1, 2))
        cuts = [start + length + round(p * span / parts) for p in range(parts + 1)]
        for kept in combinations(range(parts), parts - 2):
            mask = _mask(start, length)
            for p in kept:
                mask |= _mask(cuts[p] % 64, cuts[p + 1] - cuts[p])
            found.append((i, mask))
    return found


def near(one: np.uint64, others: np.ndarray, first: int, max_bits: int) -> np.ndarray:
    """Which of `others` differ from `one` in at most `max_bits` bits, by a chain from segment `first`.

    The chain grows by one segment at a time; only fingerprints within its budget so far go on to
    the next, and those that last the whole ring have passed the full Hamming check.
    """
    ring, left, mask = segments(max_bits), np.arange(len(others)), 0
    differ = others ^ one
    for length in range(1, len(ring) + 1):
        mask |= _mask(*ring[(first + length - 1) % len(ring)])
        # The budget in proportion to the chain's length: whole bits below length, since the ring
        # has max_bits + 1 segments.
        keep = np.bitwise_count(differ & np.uint64(mask)) <= max_bits * length // len(ring)
        left, differ = left[keep], differ[keep]
    return left


def _links(max_bits: int):
    """Links that join whatever is connected within a group, one per fingerprint at most."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in batches:
            a, b = [], []
            for first, low, high, members in zip(groups["first"], groups["low"], groups["high"], groups["members"]):
                prints = np.array([m["fingerprint"] for m in members], np.int64).view(np.uint64)
                nodes = np.array([m["node"] for m in members], np.int64)
                # Walk from one fingerprint to all that it reaches; each is taken out when reached.
                left = np.arange(len(prints))
                while len(left):
                    queue, left = [left[0]], left[1:]
                    while queue and len(left):
                        at = queue.pop()
                        hit = near(prints[at], prints[left], first, max_bits)
                        if len(hit):
                            a += [int(nodes[at])] * len(hit)
                            b += nodes[left[hit]].tolist()
                            queue += left[hit].tolist()
                            left = np.delete(left, hit)
            yield pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its fingerprint and the smallest id that links of near texts reach.

    Documents with equal fingerprints are one node from the start, so copies never pair. Other
    fingerprints become candidates only where they agree on one of the ring's masks; a group of
    candidates too large for a task is dealt into blocks. Null and empty texts have fingerprint 0
    and link like any other. A row with a null id gets the component of its text.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in rows["text"]], np.uint64)
            yield pd.DataFrame({"id": rows["id"], "fingerprint": prints.view(np.int64)})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = stored(texts.mapInPandas(hashed, "id long, fingerprint long"), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "nodes")
    masks = F.array(*(F.struct(F.lit(i).alias("mask_no"), F.lit(first).alias("first"),
                               F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long").alias("mask"))
                      for i, (first, mask) in enumerate(candidate_masks(max_bits))))
    keyed = (nodes.where("node IS NOT NULL").withColumn("m", F.explode(masks))
             .select("m.mask_no", "m.first", F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("bits"),
                     "fingerprint", "node"))
    parts = (split_large_groups(keyed, ["mask_no", "bits"], "node", BLOCK)
             .groupBy("mask_no", "first", "bits", "low", "high")
             .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
             .where(F.size("members") > 1).select("first", "low", "high", "members"))
    links = parts.mapInPandas(_links(max_bits), "a long, b long")
    groups = connected_groups(links, F.col("a"), F.col("b"))
    classes = (nodes.join(groups, nodes["node"] == groups["id"], "left")
               .select("fingerprint", F.coalesce("component_id", "node").alias("component_id")))
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups over all documents of a landed folder."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
