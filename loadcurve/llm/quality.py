"""Document quality: text statistics scored by gradient-boosted trees with monotonic constraints."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.session import read_table

# Most labelled documents that the trees are fitted on.
TRAINING_ROWS = 20_000
TREES = 40
DEPTH = 3
RATE = 0.3
BINS = 64
# Least rows on either side of a split, and the weight that pulls leaves to 0.
LEAF_ROWS = 5
SHRINK = 1.0

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits", "n_shouts"]
# What the trees see, each with its constraint: -1 if more of it may only lower the quality.
FEATURES = {"symbols_a_word": -1, "shouts_a_word": -1, "repeated_share": -1, "repeated_lines_a_word": -1,
            "capital_share": 0, "digit_share": 0, "word_length": 0, "log_words": 0}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more in the text, the first included."""
    n = len(words)
    if n <= WINDOW:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    windows = np.zeros(n - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i:n - WINDOW + 1 + i]
        windows ^= windows >> np.uint64(29)
    ranked = np.sort(windows)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in COUNTS over the whole text; a null text has none of anything."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text) - without(WHITE), without(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), without(CAPITALS), without(DIGITS), raw.count(b"!"))


def features(counts: np.ndarray) -> np.ndarray:
    """FEATURES from COUNTS, one row per document."""
    words, chars, symbols, lines, repeats, capitals, digits, shouts = counts.astype(float).T
    n, c = np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack([symbols / n, shouts / n, repeats / n, lines / n, capitals / c, digits / c, chars / n,
                     np.log1p(words)], axis=1)


@dataclass
class Trees:
    """Boosted trees as flat node arrays; a leaf points to itself, so that every row takes DEPTH steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality, for all rows and trees at once."""
        at = np.repeat(self.roots[None], len(x), axis=0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def fit_trees(x: np.ndarray, y: np.ndarray, constraints: list[int], trees: int = TREES, depth: int = DEPTH,
              rate: float = RATE, bins: int = BINS) -> Trees:
    """Boost trees on the logistic loss, splitting at quantiles of each feature.

    A constraint of 1 (or -1) admits only splits whose right side is not below (above) the left, and
    keeps all later leaves of either side beyond the middle of both, so that the whole model rises
    (falls) with that feature. Without rows of both labels, every row gets the same score.
    """
    share = np.clip(y.mean(), 0.01, 0.99) if len(y) else 0.99
    base, nodes, roots = float(np.log(share / (1 - share))), [], []
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(y) else []
    binned = [np.searchsorted(c, v) for c, v in zip(cuts, x.T)]
    total = np.full(len(y), base)

    def leaf(g: float, h: float, low: float, high: float) -> float:
        return float(np.clip(-g / (h + SHRINK), low, high))

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        at = len(nodes)
        g, h = gradient[rows], weight[rows]
        own = leaf(g.sum(), h.sum(), low, high)
        nodes.append([0, 0.0, at, at, own * rate])
        best = (1e-6, None)
        gain = lambda gs, hs, v: -(gs * v + 0.5 * (hs + SHRINK) * v * v)
        for f, cut in enumerate(cuts if level < depth else []):
            k = len(cut) + 1
            gl, hl, nl = (np.cumsum(np.bincount(binned[f][rows], w, k))[:-1] for w in (g, h, np.ones(len(rows))))
            gr, hr = g.sum() - gl, h.sum() - hl
            vl, vr = (np.clip(-a / (b + SHRINK), low, high) for a, b in ((gl, hl), (gr, hr)))
            won = gain(gl, hl, vl) + gain(gr, hr, vr) - gain(g.sum(), h.sum(), own)
            won[(nl < LEAF_ROWS) | (len(rows) - nl < LEAF_ROWS) | (constraints[f] * (vr - vl) < 0)] = 0
            if len(won) and won.max() > best[0]:
                i = int(won.argmax())
                best = (won[i], (f, i, (vl[i] + vr[i]) / 2))
        if best[1] is None:
            return at
        f, i, middle = best[1]
        goes = binned[f][rows] <= i
        up, down = constraints[f] > 0, constraints[f] < 0
        nodes[at][:2] = f, float(cuts[f][i])
        nodes[at][2] = grow(rows[goes], level + 1, middle if down else low, middle if up else high)
        nodes[at][3] = grow(rows[~goes], level + 1, middle if up else low, middle if down else high)
        return at

    model = None
    for _ in range(trees if len(np.unique(y)) > 1 else 1):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = p - y, p * (1 - p)
        first = len(nodes)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf) if len(np.unique(y)) > 1 else first)
        if len(nodes) == first:
            nodes.append([0, 0.0, first, first, 0.0])
        flat = [np.array(c) for c in zip(*nodes)]
        one = Trees(*flat, np.array([roots[-1]]), 0.0, depth)
        total = total + (np.log((s := one.score(x)) / (1 - s)) if len(x) else 0)
        model = Trees(*flat, np.array(roots), base, depth)
    return model


def counted(text: str | Column) -> Column:
    """A struct of COUNTS for a text column."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")

    return run(text)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on a bounded sample of documents with a `quality` label, chosen by a hash of the id."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("labelled"), "quality")
    # At most `rows` small rows, so a broadcast is bounded and the texts stay where they are.
    sample = F.broadcast(known.orderBy(F.xxhash64("labelled"), "quality").limit(rows))
    seen = (docs.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("labelled"))
            .select("doc_id", "quality", counted("text").alias("c")).select("doc_id", "quality", "c.*")
            .limit(rows).toPandas().sort_values(["doc_id", "quality", *COUNTS]))
    return fit_trees(features(seen[COUNTS].to_numpy()), seen["quality"].to_numpy(float), list(FEATURES.values()))


def with_quality(docs: DataFrame, model: Trees, least: float = 0.5) -> DataFrame:
    """Add `_quality`: the counts of each whole text, `base_failed`, `score` and the verdict `kept`.

    The base rule fails texts of under 10 words, and those with over a fifth of their words in
    repeated windows; null and empty texts thus fail. The trees judge the rest.
    """
    trees = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean")
    def run(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")
        score = trees.value.score(features(out.to_numpy())) if len(out) else np.zeros(0)
        failed = (out["n_words"] < 10) | (100 * out["n_repeat_words"] > 20 * out["n_words"])
        return out.assign(base_failed=failed, score=score, kept=~failed & (score >= least))

    return docs.withColumn("_quality", run("text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document of a landed folder, learned from its labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", *(F.col(f"_quality.{c}").alias(c) for c in
                    ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]))
