"""Near-duplicate vectors: spherical k-means cells, and blocked cosine products within each cell and its visitors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from loadcurve.llm.tables import connected_groups, stored
from loadcurve.session import read_table

THRESHOLD = 0.9
# Cells follow the number of different vectors up to a bound, as every task holds all centres.
VECTORS_PER_CELL = 4000
MAX_CELLS = 4096
# Most vectors that centres are fitted on, and rounds of fitting.
SAMPLE = 50_000
ROUNDS = 12
# Most rows of a cell, about, that are compared in one part, and those compared in one product.
BLOCK = 20_000
TILE = 2000
# Allowance for rounding when cells are ruled out.
ROUNDING = 1e-7
# How far links are followed into other cells (see `furthest_visit`). Of pairs exactly at cosine 0.9 that
# differ in random directions, this finds 99.9 % in 16 to 256 dimensions, and more of closer pairs.
DEVIATIONS = 1.5


def unit_vector(v) -> bytes | None:
    """The vector at length 1 in double precision, or None if it can't be compared."""
    if v is None:
        return None
    v = np.asarray(v, np.float64)
    top = np.abs(v).max(initial=0.0)
    if not np.isfinite(v).all() or top == 0:
        return None
    v = v / top
    return (v / np.sqrt(v @ v)).tobytes()


def unit_rows(vectors: Iterable[bytes], kind: str) -> np.ndarray:
    """Packed vectors of one length as rows of length 1."""
    return np.stack([np.frombuffer(unit_vector(np.frombuffer(v, kind))) for v in vectors])


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = ROUNDS, seed: int = 0) -> np.ndarray:
    """Spherical k-means: unit centres that gather the vectors of largest cosine; empty cells stay."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]].copy()
    for _ in range(rounds):
        home = nearest_cells(vectors, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def nearest_cells(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The cell of largest cosine for each vector."""
    found = [(vectors[i:i + 1024] @ centres.T).argmax(axis=1) for i in range(0, len(vectors), 1024)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def furthest_visit(threshold: float, width: np.ndarray, deviations: float | None) -> np.ndarray:
    """How far from the plane halfway to another cell a vector may lie and still have links beyond it.

    No link spans more than the sine of its angle. That is reached only if two linked vectors differ
    straight across the plane. In `width` dimensions a difference of random direction goes a share of
    about 1 / sqrt(width) that way; `deviations` says how many times that share is allowed for.
    """
    if not 0 < threshold < 1:
        return np.full(len(width), float(threshold <= 0))
    sine = np.sqrt(1 - threshold ** 2)
    likely = np.inf if deviations is None else deviations * sine / (threshold * np.sqrt(np.maximum(width, 1)))
    return np.minimum(sine, likely) * np.ones(len(width))


def cells_to_visit(vectors: np.ndarray, home: np.ndarray, centres: np.ndarray, furthest: np.ndarray) -> list[np.ndarray]:
    """For each unit vector, the cells other than its own whose halfway plane is no further than `furthest`."""
    found = []
    for i in range(0, len(vectors), 1024):
        at = home[i:i + 1024]
        cosines = vectors[i:i + 1024] @ centres.T
        gaps = np.sqrt(np.maximum(2 - 2 * centres[at] @ centres.T, 0))
        own = np.arange(len(at))
        near = cosines[own, at][:, None] - cosines <= furthest[i:i + 1024, None] * gaps + ROUNDING
        near[own, at] = False
        found += [np.flatnonzero(row).astype(np.int32) for row in near]
    return found


def _fitted(vectors: np.ndarray, width: int) -> np.ndarray:
    """Rows cut or filled with zeros to the centres' width; only cells are chosen by them."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def connecting_links(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Rows and columns of links that join whatever `near` joins, one for each row and column at most.

    So a dense group doesn't give all its pairs.
    """
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near = near[np.ix_(rows, columns)]
    sides, left = (near, np.ascontiguousarray(near.T)), (np.ones(len(rows), bool), np.ones(len(columns), bool))
    ends: tuple[list[int], list[int]] = ([], [])
    for start in range(len(rows)):
        queue = [(0, start)] if left[0][start] else []
        left[0][start] = False
        while queue:
            side, at = queue.pop()
            hit = np.flatnonzero(sides[side][at] & left[1 - side]).tolist()
            left[1 - side][hit] = False
            ends[side].extend([at] * len(hit))
            ends[1 - side].extend(hit)
            queue += [(1 - side, k) for k in hit]
    return rows[ends[0]].tolist(), columns[ends[1]].tolist()


def compare_blocks(one: tuple, other: tuple | None, threshold: float, apart: np.ndarray | None = None) -> pd.DataFrame:
    """Links between two blocks, or within one if `other` is None. A block is (nodes, copies, vectors).

    Pairs marked in `apart` are left out. Rows with `n` above 0 say how many vectors of the other
    block node `a` links to; those with 0 are links that connect `a` and `b`.
    """
    nodes, copies, vectors = one
    to_nodes, to_copies, to_vectors = other or one
    near = vectors @ to_vectors.T >= threshold
    if apart is not None:
        near &= ~apart
    if other is None:
        near |= near.T
        np.fill_diagonal(near, False)
    x, y = np.nonzero(near)
    ids, counts = nodes, np.bincount(x, to_copies[y], len(nodes))
    if other is not None:
        ids, counts = np.concatenate((nodes, to_nodes)), np.concatenate((counts, np.bincount(y, copies[x], len(to_nodes))))
    some, (a, b) = counts > 0, connecting_links(near)
    return pd.DataFrame({"a": np.concatenate((ids[some], nodes[a])), "b": np.concatenate((ids[some], to_nodes[b])),
                         "n": np.concatenate((counts[some].astype(np.int64), np.zeros(len(a), np.int64)))})


def compare_cell(rows: pd.DataFrame, cell: int, cells: int, threshold: float, kind: str) -> pd.DataFrame:
    """Links of the vectors at home in a cell, to each other and to its visitors, as in `compare_blocks`.

    `rows` is one part of the cell: all pairs within a block of rows, or those across two blocks. Two
    vectors that visit each other's cells are compared in the cell of lower number only.
    """
    def tiles(block: pd.DataFrame) -> list[tuple[pd.DataFrame, tuple]]:
        cut = [block.iloc[i:i + TILE] for i in range(0, len(block), TILE)]
        return [(t, (t["node"].to_numpy(), t["copies"].to_numpy(), unit_rows(t["vector"], kind))) for t in cut]

    def across(homes: list, others: list) -> Iterator[pd.DataFrame]:
        for held, one in homes:
            visits = np.zeros((len(held), cells), bool)
            for i, v in enumerate(held["visits"]):
                visits[i, np.frombuffer(v, np.int32)] = True
            for guests, other in others:
                home = guests["home"].to_numpy()
                yield compare_blocks(one, other, threshold, visits[:, home] & (home < cell))

    here = rows["home"] == cell
    within = rows["low"].iloc[0] == rows["high"].iloc[0]
    first = rows["block"] == rows["low"]
    homes, guests = tiles(rows[here & first]), tiles(rows[~here & first])
    if within:
        found = [compare_blocks(one, None, threshold) for _, one in homes]
        found += [compare_blocks(one, other, threshold) for i, (_, one) in enumerate(homes) for _, other in homes[i + 1:]]
        found += across(homes, guests)
    else:
        to_homes, to_guests = tiles(rows[here & ~first]), tiles(rows[~here & ~first])
        found = [*across(homes, to_homes + to_guests), *across(to_homes, guests)]
    links = pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "n": []}, dtype=np.int64)
    return links.groupby(["a", "b"], as_index=False)["n"].sum()


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = THRESHOLD, deviations: float | None = None) -> DataFrame:
    """One row per vector: how many others it links to, its group's smallest id and whether it is kept.

    Equal vectors are one node with a number of copies. Two vectors link if their cosine in double
    precision is `threshold` or more. Each vector is compared with those of its own cell and of the
    cells that it visits. By default it visits every cell that can hold a link, so all links are found;
    where vectors don't gather around centres that is most cells, and time grows with the square of
    their number. With `deviations` it visits only cells in likely reach (see `furthest_visit`).
    Null and zero vectors, and those with null or non-finite components, link to nothing; vectors of
    different lengths never link. Rows of equal id are counted as vectors of their own.
    """
    spark = vectors.sparkSession
    single = vectors.schema[vector_col].dataType == ArrayType(FloatType())
    kind = "float32" if single else "float64"

    def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            units = [unit_vector(v) for v in rows["v"]]
            yield pd.DataFrame({"id": rows["id"], "digest": [u and hashlib.sha256(u).hexdigest() for u in units],
                                "vector": [u and np.asarray(v, kind).tobytes() for u, v in zip(units, rows["v"])]})

    units = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
                   .mapInPandas(scaled, "id long, digest string, vector binary"), "units")
    nodes = stored(units.where("vector IS NOT NULL AND id IS NOT NULL").groupBy("digest")
                   .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "nodes")
    n = nodes.count()
    cells = max(1, min(MAX_CELLS, n // VECTORS_PER_CELL))
    share = min(1.0, SAMPLE / max(n, 1))
    # Digests are as good as random: those below a bound are a fair sample that reruns repeat.
    rows = (nodes.where(F.conv(F.substring("digest", 1, 12), 16, 10).cast("double") <= share * 16.0 ** 12)
            .select("node", "vector").limit(SAMPLE).toPandas().sort_values("node"))
    width = max((len(v) for v in rows["vector"]), default=8) // np.dtype(kind).itemsize

    def fitted(vectors: Iterable[bytes]) -> np.ndarray:
        return np.concatenate([_fitted(unit_rows([v], kind), width) for v in vectors])

    centres = spark.sparkContext.broadcast(
        fit_centres(fitted(rows["vector"]) if len(rows) else np.eye(1, width), cells))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                matrix, widths = fitted(rows["vector"]), rows["vector"].map(len) // np.dtype(kind).itemsize
                home = nearest_cells(matrix, centres.value)
                visits = cells_to_visit(matrix, home, centres.value, furthest_visit(threshold, widths.to_numpy(), deviations))
                yield rows.assign(home=home, visits=[v.tobytes() for v in visits], cells=[[h, *v] for h, v in zip(home, visits)])

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        return compare_cell(rows, int(rows["cell"].iloc[0]), cells, threshold, kind)

    homes = stored(nodes.select("node", "copies", "vector")
                   .mapInPandas(placed, "node long, copies long, vector binary, home int, visits binary, cells array<int>")
                   .withColumn("width", F.length("vector")), "cells")
    # Cells of over BLOCK rows are few: their number is at most that of all rows over BLOCK.
    large = (homes.select("width", F.explode("cells").alias("cell")).groupBy("width", "cell").count().where(F.col("count") > BLOCK)
             .select(F.col("width").alias("width_of"), F.col("cell").alias("cell_of"), F.ceil(F.col("count") / BLOCK).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    parts = (homes.withColumn("cell", F.explode("cells")).drop("cells")
             .join(F.broadcast(large), (F.col("width") == F.col("width_of")) & (F.col("cell") == F.col("cell_of")), "left")
             .withColumn("block", F.pmod(F.xxhash64("node"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .select("node", "copies", "vector", "home", "visits", "width", "cell", "block", "low", "high"))
    found = stored(parts.groupBy("width", "cell", "low", "high").applyInPandas(compared, "a long, b long, n long"), "found")
    groups = connected_groups(found.where("n = 0"), F.col("a"), F.col("b"))
    counts = found.where("n > 0").groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("others"))
    classes = (nodes.join(groups, nodes["node"] == groups["id"], "left").join(counts, nodes["node"] == counts["counted"], "left")
               .select("digest", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "node").alias("component_id")))
    joined = units.select("id", "digest").join(classes, "digest", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings of a landed folder, each compared in the cells in likely reach."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), deviations=DEVIATIONS)
