"""Merkle manifest of a dataset: one root digest, and for each row the proof that it belongs to it.

The rows of a group are the leaves of a tree in which every run of eight nodes becomes the digest of
all of them, until one is left. The groups' last nodes, in order of the groups, are the leaves of one
more such tree. No task ever holds a whole tree: leaves are cut into superblocks of a few hundred,
each becomes one node of a much smaller table, and so on upwards. On the way back every superblock
meets the siblings that lie outside of it, so it can finish the proofs of its rows alone.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.tables import running_totals, stored
from loadcurve.session import read_table

FANOUT = 8
# Levels of a superblock, which therefore has up to FANOUT ** LEVELS nodes.
LEVELS = 3
BLOCK = FANOUT ** LEVELS

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RECORD = ["doc_id", "source", "lang", "n_chars", "text"]

NODES = "tree string, place long, alone string, full string"
OUTER = "tree string, place long, only boolean, subroot string, root string, before array<string>, after array<string>"
PROOFS = ("row struct<{row}>, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_above(nodes: list[str], levels: int | None) -> list[list[str]]:
    """The nodes and the levels above them: as many as given, or until one node is left."""
    found = [nodes]
    while len(found[-1]) > 1 if levels is None else len(found) <= levels:
        last = found[-1]
        found.append([digest("".join(last[i:i + FANOUT])) for i in range(0, len(last), FANOUT)])
    return found


def siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands before and after a node in its run, on every level up to the last but one."""
    before, after = [], []
    for nodes in levels[:-1]:
        start = at // FANOUT * FANOUT
        before.append("".join(nodes[start:at]))
        after.append("".join(nodes[at + 1:start + FANOUT]))
        at //= FANOUT
    return before, after


def _by_superblock(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def _reduced(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    """One node for a superblock.

    `alone` counts if no other superblock of the tree exists, as its levels then end at one node, and
    `full` if there are others. A tree's only node stays as it is.
    """
    nodes = nodes.sort_values("place")
    if len(nodes) == 1 and key[1] == 0:
        alone = full = nodes["alone"].iloc[0]
    else:
        given = nodes["full"].tolist()
        alone, full = levels_above(given, None)[-1][0], levels_above(given, LEVELS)[-1][0]
    return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "alone": [alone], "full": [full]})


def _handed_down(key: tuple, nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """The outer siblings of each node of a superblock, from those of the superblock itself."""
    nodes, top = nodes.sort_values("place"), above.iloc[0]
    levels = levels_above(nodes["full"].tolist(), None if top["only"] else LEVELS)
    own = [siblings(levels, i) for i in range(len(nodes))]
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "only": bool(top["only"]) and len(nodes) == 1,
                         "subroot": top["subroot"], "root": top["root"], "before": [[*b, *top["before"]] for b, _ in own],
                         "after": [[*a, *top["after"]] for _, a in own]})


def _proved(key: tuple, leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Finish a superblock of leaves: join each proof and fold it with the row's present digest."""
    leaves, top = leaves.sort_values("place"), above.iloc[0]
    levels = levels_above(leaves["full"].tolist(), None if top["only"] else LEVELS)
    outer = list(zip(top["before"], top["after"]))
    outside = "".join(b + a for b, a in outer)
    roots: dict[str, str] = {}
    proofs, folded = [], []
    for i, node in enumerate(leaves["present"]):
        inner = list(zip(*siblings(levels, i)))
        proofs.append(digest("".join(b + a for b, a in inner) + outside))
        for before, after in inner:
            node = digest(before + node + after)
        if node not in roots:
            at = node
            for before, after in outer:
                at = digest(before + at + after)
            roots[node] = at
        folded.append(roots[node])
    return pd.DataFrame({"row": leaves["row"], "leaf": leaves["full"], "subroot": top["subroot"], "root": top["root"],
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == top["root"] for f in folded]})


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, those of their superblocks and so on, until each tree has one."""
    steps = [nodes]
    while not steps[-1].where("place > 0").isEmpty():
        steps.append(stored(_by_superblock(steps[-1].select("tree", "place", "alone", "full")).applyInPandas(_reduced, NODES), "nodes"))
    return steps


def _descend(steps: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Outer siblings of the nodes of the first step, given those of the last step's."""
    for nodes in reversed(steps[:-1]):
        outer = stored(_by_superblock(nodes).cogroup(outer.groupBy("tree", "place")).applyInPandas(_handed_down, OUTER), "siblings")
    return outer


def prove(rows: DataFrame, group: str, order: str, leaf: str, present: str) -> DataFrame:
    """Build the manifest of `rows` and check each row against it.

    `leaf` has the digest that goes into the manifest, `present` that of the row as it is found now.
    Leaves of a `group` ascend by `order`, nulls first, those of equal order by digest; groups ascend
    too, null first. Returns `row` (a struct of all other columns), `leaf`, its group's `subroot`, the
    `root`, the digest `proof_sha256` of all siblings on the way up, the `folded_root` that the
    present row leads to, and whether that is the root. An empty table gives no rows.
    """
    kept = [c for c in rows.columns if c not in (leaf, present)]
    given = stored(rows.select(F.struct(*kept).alias("row"), F.col(group).cast("string").alias("tree"), F.col(order).alias("at"),
                               F.col(leaf).alias("full"), F.col(present).alias("present"), F.lit(1).alias("one")), "leaves")
    leaves = stored(running_totals(given, ["tree"], ["at", "full"], {"place": "one"})
                    .select("row", "tree", "place", F.col("full").alias("alone"), "full", "present"), "leaves")
    steps = _climb(leaves)
    subroots = stored(running_totals(steps[-1].select(F.col("tree").alias("group_of"), "alone", F.lit(1).alias("one")),
                                     [], ["group_of"], {"place": "one"}), "subroots")
    trees = _climb(subroots.select(F.lit("").alias("tree"), "place", "alone", F.col("alone").alias("full")))
    none = F.array().cast("array<string>")
    last = trees[-1].select("tree", "place", F.lit(True).alias("only"), F.lit("").alias("subroot"), F.col("alone").alias("root"),
                            none.alias("before"), none.alias("after"))
    above = _descend(trees, last).select(F.col("place").alias("place_of"), "root", "before", "after")
    outer = (subroots.join(above, F.col("place") == F.col("place_of"))
             .select(F.col("group_of").alias("tree"), F.lit(0).cast("long").alias("place"), F.lit(True).alias("only"),
                     F.col("alone").alias("subroot"), "root", "before", "after"))
    if len(steps) > 1:
        outer = _descend(steps[1:], outer)
    schema = PROOFS.format(row=", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in rows.select(*kept).schema))
    return _by_superblock(leaves).cogroup(outer.groupBy("tree", "place")).applyInPandas(_proved, schema)


def record_digest(*values: Column) -> Column:
    """The digest of a record: each value's length in bytes, a colon and the value, or '-' for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents of a landed folder, and which of them still match it.

    To show that changes are found, the text of a third of the documents, by checksum of the id, is
    put in lower case before it is checked.
    """
    docs = read_table(spark, data_dir, "documents").select(*RECORD)
    *head, text = (F.col(c) for c in RECORD)
    leaf = record_digest(*head, text)
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = record_digest(*head, F.translate(text, CAPITALS, SMALL))
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(touched, lowered).otherwise(leaf).alias("present"))
    return prove(rows, "lang", "doc_id", "leaf", "present").select(
        "row.doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
