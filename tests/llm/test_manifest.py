"""Manifests against a plain tree built in memory."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest

from loadcurve.llm import manifest

ROW = "doc_id long, lang string, leaf string, present string, tree string, place int"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and the siblings before and after each leaf's way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            start = a // 8 * 8
            ways[i].append(("".join(nodes[start:a]), "".join(nodes[a + 1:start + 8])))
            at[i] = a // 8
        nodes = [h("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for doc_id, lang, leaf, present in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[2])):
        groups.setdefault(lang, []).append((doc_id, leaf, present))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf, _ in groups[g]]) for g in names]
    root, above = plain_tree([top for top, _ in trees])
    out = []
    for name, (top, ways), upper in zip(names, trees, above):
        for (doc_id, leaf, present), way in zip(groups[name], ways):
            folded = present
            for before, after in way + upper:
                folded = h(before + folded + after)
            out.append((doc_id, leaf, top, root, h("".join(b + a for b, a in way + upper)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9, None: 1}, {"a": 1300, "é": 8, "z": 512, "b": 64, None: 65, "": 3},
                                   {f"g{i}": 1 for i in range(70)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i, g, h(f"{g}{i}"), h(f"{g}{i}") if i % 3 else h("changed")) for g, n in sizes.items() for i in range(n)]
    rows += [rows[0], (None, "a", h("no id"), h("no id"))]  # a repeated row and one without an id
    given = spark.createDataFrame([(*r, "own", 1) for r in rows], ROW).repartition(3)
    out = manifest.prove(given, "lang", "doc_id", "leaf", "present")
    got = [(r.row.doc_id, *r[1:]) for r in out.collect()]
    assert sorted(got, key=str) == expected(rows)
    assert {(r.row.tree, r.row.place) for r in out.collect()} == {("own", 1)}


def test_empty_tables_have_no_manifest(spark):
    assert manifest.prove(spark.createDataFrame([], ROW), "lang", "doc_id", "leaf", "present").count() == 0


def test_records_tell_null_from_text(spark):
    df = spark.createDataFrame([(1, None), (1, "-"), (None, "é:1")], "n int, t string")
    got = [r[0] for r in df.select(manifest.record_digest(df.n, df.t)).collect()]
    assert got == [h("1:1-"), h("1:11:-"), h("-4:é:1")]


def test_changed_documents_are_found(spark, tmp_path):
    texts = ["Upper", "lower", None, "", "ÀÉ", "X" * 20_000] * 4
    rows = [(i, None if i == 5 else "s", None if i % 4 == 0 else "en", None if i == 2 else i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in manifest.document_manifest(spark, str(tmp_path)).collect():
        text = texts[r.doc_id] or ""
        changed = crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in text)
        assert r.verified == (not changed) == (r.folded_root == r.root)
