"""What the queries over a landed folder return, held against plain restatements, on odd rows and on empty tables."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha1, sha256

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from loadcurve.llm import (byte_bpe, chunks, embeddings, language, manifest, mixing, quality, ranking, sharding, simhash,
                           token_files, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars int", "labels": "doc_id long, quality int, toxic int",
          "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>",
          "benchmark": "item_id long, text string"}
QUERIES = [mixing.source_mixture, chunks.document_tokens, warc.archived_pages, token_files.document_token_files, sharding.document_shards,
           simhash.document_fingerprints, language.document_languages, embeddings.embedding_groups, quality.document_quality,
           manifest.document_manifest, byte_bpe.document_byte_tokens, ranking.benchmark_rankings]


def write(spark, folder, rows: dict[str, list]) -> str:
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose, copies, and texts that are null, empty, repetitive or very long."""
    pick = random.Random(8)
    prose = lambda n: " ".join("".join(pick.choices(["th", "ing", "er", "É", "Ou"], k=pick.randint(1, 4))) for _ in range(n))
    found = [prose(pick.randint(1, 90)) for _ in range(60)]
    return dict(enumerate([*found, found[0], found[0] + " x", None, "", " \t\n", "a b c d e\na b c d e\n\n #x!", "½ 12 $$", prose(9000), "q" * 9000]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    docs = [(i, t, None if i % 9 == 0 else "en" if i % 2 else "fr", None if i % 7 == 0 else f"s{i % 5}", i) for i, t in texts.items()]
    pages = [(i, f"http://x.example/{i % 3}", t) for i, t in texts.items()]
    return write(spark, tmp_path_factory.mktemp("landed"), {"documents": docs, "pages": pages, "labels": [(i, i % 2, 0) for i in range(40)]})


def by_id(spark, folder, query) -> dict:
    rows = query(spark, folder).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r for r in rows}


def ids_of(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables_give_no_rows(spark, tmp_path_factory, query):
    assert query(spark, write(spark, tmp_path_factory.mktemp("empty"), {})).count() == 0


def test_mixture_takes_whole_documents_up_to_each_target(spark, folder, texts):
    got = by_id(spark, folder, mixing.source_mixture)
    assert set(got) == set(texts)
    sources = {i: None if i % 7 == 0 else f"s{i % 5}" for i in texts}
    for source in set(sources.values()):
        rows = [got[i] for i in texts if sources[i] == source]
        assert {r.source_size for r in rows} == {sum(len(WORD.findall(texts[i] or "")) for i in texts if sources[i] == source)}
        assert len({r.target for r in rows}) == 1 and abs(sum(r.taken for r in rows) - rows[0].target) <= max(r.size for r in rows) / 2 + 1
        assert all(r.size == len(WORD.findall(texts[r.doc_id] or "")) and r.taken <= 3 * r.size and r.taken % max(r.size, 1) == 0 for r in rows)


def test_token_queries_equal_the_libraries(spark, folder, texts):
    words, files, raw = (by_id(spark, folder, q) for q in (chunks.document_tokens, token_files.document_token_files, byte_bpe.document_byte_tokens))
    library, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    for i, text in texts.items():
        ids = ids_of("word_bpe_49k.json", text)
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(words[i]) == (i, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded.encode()).hexdigest())
        plain = ids_of("byte_bpe_50k.json", text)
        assert tuple(files[i])[:4] == (i, start, len(plain) + 1, zlib.crc32(np.array([*plain, 2], "<u4").tobytes()))
        start += len(plain) + 1
        assert tuple(raw[i]) == (i, len(plain), sha256(" ".join(map(str, plain)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())


def test_pages_refer_to_the_first_of_equal_payloads(spark, folder, texts):
    got, first = by_id(spark, folder, warc.archived_pages), {}
    for i, text in texts.items():
        raw = (text or "").encode()
        one = first.setdefault(raw, i)
        assert tuple(got[i])[:5] == (i, len(raw), base64.b32encode(sha1(raw).digest()).decode(),
                                     "response" if one == i else "revisit", None if one == i else one)


def test_shards_follow_their_law(spark, folder, texts):
    got = by_id(spark, folder, sharding.document_shards)
    sizes = Counter(r.shard for r in got.values())
    assert set(got) == set(texts) and len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    for i, r in got.items():
        raw = (texts[i] or "").encode()
        assert (r.size, r.law, r.grown_shard) == (len(raw) + 8, "rows", None) and (texts[i] is None or r.text_crc32 == zlib.crc32(raw))
    assert {(r.shard, r.slot) for r in got.values()} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_fingerprints_count_every_shingle(spark, folder, texts):
    got, prints = by_id(spark, folder, simhash.document_fingerprints), {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint == f"{prints[i]:016x}"
    reach = {i: i for i in prints}
    for _ in prints:
        reach = {i: min(reach[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {i: r.component_id for i, r in got.items()} == reach


def test_languages_are_learned_from_documents_not_held_out(spark, folder, texts):
    for i, r in by_id(spark, folder, language.document_languages).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[i] or "")) and r.lang_pred in ("und", "en", "fr")


def test_quality_counts_whole_texts(spark, folder, texts):
    for i, r in by_id(spark, folder, quality.document_quality).items():
        text = texts[i] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert tuple(r)[:7] == (i, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                                len(repeated), failed)
        assert not (failed and r.kept)
