"""Each operator on small made-up rows with odd ones among them, against plain restatements."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadcurve.llm import (chunks, embeddings, language, mixing, quality, sharding, simhash, tables, token_files,
                           tokens, warc)

DOC = "doc_id long, text string, lang string, source string, range_no string, shard string"
SYLLABLES = {"en": ["th", "ing", "wh", "er"], "fr": ["é", "eau", "ç", "ou"]}


def prose(seed: int, n: int, lang: str = "en") -> str:
    """Made-up words of a language's syllables."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, copies, near copies, a null, an empty and a very long text, in columns with clashing names."""
    texts = [prose(i, 40 + i, "en" if i % 2 else "fr") for i in range(30)]
    texts += [texts[1], texts[1], texts[2] + " more", None, "", " \t\n", "½ 12 !!", prose(99, 30_000), "x" * 50_000,
              "two  blanks\n\nand breaks \n end ", "<|endoftext|> mark"]
    rows = [(i, t, None if i == 3 else "en" if i % 2 else "fr", None if i % 7 == 0 else f"s{i % 3}", "r", "s")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC).repartition(5)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_running_totals_equal_a_plain_sum(spark):
    rows = [(None if i % 5 == 0 else i % 2, i * 7 % 31, i) for i in range(60)]
    df = spark.createDataFrame(rows, "g int, o int, v long").withColumn("t", F.col("v") + 0)
    got = {(r.g, r.o, r.v): r.before for r in tables.running_totals(df, ["g"], ["o", "v"], {"before": "v"}).collect()}
    assert got == {(g, o, v): sum(w for h, p, w in rows if h == g and (p, w) < (o, v)) for g, o, v in rows}


def test_connected_groups_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 3), (3, 9), (9, 9), (140, 5)]
    got = dict(tables.connected_groups(spark.createDataFrame(links, "a long, b long"), F.col("a"), F.col("b")).collect())
    assert got == {**{i: 5 for i in range(100, 141)}, 5: 5, 3: 3, 7: 3, 9: 3}


def test_mix_meets_its_targets(spark, docs):
    plan = mixing.mixing_plan(docs, mixing.word_count("text"))
    targets = {r["of"]: (r["source_size"], r["target"]) for r in plan.collect()}
    total = sum(s for s, _ in targets.values())
    assert sum(t for _, t in targets.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 for s, t in targets.values())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    longest = docs.groupBy("source").agg(F.max(mixing.word_count("text"))).collect()
    taken = dict(mixed.groupBy("source").agg(F.sum(mixing.word_count("text"))).collect())
    for source, most in longest:
        assert abs(taken.get(source, 0) - targets[source][1]) <= most / 2 + 1
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_targets_stop_at_three_epochs(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 5, 2, 1: a stops at 30; 1080 remain for b and the null source, 2 to 1, which stops at 300.
    assert got == pytest.approx({"a": 30.0, "b": 780.0, None: 300.0})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(name):
    encoder, library = tokens.PieceEncoder(tokenizer(name)), Tokenizer.from_file(tokenizer(name))
    pick = random.Random(5)
    parts = ["a", "Word", " ", "\n", "\t", "'s", "'", "é", "1", "$$", "  ", "<|endoftext|>", "\x1c", "　", "İ", ".", "日本", "\r\n"]
    for text in [prose(1, 500), *("".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(3000))]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes(), ascii(text)
        assert encoder.decode(encoder.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_shared_chunks_keep_ids_exact(spark, docs):
    passage = prose(7, 2000)
    rows = [(i, prose(i, 50) + passage + prose(i + 50, 50)) for i in range(20)]
    shared = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    assert chunks.shared_chunks(shared).count() > 3
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for given in (shared, docs):
        out = chunks.encode_documents(given, tokenizer("word_bpe_49k.json"))
        assert out.columns == [*given.columns, "n_tokens", "tokens"]
        for r in out.collect():
            assert r.tokens == library.encode(r.text or "", add_special_tokens=False).ids and r.n_tokens == len(r.tokens)


def test_chunks_found_once_in_each_task_are_shared(spark):
    text = " ".join(map(str, range(2000)))
    found = chunks.shared_chunks(spark.range(0, 4, 1, 4).select(F.lit(text).alias("text"))).collect()
    assert {bytes(r.chunk) for r in found} == {c for c in chunks.chunks(text.encode()) if len(c) >= chunks.SHORTEST}
    assert {r.n for r in found} == {4}


def test_chunks_join_to_the_text():
    for text in ("", "é" * 9000, prose(3, 4000, "fr"), "x" * 20_000):
        parts = list(chunks.chunks(text.encode()))
        assert b"".join(parts).decode() == text and all(len(p.decode().encode()) <= chunks.LONGEST for p in parts)


def test_token_files_round_trip(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, tokenizer("byte_bpe_50k.json"), path)
    library, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    stored = {r.doc_id: r.ids for r in token_files.read_tokens(spark, path, ["doc_id", "ids"]).collect()}
    found = {r.doc_id: r for r in token_files.token_offsets(spark, path).collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, token_files.END]
        assert stored[r.doc_id] == ids
        got = found[r.doc_id]
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>a</p>", "b\r\n\r\nWARC/1.1\r\n", "<p>a</p>", None, "", "é" * 40_000, "<p>a</p>"]
    urls = ["http://b.example.com/x", "https://[bad", None, "http://a.example.com/", "http://b.example.com/x", "a\nb", "http://b.example.com/x"]
    pages = spark.createDataFrame([(i + 10, u, h, "extra") for i, (u, h) in enumerate(zip(urls, html))],
                                  "page_id long, url string, html string, digest string")
    path = str(tmp_path / "archive")
    warc.write_archives(pages, path)
    rows = sorted(warc.capture_history(warc.read_archives(spark, path)).collect(), key=lambda r: (r.range_no, r.place))
    assert [(r.url_key, r.captured_at, r.page_id) for r in rows] == sorted((r.url_key, r.captured_at, r.page_id) for r in rows)
    for r in rows:
        raw = (html[r.page_id - 10] or "").encode()
        first = 10 + [(h or "").encode() for h in html].index(raw)
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
    assert len(rows) == len(html)


def test_loser_tree_merges_sorted_runs():
    pick = random.Random(2)
    for k in range(9):
        runs = [sorted((pick.randint(0, 20), i) for i in range(pick.randint(0, 9))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_shards_are_even_and_mirror_the_sources(spark, docs):
    many = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"),
                                    F.lit("own").alias("range_no"))
    out = sharding.interleaved_shards(many, 7).toPandas()
    assert sorted(out.groupby("shard").size()) == [142] * 1 + [143] * 6
    assert all(sorted(g) == list(range(len(g))) for _, g in out.groupby("shard")["slot"])
    assert out[out.source == "big"].groupby("shard").size().between(94, 96).all() and set(out.range_no) == {"own"}
    assert sharding.interleaved_shards(docs.union(docs), 3).count() == 2 * docs.count()
    assert sharding.interleaved_shards(docs.limit(0), 3).count() == 0


def test_simhash_groups_equal_all_pairs(spark, docs):
    got = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    reach = {i: i for i in prints}
    for _ in prints:
        reach = {i: min(reach[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r.doc_id: r.component_id for r in got} == reach
    assert prints[33] == prints[34] == prints[35] == 0 and reach[34] == 33
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_near_fingerprint_shares_a_mask():
    pick = random.Random(3)
    for bits in (2, 3, 4, 7):
        masks = simhash.candidate_masks(bits)
        for _ in range(2000):
            differ = sum(1 << b for b in pick.sample(range(64), bits))
            starts = [first for first, mask in masks if not differ & mask]
            assert any(len(simhash.near(np.uint64(0), np.array([differ], np.uint64), f, bits)) for f in starts)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    texts = spark.createDataFrame([(i, prose(4, 300) + f" w{i}") for i in range(60)], "doc_id long, text string")
    whole = sorted(simhash.near_duplicates(texts).collect())
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert sorted(simhash.near_duplicates(texts).collect()) == whole


def test_language_by_whole_text(spark, docs):
    model = language.fit_languages(docs, tokenizer("piece_bpe_32k.model"))
    got = {r.doc_id: r["_language"] for r in language.with_language(docs, model).collect()}
    assert all(got[i].lang == ("en" if i % 2 else "fr") for i in range(30))
    assert all((got[i].lang, got[i].score) == ("und", 0.0) for i in (33, 34, 35, 36))
    assert language.fit_languages(docs.limit(0), tokenizer("piece_bpe_32k.model")) is None
    assert {r["_language"].lang for r in language.with_language(docs, None).collect()} == {"und"}


def test_forward_algorithm_sums_all_segmentations():
    model = language.PieceModel(["a", "b", "ab", "ba", "aba"], ["x", "y"])
    prob = dict(zip(model.codes.tolist(), model.probs[:-2, 0]))

    def ways(word: str) -> float:
        return 1.0 if not word else sum(prob.get(model._code(word[:k]), 0) * ways(word[k:]) for k in range(1, len(word) + 1))

    words = ["a", "abab", "baaba", "ab"]
    assert np.exp(model.word_scores(words)[:, 0]) == pytest.approx([ways(w) for w in words])


def test_long_words_are_summed_over_all_segmentations():
    model = language.PieceModel(["a", "b", "ab", "ba", "aba", "bbaab"], ["x", "y"])
    prob = dict(zip(model.codes.tolist(), model.probs[:-2, 0]))

    def plain(word: str) -> float:
        logs = [0.0]
        for end in range(1, len(word) + 1):
            ways = [logs[-k] + np.log(p) for k in range(1, min(5, end) + 1) if (p := prob.get(model._code(word[end - k:end])))]
            logs.append(float(np.logaddexp.reduce(ways)))
        return logs[-1]

    words = ["".join(random.Random(n).choices("ab", k=n)) for n in (1, 15, 16, 17, 33, 40, 5000)]
    assert language.letter_runs(f"1 {words[-1]}-A") == [words[-1], "a"]
    assert model.word_scores(words)[:, 0] == pytest.approx([plain(w) for w in words])
    counts = np.ones((len(words), 2))
    before = model.word_scores(words).sum()
    model.fit(words, counts)
    assert np.isfinite(model.probs).all() and model.word_scores(words).sum() > before


def test_long_pieces_of_the_vocabulary_count():
    assert max(map(len, language.vocabulary_pieces(tokenizer("piece_bpe_32k.model")))) == 16
    word = "abcdefghijkl"
    with_word, without = (language.PieceModel([*word, last], ["x"]) for last in (word, "zz"))
    assert with_word.word_scores([word])[0, 0] > without.word_scores([word])[0, 0] + 1


def test_archives_are_bounded_by_bytes_and_records_can_be_fetched_alone(spark, tmp_path):
    # Made-up pages: texts that barely compress, so that files fill up.
    html = {i: np.random.default_rng(i).bytes(3000).hex() for i in range(60)}
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/archives", file_bytes=20_000)
    index = warc.read_archives(spark, f"{tmp_path}/archives").collect()
    files = {r.run.removeprefix("file:") for r in index}
    assert len(index) == 60 and len(files) > 5 and all(os.path.getsize(f) <= 20_000 for f in files)
    for row in index:
        with open(row.run.removeprefix("file:"), "rb") as f:
            f.seek(row.offset)
            record = gzip.decompress(f.read(row.length))
        assert record.endswith(html[row.page_id].encode() + b"\r\n\r\n")
    long = warc.packed_record(bytes(17 << 20))
    assert long[-1] == 0 and gzip.decompress(long) == bytes(17 << 20)


def test_vector_groups_equal_all_pairs(spark, monkeypatch):
    pick = np.random.default_rng(1)
    base = pick.normal(size=(40, 16))
    vectors = [*base, *(base[:10] + 0.1 * pick.normal(size=(10, 16))), base[0], 3 * base[1], np.zeros(16), np.full(16, np.nan)]
    rows = [(i, [float(x) for x in v], "cell") for i, v in enumerate(vectors)]
    rows += [(60, None, ""), (61, [1.0, None], ""), (62, [], ""), (63, [1.0, 0.0], "")]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    unit = np.array([v / np.linalg.norm(v) for v in vectors[:52]])
    near = unit @ unit.T >= 0.9
    reach = np.arange(52)
    for _ in range(52):
        reach = np.where(near, reach, 99).min(axis=1)
    for block, tile in ((2000, 2000), (5, 3)):
        monkeypatch.setattr(embeddings, "BLOCK", block)
        monkeypatch.setattr(embeddings, "TILE", tile)
        got = {r.vec_id: r for r in embeddings.near_vectors(given).collect()}
        assert [got[i].n_links for i in range(52)] == (near.sum(axis=1) - 1).tolist()
        assert [got[i].component_id for i in range(52)] == reach.tolist()
        assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in (52, 53, 60, 61, 62, 63))


def test_vector_links_across_many_cells_equal_all_pairs(spark, monkeypatch):
    # In four dimensions many of the 60 cells lie within the angle of a link.
    vectors = np.random.default_rng(2).normal(size=(600, 4))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    given = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(embeddings, "VECTORS_PER_CELL", 10)
    got = {r.vec_id: r.n_links for r in embeddings.near_vectors(given).collect()}
    assert [got[i] for i in range(600)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_cells_out_of_reach_are_not_visited():
    centres, home = np.eye(3), np.array([0, 0])
    sine = embeddings.furthest_visit(0.9, np.array([3, 3]), None)
    assert sine == pytest.approx([0.19 ** 0.5] * 2)
    assert [v.tolist() for v in embeddings.cells_to_visit(np.array([[1.0, 0, 0], [0.8, 0.6, 0]]), home, centres, sine)] == [[], [1]]


def test_likely_reach_finds_nearly_all_links_at_the_threshold(spark, monkeypatch):
    # Each vector has a partner at cosine 0.901, in a random direction; other pairs are far apart.
    pick = np.random.default_rng(3)
    one, side = pick.normal(size=(2, 1000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side -= (side * one).sum(axis=1, keepdims=True) * one
    both = np.concatenate([one, 0.901 * one + (1 - 0.901 ** 2) ** 0.5 * side / np.linalg.norm(side, axis=1, keepdims=True)])
    given = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(both)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(embeddings, "VECTORS_PER_CELL", 50)
    got = {r.vec_id: r.n_links for r in embeddings.near_vectors(given, deviations=embeddings.DEVIATIONS).collect()}
    true = (both @ both.T >= 0.9).sum(axis=1) - 1
    assert all(got[i] <= true[i] for i in got) and sum(got.values()) >= 0.995 * true.sum()


def test_text_counts():
    assert quality.text_counts(None) == (0,) * 8
    text = "a b c d e\na b c d e\n\n #x! É 12"
    assert quality.text_counts(text) == (13, 16, 1, 1, 10, 0, 2, 1)


def test_trees_learn_and_stay_monotonic():
    pick = np.random.default_rng(0)
    x = pick.random((2000, 2))
    y = (x[:, 0] + 0.2 * pick.normal(size=2000) < 0.5).astype(float)
    model = quality.fit_trees(x[:1500], y[:1500], [-1, 0])
    assert ((model.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.8
    line = model.score(np.stack([np.linspace(0, 1, 200), np.full(200, 0.3)], axis=1))
    assert (np.diff(line) <= 1e-12).all()


def test_quality_without_labels_keeps_what_passes_the_base_rule(spark, docs):
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    kept = {r.doc_id for r in quality.with_quality(docs, model).where("_quality.kept").collect()}
    assert set(range(33)) <= kept and not kept & {33, 34, 35, 36}
