"""Byte-level BPE by backtracking against the library that merges pair by pair."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken

from loadcurve.llm import byte_bpe
from loadcurve.llm.tokens import BYTE_LEVEL_PATTERN


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def both(ranks):
    with open(ranks, "rb") as f:
        own = byte_bpe.ByteBpe(f.read())
    return own, tiktoken.Encoding("plain", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=own.rank_of, special_tokens={})


def test_ids_equal_those_of_plain_merging(both):
    own, library = both
    pick = random.Random(5)
    parts = ["a", "Word", " ", "\n", "\t", "'s", "'", "é", "1", "$$", "  ", "\x1c", "\x85", "　", "İ", "́", "日本", "😀", "\r\n", "the", "ation"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(4000)]
    texts += ["".join(pick.choices("etaoinshrdlu", k=pick.randint(1, 40))) for _ in range(4000)]
    texts += ["x" * 50_000, " " * 5001 + "a", "ab" * 9000, "日本語" * 5000, "".join(pick.choices("etaoin", k=20_000))]
    for text in texts:
        ids = own.encode(text)
        assert ids == library.encode_ordinary(text), ascii(text[:99])
        assert own.decode(ids) == text.encode()


def test_results_stay_right_when_little_is_remembered(both, monkeypatch):
    own, library = both
    monkeypatch.setattr(byte_bpe, "LETTERS_KEPT", 20)
    monkeypatch.setattr(byte_bpe, "PAIRS_KEPT", 3)
    for text in ("one two three, four", "five six seven eight", "one two"):
        assert own.encode(text) == library.encode_ordinary(text)


def test_pairs_are_judged_without_merging_them(ranks, both, monkeypatch):
    with open(ranks, "rb") as f:
        own = byte_bpe.ByteBpe(f.read())
    monkeypatch.setattr(own, "merged", None)
    text = "Unforeseeable circumlocutions, antidisestablishmentarianism xqzjv"
    assert own.encode(text) == both[1].encode_ordinary(text)


def test_ranks_whose_parts_come_later_than_the_whole():
    tokens = [*(bytes([b]) for b in range(256)), b"abc", b"ab", b"bc", b"bcd", b"abcd", b"da"]
    own = byte_bpe.ByteBpe(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    library = tiktoken.Encoding("plain", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=own.rank_of, special_tokens={})
    pick = random.Random(3)
    for text in ("".join(pick.choices("abcd", k=pick.randint(1, 12))) for _ in range(2000)):
        assert own.encode(text) == library.encode_ordinary(text), text


def test_missing_bytes_are_reported():
    with pytest.raises(ValueError):
        byte_bpe.ByteBpe(b"YQ== 0\nYg== 1\n").encode("abc")


def test_documents_are_encoded_whole(spark, ranks, both):
    rows = [(1, "Some words, twice: some words.", 7), (1, "Some words, twice: some words.", 7), (2, None, 8), (3, "", 9), (4, "w" * 30_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    out = byte_bpe.encode_bytes(docs, ranks)
    assert out.columns == ["doc_id", "text", "n_tokens", "tokens"] and out.count() == 5
    for r in out.collect():
        assert r.tokens == both[1].encode_ordinary(r.text or "") and r.n_tokens == len(r.tokens)
    assert byte_bpe.encode_bytes(docs.limit(0), ranks).count() == 0
