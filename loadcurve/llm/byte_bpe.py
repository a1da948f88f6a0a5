"""Byte-level BPE from a file of ranks, by backtracking over the longest tokens that match.

The usual way merges a word pair by pair, so its time grows faster than the word. Here an automaton
finds the longest token at every byte of a piece, and tokens are laid side by side from left to
right. Two tokens may stand together only if merging both their bytes gives back just these two. A
row of tokens in which all neighbours may stand together is what the merges make of the whole, so
the result is exact while the time grows with the length.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.tokens import BYTE_LEVEL_PATTERN
from loadcurve.session import read_table

# Letters of all words, and pairs of tokens, that a worker remembers.
LETTERS_KEPT = 6_000_000
PAIRS_KEPT = 1_000_000
# Texts whose ids a task returns at once.
OUTPUT_ROWS = 500

# White space as Unicode defines it, and words with the white space before them. The pattern that
# splits a text takes white space only in front of a word, so no match runs over such a word's end.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORD = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")


class ByteBpe:
    """Encodes texts to ids and ids back to bytes, for one file of ranks."""

    def __init__(self, ranks: bytes, pattern: str = BYTE_LEVEL_PATTERN):
        """`ranks` has a line for each token: its bytes in base64, a blank and its rank."""
        lines = (line.split() for line in ranks.splitlines() if line)
        self.rank_of = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.bytes_of = {rank: token for token, rank in self.rank_of.items()}
        self.digits_of = {rank: str(rank) for rank in self.bytes_of}
        self.pieces_of = regex.compile(pattern).findall
        # The automaton takes strings only: as Latin-1 each byte is one character.
        self.longest = ahocorasick.Automaton()
        for token in self.rank_of:
            self.longest.add_word(token.decode("latin-1"), len(token))
        self.longest.make_automaton()
        self.words: dict[str, list[int]] = {}
        self.letters = 0
        self.together: dict[tuple[bytes, bytes], bool] = {}
        self.shorter_of: dict[bytes, bytes] = {}
        self._find_parts()

    def _find_parts(self) -> None:
        """Find the two tokens that each token is merged from: `parts`, and `whole` for the way back.

        `ordered` tells whether merges only ever use tokens of lower rank, as in trained vocabularies.
        """
        rank_of = self.rank_of
        self.parts = {rank: (rank, rank) for token, rank in rank_of.items() if len(token) == 1}
        self.whole: dict[tuple[int, int], int] = {}
        self.ordered = True
        for token, rank in sorted(rank_of.items(), key=lambda item: item[1]):
            for cut in range(1, len(token)):
                left, right = rank_of.get(token[:cut]), rank_of.get(token[cut:])
                if (left in self.parts and right in self.parts and (left < rank or cut == 1)
                        and (right < rank or cut == len(token) - 1) and self._stay_apart(left, right)):
                    self.parts[rank], self.whole[left, right] = (left, right), rank
                    break
            else:
                if len(token) > 1 and self.merged(token) == [token]:
                    self.ordered = False
                    return

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge across the border of two tokens comes before those that make them.

        Merges are undone from the last to the first. `limit` is the rank from which a merge across
        the border would have come too late; of equal ranks, the left one merges first.
        """
        parts, whole, limit = self.parts, self.whole, len(self.rank_of) + 256
        while True:
            if whole.get((left, right), limit) < limit:
                return False
            inner_left, inner_right = parts[left][1], parts[right][0]
            if inner_left != left and (left > right or inner_right == right):
                limit, left = left, inner_left
            elif inner_right != right:
                limit, right = right + 1, inner_right
            else:
                return True

    def merged(self, raw: bytes) -> list[bytes]:
        """The tokens of few bytes by plain merging: always the pair of least rank, the first of equals."""
        parts = [raw[i:i + 1] for i in range(len(raw))]
        while len(parts) > 1:
            rank, at = min((self.rank_of.get(a + b, len(self.rank_of) + 256), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank_of) + 256:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves these two tokens side by side; `left` is empty at the start of a piece."""
        known = self.together.get((left, right))
        if known is None:
            if len(self.together) >= PAIRS_KEPT:
                self.together.clear()
            if self.ordered:
                a, b = self.rank_of.get(left), self.rank_of[right]
                known = b in self.parts and (not left or a in self.parts and self._stay_apart(a, b))
            else:
                known = self.merged(left + right) == ([left, right] if left else [right])
            self.together[left, right] = known
        return known

    def shorter(self, token: bytes) -> bytes:
        """The longest token that `token` begins with, other than itself; empty if there is none."""
        known = self.shorter_of.get(token)
        if known is None:
            known = self.shorter_of[token] = next((token[:end] for end in range(len(token) - 1, 0, -1) if token[:end] in self.rank_of), b"")
        return known

    def encode_piece(self, raw: bytes) -> list[int]:
        """The ids of one match of the split pattern.

        If no token fits behind those laid so far, the last one gives way to a shorter one. The place
        where it ended is then closed: the tokens of every beginning of a piece are unique, so no
        other row of tokens that leads there can do better.
        """
        if (whole := self.rank_of.get(raw)) is not None:
            return [whole]
        longest = [0] * len(raw)
        for end, size in self.longest.iter(raw.decode("latin-1")):
            longest[end + 1 - size] = size  # matches come by their ends, so the last is the longest
        at, laid, closed, known = 0, [b""], bytearray(len(raw) + 1), self.together
        token = raw[:longest[0]]
        while at < len(raw):
            last = laid[-1]
            while token and (closed[at + len(token)] or not (known.get((last, token)) or self.compatible(last, token))):
                token = self.shorter(token)
            if token:
                laid.append(token)
                at += len(token)
                token = raw[at:at + longest[at]] if at < len(raw) else b""
            else:
                closed[at] = 1
                if not laid.pop():
                    raise ValueError("the ranks lack tokens for some bytes")
                at -= len(last)
                token = self.shorter(last)
        return [self.rank_of[t] for t in laid[1:]]

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, no special tokens among them."""
        words = _WORD.findall(text)
        if self.letters > LETTERS_KEPT:
            self.words, self.letters = {}, 0
        try:
            return list(chain.from_iterable(map(self.words.__getitem__, words)))
        except KeyError:
            for word in set(words).difference(self.words):
                self._learn(word)
            return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def _learn(self, word: str) -> list[int]:
        """Remember the ids of a word, and those of its pieces, which other words may share."""
        pieces = self.pieces_of(word)
        if len(pieces) == 1:
            ids = self.encode_piece(word.encode())
        else:
            ids = [i for p in pieces for i in (self.words.get(p) or self._learn(p))]
        self.words[word] = ids
        self.letters += len(word)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that these ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> ByteBpe:
    """One encoder for all tasks of a worker process, with the words it has learned."""
    return ByteBpe(ranks)


def coded(docs: DataFrame, ranks: str, schema: str, emit: Callable[[ByteBpe, list[int]], tuple],
          text_col: str = "text") -> DataFrame:
    """Add `_coded`: what `emit` makes of the ids of each whole text, as a struct of `schema`.

    `ranks` is the path of a file of ranks. A null text counts as empty and has no ids.
    """
    with open(ranks, "rb") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [part.split()[0] for part in schema.split(", ")]

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(sent.value)
        for texts in batches:
            for i in range(0, max(len(texts), 1), OUTPUT_ROWS):
                yield pd.DataFrame([emit(encoder, encoder.encode(t or "")) for t in texts[i:i + OUTPUT_ROWS]], columns=names)

    return docs.withColumn("_coded", run(text_col))


def encode_bytes(docs: DataFrame, ranks: str) -> DataFrame:
    """Add `n_tokens` and `tokens`, the ids of each whole text; columns of those names are replaced."""
    out = coded(docs, ranks, "n_tokens long, tokens array<int>", lambda _, ids: (len(ids), np.array(ids, np.int32)))
    return out.select(*(c for c in docs.columns if c not in ("n_tokens", "tokens")), "_coded.*")


def document_byte_tokens(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token count of every document of a landed folder, with digests of its ids and of the decoded bytes."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def digests(encoder: ByteBpe, ids: list[int]) -> tuple:
        return (len(ids), sha256(" ".join(map(encoder.digits_of.__getitem__, ids)).encode()).hexdigest(), sha256(encoder.decode(ids)).hexdigest())

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return coded(docs, ranks, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests).select("doc_id", "_coded.*")
