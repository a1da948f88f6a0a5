"""Fast exact encoding and decoding with a tokenizers-library vocabulary.

Real text repeats its words, while the library merges every word anew. The encoder here cuts a
text at blanks where the vocabulary's own splitting rule is certain to cut too, encodes each
distinct piece once per worker, and joins the stored ids. Texts for which such cuts are not
certain go to the library whole, so results always equal those of the library.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pieces a worker remembers; each takes about 200 bytes. Two generations are kept.
PIECES_KEPT = 250_000

# How byte-level vocabularies split text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A blank after white space and before white space or the end sits inside one run of white space,
# which the space-keeping vocabularies encode as a whole.
_INNER_BLANK = re.compile(r" (?<=\s )(?=\s|\Z)")
# A line break that doesn't stand alone between two other characters.
_ODD_BREAK = re.compile(r"\n(?:(?<=\s\n)|(?=\s|\Z))")
# Letters always end where ASCII punctuation begins, so both parts have ids of their own.
_WORD_AND_MARKS = re.compile(r"(\n?[A-Za-zÀ-ÖØ-öø-įı-ʯ]+)([!-/:-@\[-`{-~]+)")


class PieceEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering the ids of blank-separated pieces."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self._setup(f.read())

    @classmethod
    def from_text(cls, config: str) -> "PieceEncoder":
        """From the JSON text of a tokenizer file, as sent to workers."""
        self = cls.__new__(cls)
        self._setup(config)
        return self

    def _setup(self, config: str) -> None:
        rules = json.loads(config)
        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre = rules.get("pre_tokenizer") or {}
        plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]
                        for t in rules.get("added_tokens", []))
        # Words joined to the blank before them, as byte-level vocabularies split text.
        self.keeps_blanks = (plain and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                             and not pre.get("add_prefix_space") and not rules.get("normalizer"))
        # White space only separates words and leaves no token behind.
        self.drops_blanks = plain and self._drops_white_space(rules)
        self.joins_tokens = rules.get("decoder") is None
        self.words = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.special = [t["content"] for t in rules.get("added_tokens", [])]
        self.merger = self._rank_merger(rules["model"]) if self.keeps_blanks else None
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    @staticmethod
    def _drops_white_space(rules: dict) -> bool:
        steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers", [])
        split = steps[0] if steps else {}
        return (split.get("type") == "Split" and split.get("behavior") == "Removed" and split.get("invert", False)
                and r"[^\s\p{L}\p{N}]+" in split["pattern"].get("Regex", "")
                and all(not s.get("add_prefix_space") for s in steps[1:]))

    @staticmethod
    def _rank_merger(model: dict) -> tiktoken.Encoding | None:
        """A faster merger with the same result, for vocabularies whose ids follow the order of their merges."""
        # Byte-level vocabularies write printable bytes as themselves and the others from 256 upwards.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        vocab = model.get("vocab", {})
        if model.get("type") != "BPE" or model.get("end_of_word_suffix") or model.get("continuing_subword_prefix"):
            return None
        made = [vocab.get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        ranks = {bytes(byte_of[c] for c in w): i for w, i in vocab.items() if all(c in byte_of for c in w)}
        if None in made or made != sorted(made) or len(made) + 256 != len(ranks):
            return None
        return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, without special tokens added, as little-endian 32-bit integers."""
        if any(t in text for t in self.special):
            return self._whole(text)
        if self.drops_blanks:
            return self._join(text.replace("\n", " ").split(" "))
        if self.keeps_blanks and " \n" not in text and not _INNER_BLANK.search(text):
            if "\n" in text and not _ODD_BREAK.search(text):
                text = text.replace("\n", " \n")
            # The blank in front belongs to its piece, but for the first piece and those that begin
            # with a line break, which have none.
            first, *pieces = text.split(" ")
            return self._merged(first) + self._join(pieces)
        return self._whole(text)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, text: str) -> bytes:
        return array("I", self.merger.encode_ordinary(text)).tobytes() if self.merger else self._whole(text)

    def _join(self, pieces: list[str]) -> bytes:
        try:
            return b"".join(map(self.recent.__getitem__, pieces))
        except KeyError:
            self._learn(pieces)
            return b"".join(map(self.recent.__getitem__, pieces))

    def _learn(self, pieces: list[str]) -> None:
        if len(self.recent) > PIECES_KEPT:
            self.older, self.recent, self.marks = self.recent, {}, {}
        recent, older = self.recent, self.older
        new, split = [], []
        for p in set(pieces).difference(recent):
            if p in older:
                recent[p] = older[p]
            elif found := _WORD_AND_MARKS.fullmatch(p):
                word, marks = found.groups()
                split.append((p, word, marks))
                if word in older:
                    recent[word] = older[word]
                elif word not in recent:
                    new.append(word)
                if marks not in self.marks:
                    self.marks[marks] = self._merged(marks)
            else:
                new.append(p)
        if new:
            self._encode_pieces(new)
        recent.update((p, recent[word] + self.marks[marks]) for p, word, marks in split)

    def _encode_pieces(self, new: list[str]) -> None:
        if self.keeps_blanks:
            texts = [p if p[0:1] == "\n" else " " + p for p in new]
            if self.merger:
                merge = self.merger.encode_ordinary
                self.recent.update((p, array("I", merge(t)).tobytes()) for p, t in zip(new, texts))
            else:
                self.recent.update(zip(new, map(self._whole, texts)))
            return
        done = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
        ends = np.searchsorted(np.array(done.word_ids, "f8"), np.arange(len(new)), "right").tolist()
        raw, start = array("I", done.ids).tobytes(), 0
        for p, end in zip(new, ends):
            self.recent[p] = raw[4 * start:4 * end]
            start = end

    def decode(self, ids: bytes) -> str:
        """The text the library decodes these ids to, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.joins_tokens:
            return " ".join(map(self.words.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)
