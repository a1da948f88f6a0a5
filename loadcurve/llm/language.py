"""Language identification: unigram pieces per language, summed over all segmentations."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loadcurve.session import read_table

# Labelled documents that the piece probabilities of all languages together are fitted on.
TRAINING_ROWS = 3000
ROUNDS = 3
# Letters of the words scored at once, and letters after which their probabilities are scaled.
BATCH_LETTERS = 1 << 18
SCALED = 16
# Letters of all words that a worker remembers, and words gathered before new ones are scored together.
LETTERS_KEPT = 3_000_000
GATHERED = 100_000
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(1_000_003)


def vocabulary_pieces(path: str) -> list[str]:
    """The different lower-case pieces of letters in a sentencepiece vocabulary, word-start marks removed."""
    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha())


def letter_runs(text: str | None) -> list[str]:
    """The runs of letters of a whole text in lower case, however long."""
    runs = _LETTERS.findall((text or "").lower())
    if not all(map(str.isalpha, runs)):
        runs = [r for run in runs if (r := "".join(filter(str.isalpha, run)))]
    return runs


class PieceModel:
    """Probabilities of the vocabulary's pieces in each language.

    A word's probability is the sum over all ways to cut it into pieces, found by the forward
    algorithm for many words at once. A letter outside the vocabulary counts as one rare piece of
    every language, so each word has a probability above 0.
    """

    def __init__(self, pieces: list[str], languages: list[str]):
        codes = np.array([self._code(p) for p in pieces], np.uint64)
        self.codes, first = np.unique(codes, return_index=True)
        self.languages = languages
        self.longest = max(map(len, pieces), default=1)
        single = np.array([len(pieces[i]) == 1 for i in first], bool)
        # The last two rows stand for an unknown letter and for no piece.
        self.probs = np.full((len(self.codes) + 2, len(languages)), 1.0 / (len(self.codes) + 1))
        self.probs[:-2][single] *= 10
        self._scale()

    @staticmethod
    def _code(piece: str) -> int:
        code = 1
        for ch in piece:
            code = (code * int(_BASE) + ord(ch)) % 2 ** 64
        return code

    def _scale(self) -> None:
        self.probs[-2] = 1e-6
        self.probs[-1] = 0
        self.probs[:-2] /= self.probs[:-2].sum(axis=0)

    def _found(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Lengths, and the row of the piece of each size at each letter: (letter, size, word)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max(initial=0))
        letters = np.zeros((len(words), width), np.uint64)
        letters[np.arange(width) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        letters = np.ascontiguousarray(letters.T)
        rows = np.full((width, self.longest, len(words)), len(self.codes) + 1, np.int32)
        code = np.ones_like(letters)
        for size in range(1, min(self.longest, width) + 1):
            code = code[:width - size + 1] * _BASE + letters[size - 1:]
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            none = len(self.codes) + (0 if size == 1 else 1)
            inside = np.arange(size, width + 1)[:, None] <= lengths
            rows[:len(code), size - 1] = np.where(inside, np.where(self.codes[at] == code, at, none), len(self.codes) + 1)
        return lengths, rows

    def _forward(self, rows: np.ndarray) -> np.ndarray:
        """Log probability of the letters before each place, summed over all ways to cut them.

        Only the places that a piece can reach are still open, so these are scaled up together from
        time to time, and words of any length keep a probability above 0.
        """
        width, longest, n = rows.shape
        ways = np.zeros((width + 1, n, len(self.languages)))
        scale = np.zeros_like(ways)
        ways[0] = 1
        for start in range(width):
            if start and start % SCALED == 0:
                by = np.where(ways[start] > 0, ways[start], 1)
                ways[start:start + longest] /= by
                scale[start] = np.log(by)
            room = min(longest, width - start)
            ways[start + 1:start + 1 + room] += ways[start] * self.probs[rows[start, :room]]
        return np.where(ways > 0, np.log(np.where(ways > 0, ways, 1)) + np.cumsum(scale, axis=0), 0)

    @staticmethod
    def _batches(words: list[str]) -> Iterator[np.ndarray]:
        """Places of words of like length, which together waste few steps, up to BATCH_LETTERS at a time."""
        order = np.array(sorted(range(len(words)), key=lambda i: len(words[i])), np.int64)
        end = len(order)
        while end:
            start = max(0, end - max(1, BATCH_LETTERS // len(words[order[end - 1]])))
            yield order[start:end]
            end = start

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for part in self._batches(words):
            lengths, rows = self._found([words[k] for k in part])
            out[part] = self._forward(rows)[lengths, np.arange(len(part))]
        return out

    def fit(self, words: list[str], counts: np.ndarray, rounds: int = ROUNDS) -> None:
        """Expectation-maximisation over word counts per language (one column each)."""
        for _ in range(rounds):
            expected = np.full_like(self.probs, 0.01)
            for part in self._batches(words):
                lengths, rows = self._found([words[k] for k in part])
                before = self._forward(rows)
                # How often a word is cut at each place; it always ends at its length.
                cut = np.zeros_like(before)
                cut[lengths, np.arange(len(part))] = counts[part]
                for start in reversed(range(len(rows))):
                    ahead = slice(start + 1, start + 1 + self.longest)
                    size, word = np.nonzero(rows[start, :len(rows) - start] <= len(self.codes))
                    row = rows[start, size, word]
                    share = self.probs[row] * np.exp(before[start, word] - before[ahead][size, word]) * cut[ahead][size, word]
                    for k in range(len(self.languages)):
                        cut[start, :, k] += np.bincount(word, share[:, k], len(part))
                        expected[:, k] += np.bincount(row, share[:, k], len(expected))
            self.probs = expected
            self._scale()


def fit_languages(docs: DataFrame, vocabulary: str, rows: int = TRAINING_ROWS) -> PieceModel | None:
    """Fit piece probabilities on a bounded sample of `text` with a non-null `lang`, even over languages.

    Only the sample's word counts come to the driver. Without labelled texts there is no model.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*(F.lit(v) for k in languages for v in (k, min(1.0, rows / len(sizes) / sizes[k]))))
    # A hash of the text picks the sample, so that reruns learn the same. Copies share that hash, so a
    # text counts once: many copies of one neither outgrow the sample nor outweigh the others.
    chosen = (labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
              .select("lang", "text").distinct())

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            found: Counter = Counter()
            for lang, text in zip(part["lang"], part["text"]):
                found.update((lang, w) for w in letter_runs(text))
            yield pd.DataFrame([(lang, w, n) for (lang, w), n in found.items()], columns=["lang", "word", "n"])

    seen = chosen.mapInPandas(words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()
    model = PieceModel(vocabulary_pieces(vocabulary), languages)
    if len(seen):
        rows_of, different = pd.factorize(seen["word"], sort=True)
        counts = np.zeros((len(different), len(languages)))
        counts[rows_of, np.searchsorted(np.array(languages, object), seen["lang"].to_numpy(object))] = seen["n"]
        model.fit(list(different), counts)
    return model


class TextScorer:
    """Scores whole texts, remembering the scores of words."""

    def __init__(self, model: PieceModel | None):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.letters = 0
        self.scores = np.zeros((0, len(self.model.languages) if self.model else 0))

    def predict(self, texts) -> list[tuple[str, float]]:
        """Language and its probability, all languages equal before the text is seen."""
        out, gathered, n = [], [], 0
        for text in texts:
            gathered.append(letter_runs(text))
            n += len(gathered[-1])
            if n > GATHERED:
                out += self._score(gathered)
                gathered, n = [], 0
        return out + self._score(gathered)

    def _score(self, texts: list[list[str]]) -> list[tuple[str, float]]:
        if self.letters > LETTERS_KEPT:
            self._forget()
        if self.model is None:
            return [(UNKNOWN, 0.0)] * len(texts)
        if new := list(set().union(*texts).difference(self.rows)):
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.scores = np.concatenate((self.scores, self.model.word_scores(new)))
            self.letters += sum(map(len, new))
        out = []
        for words in texts:
            if not words:
                out.append((UNKNOWN, 0.0))
                continue
            total = self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
            best = int(total.argmax())
            out.append((self.model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def with_language(docs: DataFrame, model: PieceModel | None) -> DataFrame:
    """Add `_language`: the predicted `lang` and its `score` from 0 to 1, by the whole text alone.

    Texts that are null or have no letter are `und` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(sent.value)
        for texts in batches:
            yield pd.DataFrame(scorer.predict(texts), columns=["lang", "score"])

    return docs.withColumn("_language", run("text"))


def held_out(id_col: str = "doc_id"):
    """Whether a document is set aside for measuring: a fifth by checksum of its id; so is a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Predicted language of every document of a landed folder, learned from those not held out."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()), vocabulary)
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("_language.lang").alias("lang_pred"),
        F.col("_language.score").alias("score"))
