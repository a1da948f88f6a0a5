"""BPE encoding and decoding that reuses the ids of chunks shared across documents."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.llm.tokens import PieceEncoder
from loadcurve.session import read_table

# Bytes of a chunk: least, about the mean beyond the least, and most.
SHORTEST = 256
MEAN = 1024
LONGEST = 4096
# Shared chunks held by every task, those of most occurrences first. The others are encoded where
# they stand, so the bound costs time at most, never a result.
DICTIONARY_CHUNKS = 8192

# Texts whose ids a task returns at once.
OUTPUT_ROWS = 500

# One random number per byte value for the rolling hash, the same on every machine.
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def chunks(raw: bytes) -> Iterator[bytes]:
    """Cut UTF-8 text where a rolling hash of the last 16 bytes says so.

    A cut depends only on the bytes before it, so a passage found in several documents falls into
    the same chunks in each, but for its ends. Characters stay whole.
    """
    if len(raw) <= SHORTEST:
        yield raw
        return
    data = np.frombuffer(raw, np.uint8)
    rolling = _GEAR[data]
    for width in (1, 2, 4, 8):  # sums over 2, 4, 8 and 16 bytes
        rolling[width:] += rolling[:-width] << np.uint32(width)
    ends = np.flatnonzero(rolling >> np.uint32(16) < 65536 // MEAN) + 1
    start = 0
    for end in [*ends.tolist(), len(raw)]:
        while end - start > LONGEST:
            cut = start + LONGEST
            while raw[cut] & 0xC0 == 0x80:
                cut -= 1
            yield raw[start:cut]
            start = cut
        if end == len(raw) or end - start >= SHORTEST and raw[end] & 0xC0 != 0x80:
            yield raw[start:end]
            start = end


def long_chunks(texts: Iterable[str | None]) -> Iterator[tuple[int, bytes]]:
    """The chunks long enough to share, each with a code of 8 bytes."""
    for text in texts:
        for chunk in chunks((text or "").encode()):
            if len(chunk) >= SHORTEST:
                yield xxhash.xxh3_64_intdigest(chunk) - (1 << 63), chunk


def shared_chunks(texts: DataFrame, most: int = DICTIONARY_CHUNKS) -> DataFrame:
    """The chunks that repeat most over all texts, `most` at the most: columns `chunk` and `n`.

    All chunks are counted over all tasks by their codes; a second pass fetches the chosen ones.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for rows in batches:
            seen.update(code for code, _ in long_chunks(rows["text"]))
        yield pd.DataFrame({"code": np.array(list(seen), np.int64), "n": np.array(list(seen.values()), np.int64)})

    best = (texts.mapInPandas(counted, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
            .where("n > 1").orderBy(F.desc("n"), "code").limit(most).collect())
    chosen = texts.sparkSession.sparkContext.broadcast({r["code"]: r["n"] for r in best})

    def fetched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[bytes, int] = {}
        for rows in batches:
            found.update((chunk, chosen.value[code]) for code, chunk in long_chunks(rows["text"]) if code in chosen.value)
        yield pd.DataFrame({"chunk": list(found), "n": np.array(list(found.values()), np.int64)})

    return texts.mapInPandas(fetched, "chunk binary, n long").distinct()


class ChunkEncoder:
    """Encodes texts from the ids of known chunks, re-encoding where chunks join."""

    def __init__(self, encoder: PieceEncoder, known: dict[bytes, tuple[int, bytes, int]]):
        self.encoder, self.known = encoder, known

    @staticmethod
    def inner(chunk: bytes) -> tuple[int, int]:
        """Where the part begins and ends whose ids don't depend on what stands around the chunk.

        It runs from the first blank between words to the last. Words cut by the chunk's ends, and
        all of a chunk with no two such blanks, are left to the joins.
        """
        text = chunk.decode()
        gaps = [m.start() for m in _BETWEEN_WORDS.finditer(text)]
        if len(gaps) < 2:
            return 0, 0
        return len(text[:gaps[0]].encode()), len(text[:gaps[-1]].encode())

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text, equal to encoding it in one go."""
        raw = (text or "").encode()
        if not self.known or not (self.encoder.drops_blanks or self.encoder.keeps_blanks):
            return self.encoder.encode(text or "")
        done, waiting = [], []
        for chunk in chunks(raw):
            if (found := self.known.get(chunk)) is None:
                waiting.append(chunk)
                continue
            start, ids, end = found
            # The join: everything since the last known ids, up to a blank where both sides agree.
            done += [self.encoder.encode(b"".join([*waiting, chunk[:start]]).decode()), ids]
            waiting = [chunk[end:]]
        return b"".join([*done, self.encoder.encode(b"".join(waiting).decode())])


def coded(docs: DataFrame, tokenizer: str, schema: str, emit: Callable[[PieceEncoder, bytes], tuple],
          text_col: str = "text") -> DataFrame:
    """Add `_tokens`: what `emit` makes of the ids of each whole text, as a struct of `schema`.

    Widely shared chunks are encoded once for the whole corpus and sent to all tasks, at most
    DICTIONARY_CHUNKS of LONGEST bytes. A null text counts as empty.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        config = spark.sparkContext.broadcast(f.read())

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder.from_text(config.value)
        for rows in batches:
            spans = [ChunkEncoder.inner(c) for c in rows["chunk"]]
            yield pd.DataFrame({"chunk": rows["chunk"], "start": [s for s, _ in spans], "end": [e for _, e in spans],
                                "ids": [encoder.encode(c[s:e].decode()) for c, (s, e) in zip(rows["chunk"], spans)]})

    shared = (shared_chunks(docs.select(F.col(text_col).alias("text"))).select("chunk").repartition("chunk")
              .mapInPandas(encoded, "chunk binary, start int, end int, ids binary").where("end > start").toPandas())
    known = spark.sparkContext.broadcast({bytes(c): (s, bytes(i), e) for c, s, i, e in
                                          zip(shared["chunk"], shared["start"], shared["ids"], shared["end"])})
    names = [part.split()[0] for part in schema.split(", ")]

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder.from_text(config.value)
        reuse = ChunkEncoder(encoder, known.value)
        for texts in batches:
            for i in range(0, len(texts), OUTPUT_ROWS):  # ids of few texts at a time are held here
                yield pd.DataFrame([emit(encoder, reuse.encode(t)) for t in texts[i:i + OUTPUT_ROWS]], columns=names)

    return docs.withColumn("_tokens", run(text_col))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add `n_tokens` and `tokens`, the ids of each whole text."""
    out = coded(docs, tokenizer, "n_tokens long, tokens array<int>",
                lambda _, ids: (len(ids) // 4, np.frombuffer(ids, "<i4")))
    kept = [c for c in docs.columns if c not in ("n_tokens", "tokens")]
    return out.select(*kept, "_tokens.*")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document of a landed folder, with digests of its ids and decoded text."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def digests(encoder: PieceEncoder, ids: bytes) -> tuple:
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(encoder.decode(ids).encode()).hexdigest()

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return coded(docs, tokenizer, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests).select("doc_id", "_tokens.*")
