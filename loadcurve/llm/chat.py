"""Chat formatting: a hidden Markov model recovers who speaks in plain-text transcripts.

The model learns from transcripts with known turns which names before a line act as speaker markers,
for which role, and how turns follow each other. Very long transcripts come in parts. These are
decoded apart, yet as one: each part first says how well every state before it goes with every state
at its end, which is enough to find the best states at all joins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.tables import stored

ROLES = ["system", "user", "assistant"]
# Transcripts or parts that the model's probabilities are counted on, about.
TRAINING_ROWS = 20_000
# Names that act as markers, at most, and how often one must have been seen.
MARKER_NAMES = 1000
LEAST_SEEN = 3

_MARKER = re.compile(r"\s*[\[(<*#>_]*\s*([^\W\d_]{1,24})\s*\d*\s*[\])>*_]*\s*(?::|-|>|—)[\])>*_]*\s*")
STATES = 2 * len(ROLES)
# Values of the features after the marker: whether a line asks, its length class, what stands before it.
SIZES = (2, 4, 2)


def line_features(lines: list[str]) -> tuple[list[str], np.ndarray, list[int]]:
    """For each line the name in front of it, its other features, and where its text would begin after the name.

    The name is in lower case, and empty if the line doesn't begin like one with a speaker's marker.
    """
    names, rows, starts, gap = [], [], [], 1
    for line in lines:
        found = _MARKER.match(line)
        names.append(found[1].lower() if found else "")
        starts.append(found.end() if found else 0)
        rows.append((int(line.rstrip().endswith("?")), min(3, len(line).bit_length() // 3), gap))
        gap = int(not line.strip())
    return names, np.array(rows, np.int64).reshape(-1, len(SIZES)), starts


@dataclass
class RoleModel:
    """Log probabilities. State 2r begins a turn of role r; state 2r + 1 continues it."""

    names: dict[str, int]
    start: np.ndarray
    move: np.ndarray
    emit: list[np.ndarray]

    @classmethod
    def from_counts(cls, counts: list[tuple[int, int, str, int, int]]) -> "RoleModel":
        """From counts (kind, state, value, times, times that the text began after it).

        Kind 0 has moves, 1 names and the others features. Half a count is added everywhere, so nothing
        is impossible but a continuation of a turn that another role holds.
        """
        seen, marked = Counter(), Counter()
        for kind, _, value, n, after in counts:
            if kind == 1 and value:
                seen[value] += n
                marked[value] += after
        acting = sorted((n for n in seen if seen[n] >= LEAST_SEEN and 2 * marked[n] > seen[n]), key=lambda n: (-marked[n], n))
        names = {name: i + 1 for i, name in enumerate(acting[:MARKER_NAMES])}
        tables = [np.full((STATES + 1, STATES), 0.5), *(np.full((STATES, size), 0.5) for size in (len(names) + 1, *SIZES))]
        for kind, state, value, n, _ in counts:
            tables[kind][state, names.get(value, 0) if kind == 1 else int(value)] += n
        for role in range(len(ROLES)):
            others = [s for s in range(STATES + 1) if s // 2 != role or s == STATES]
            tables[0][others, 2 * role + 1] = 0
        with np.errstate(divide="ignore"):
            move, *emit = (np.log(t / t.sum(axis=1, keepdims=True)) for t in tables)
        return cls(names, move[-1], move[:-1], emit)

    def seen(self, names: list[str], features: np.ndarray) -> np.ndarray:
        """Log probability of each line in each state."""
        numbers = np.array([self.names.get(n, 0) for n in names], np.int64)
        return self.emit[0].T[numbers] + sum(table.T[features[:, k]] for k, table in enumerate(self.emit[1:]))

    def passage(self, seen: np.ndarray) -> np.ndarray:
        """The best log probability of these lines from each state before them to each state of the last."""
        best = self.move + seen[0]
        for line in seen[1:]:
            best = (best[:, :, None] + self.move).max(axis=1) + line
        return best

    def states(self, seen: np.ndarray, before: int | None = None, last: int | None = None) -> list[int]:
        """The most probable states of all lines together, by Viterbi's algorithm.

        `before` is the state of the line before them, if there is one, and `last` that of the last line, if known.
        """
        best, back = (self.start if before is None else self.move[before]) + seen[0], []
        for line in seen[1:]:
            ways = best[:, None] + self.move
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + line
        path = [int(best.argmax()) if last is None else last]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def fit_roles(transcripts: DataFrame, rows: int = TRAINING_ROWS) -> RoleModel:
    """Learn from transcripts that give for each line its state in `states` and where its text begins in `starts`.

    About `rows` transcripts count, chosen by a hash of their text where they lie. Only their counts reach the driver.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        marked: Counter = Counter()
        for part in batches:
            for text, states, begins in zip(part["transcript"], part["states"], part["starts"]):
                names, features, starts = line_features(text.split("\n"))
                for before, state, name, row, start, begin in zip([STATES, *states], states, names, features.tolist(), starts, begins):
                    seen.update([(0, int(before), str(state)), (1, int(state), name), *((k + 2, int(state), str(v)) for k, v in enumerate(row))])
                    marked[1, int(state), name] += int(begin > 0 and begin == start)
        yield pd.DataFrame([(*k, n, marked[k]) for k, n in seen.items()], columns=["kind", "state", "value", "n", "marked"])

    known = transcripts.where("transcript IS NOT NULL AND states IS NOT NULL").select("transcript", "states", "starts")
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("transcript"), F.lit(1 << 20)) < share * (1 << 20))
    counts = (chosen.mapInPandas(run, "kind long, state long, value string, n long, marked long")
              .groupBy("kind", "state", "value").agg(F.sum("n").alias("n"), F.sum("marked").alias("marked")))
    return RoleModel.from_counts([tuple(r) for r in counts.collect()])


def split_turns(transcript: str | None, model: RoleModel, before: int | None = None,
                last: int | None = None) -> tuple[list[tuple[str, str]], bool]:
    """(role, text) of each turn, speaker markers removed, and whether the first continues a turn from before.

    A null or blank transcript has no turns, unless it is part of a longer one.
    """
    if transcript is None or before is None and last is None and not transcript.strip():
        return [], False
    lines = transcript.split("\n")
    names, features, starts = line_features(lines)
    states = model.states(model.seen(names, features), before, last)
    turns: list[tuple[str, list[str]]] = []
    for line, state, name, start in zip(lines, states, names, starts):
        if state % 2 == 0 or not turns:
            turns.append((ROLES[state // 2], [line[start:] if state % 2 == 0 and name in model.names else line]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(text).strip()) for role, text in turns], states[0] % 2 == 1 and before is not None


def render(turns: list[tuple[str, str]], continued: bool = False, begun: bool = False, ended: bool = True) -> str:
    """The canonical form: each turn between a start mark with its role and an end mark.

    A bar is added to whatever looks like a mark's beginning in a text, so no text can end its turn or
    begin another. For a part of a transcript, `continued` tells whether its first turn has begun before,
    `begun` whether any has, and `ended` whether no part follows; the parts joined are the whole.
    """
    out = []
    for i, (role, text) in enumerate(turns):
        if i or not continued:
            out.append(("<|end|>\n" if i or begun else "") + f"<|{role}|>\n")
        out.append(text.replace("<|", "<||") + "\n")
    return "".join(out) + ("<|end|>\n" if ended and (turns or begun) else "")


def parse(rendered: str) -> list[tuple[str, str]]:
    """The turns of a canonical form."""
    return [(role, text.replace("<||", "<|")) for role, text in re.findall(r"<\|(\w+)\|>\n(.*?)\n<\|end\|>\n", rendered, re.DOTALL)]


def joins(parts: DataFrame, model: RoleModel) -> DataFrame:
    """For transcripts in several parts, the best states at the joins: columns of, at, before, last and ended.

    `parts` has the transcript's id `of`, the part's place `at` and its `transcript`. One small row per
    part meets the others of its transcript.
    """
    sent = parts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def passage(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.passage(sent.value.seen(*line_features(t.split("\n"))[:2])).ravel() for t in texts])

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        steps = [np.reshape(p, (STATES, STATES)) for p in rows["passage"]]
        # Before the first line anything may stand that leads to it like the start of a transcript.
        first = sent.value.seen(*line_features(rows["head"].iloc[0].split("\n"))[:2])
        best = sent.value.start + first[0]
        for line in first[1:]:
            best = (best[:, None] + sent.value.move).max(axis=0) + line
        back = []
        for step in steps[1:]:
            ways = best[:, None] + step
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0)
        last = [int(best.argmax())]
        for step in reversed(back):
            last.append(int(step[last[-1]]))
        last = last[::-1]
        return pd.DataFrame({"of": rows["of"], "at": rows["at"], "before": pd.array([None, *last[:-1]], "Int64"), "last": last,
                             "ended": [False] * (len(last) - 1) + [True]})

    several = parts.groupBy("of").agg(F.count("*").alias("n"), F.min("at").alias("first")).where("n > 1").withColumnRenamed("of", "long")
    steps = parts.join(several, F.col("of") == F.col("long")).select(
        "of", "at", passage("transcript").alias("passage"), F.when(F.col("at") == F.col("first"), F.col("transcript")).alias("head"))
    kind = parts.schema["of"].dataType.simpleString()
    return steps.groupBy("of").applyInPandas(choose, f"of {kind}, at long, before int, last int, ended boolean")


def format_transcripts(transcripts: DataFrame, model: RoleModel, of: str | None = None, part: str | None = None) -> DataFrame:
    """Add `turns` and `rendered` to rows with a `transcript`; columns of those names are replaced.

    If transcripts come in parts, `of` names the column with the transcript's id and `part` that with the
    part's place, which must be unique in it; parts end with a blank line. The `rendered` parts of a transcript join to its canonical
    form, and a turn that runs over a join has its text in the turns of both parts.
    """
    sent = transcripts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("turns array<struct<role: string, text: string>>, rendered string")
    def run(texts: pd.Series, before: pd.Series, last: pd.Series, ended: pd.Series) -> pd.DataFrame:
        turns, rendered = [], []
        for text, b, l, e in zip(texts, before, last, ended):
            b, l = (None if pd.isna(x) else int(x) for x in (b, l))
            found, continued = split_turns(text, sent.value, b, l)
            turns.append([{"role": r, "text": t} for r, t in found])
            rendered.append(render(found, continued, b is not None, bool(e)))
        return pd.DataFrame({"turns": turns, "rendered": rendered})

    kept = [F.col(c) for c in transcripts.columns if c not in ("turns", "rendered")]
    rows = transcripts.select(F.struct(*kept).alias("row"), "transcript")
    if of is None:
        no = F.lit(None).cast("int")
        return rows.select("row.*", run("transcript", no, no, F.lit(True)).alias("_chat")).select(*kept, "_chat.*")
    parts = transcripts.where("transcript IS NOT NULL").select(F.col(of).alias("of"), F.col(part).cast("long").alias("at"), "transcript")
    states = stored(joins(parts, model), "joins")
    rows = rows.join(states, (F.col(f"row.{of}") == F.col("of")) & (F.col(f"row.{part}") == F.col("at")), "left")
    return rows.select("row.*", run("transcript", "before", "last", F.coalesce("ended", F.lit(True))).alias("_chat")).select(*kept, "_chat.*")
