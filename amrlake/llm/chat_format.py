"""Recover who speaks in chat transcripts and render their turns in one format.

Transcripts mark speakers in many ways ("User:", "**Human**:", "Q:") and leave some
marks out. A hidden Markov model reads a transcript line by line: its states say
which role speaks and whether the line opens a turn, and what it sees of a line is
the kind of speaker mark, the length and how it ends. Viterbi's algorithm gives the
most likely roles of all lines together.

A transcript may be too long for one task, so lines are handled in blocks. For each
block the best score from every state before it to every state at its end is a
small matrix; chaining these gives the states at the block borders, and with them
each block is decoded on its own. The result is the same as in one piece.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# A state is 2 * role + 1 if the line opens a turn, 2 * role if it goes on with one.
STATES = 2 * len(ROLES)
# Words that open a line before a colon or closing bracket and name the speaker.
MARKS = {
    "system": "system|instructions?|context",
    "user": "user|human|me|you|customer|question|q",
    "assistant": "assistant|ai|bot|model|agent|answer|a",
}
MARK = re.compile(
    r"\s*[\[<(#*_\s]{0,8}(?:" + "|".join(f"(?P<{role}>{words})" for role, words in MARKS.items()) + r")[*_\s]{0,4}[:\])>]+[*_\s]{0,4}",
    re.IGNORECASE,
)
# Upper bounds, in characters, of the classes of line lengths.
LENGTHS = (0, 40, 120, 250, 500)
# Line numbers a block spans.
BLOCK_LINES = 1 << 16
SMOOTHING = 0.5


def features(line: str) -> tuple[int, int, int]:
    """Kind of speaker mark, class of length and kind of ending of a line."""
    mark = MARK.match(line)
    text = line[mark.end() :].strip() if mark else line.strip()
    ending = 0 if not text else 1 if text[-1] == "?" else 2 if text[-1] in ".!" else 3
    return (
        1 + ROLES.index(mark.lastgroup) if mark else 0,
        sum(len(text) > bound for bound in LENGTHS),
        ending,
    )


SIZES = (1 + len(ROLES), len(LENGTHS) + 1, 4)


@dataclass
class RoleModel:
    """Log-probabilities: of the first state, of the next state, and of each feature in each state."""

    first: np.ndarray
    following: np.ndarray
    seen: list[np.ndarray]

    def scores(self, lines: list[str]) -> np.ndarray:
        """Log-likelihood of each line (rows) in each state (columns)."""
        values = np.array([features(line) for line in lines]).reshape(-1, len(SIZES))
        return sum(table[:, column].T for table, column in zip(self.seen, values.T, strict=True))


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Rows with equal ``keys`` that follow each other, also across batches."""
    kept: list[pd.DataFrame] = []
    key = None
    for batch in batches:
        marks = list(zip(*(batch[k].astype(object).where(batch[k].notna(), None) for k in keys), strict=True))
        at = 0
        for now, members in groupby(marks):
            size = sum(1 for _ in members)
            if kept and now != key:
                yield key, pd.concat(kept)
                kept = []
            key = now
            kept.append(batch.iloc[at : at + size])
            at += size
    if kept:
        yield key, pd.concat(kept)


def _by_block(lines: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Apply ``work(key, rows)``, which yields frames, to each block of lines in order."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, rows in _runs(batches, ["id", "block"]):
            yield from work(key, rows)

    return lines.repartition("id", "block").sortWithinPartitions("id", "block", "line_no", "text").mapInPandas(each, schema)


def _numbered(lines: DataFrame, id_col: str, line_col: str, text_col: str, *more: str) -> DataFrame:
    line_no = F.coalesce(F.col(line_col).cast("bigint"), F.lit(-1))
    return lines.select(
        F.col(id_col).alias("id"),
        F.floor(line_no / BLOCK_LINES).alias("block"),
        line_no.alias("line_no"),
        F.coalesce(text_col, F.lit("")).alias("text"),
        *more,
    )


def train(lines: DataFrame, id_col: str = "id", line_col: str = "line_no", text_col: str = "text") -> RoleModel:
    """Count states, successions and features over all labelled lines.

    ``lines`` also has ``role`` and ``opens`` (whether the line opens a turn); rows with
    another role are left out. What is gathered is one table of counts of fixed size.
    """

    def count(key: tuple, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        states = [2 * ROLES.index(role) + bool(opens) for role, opens in zip(rows["role"], rows["opens"], strict=True)]
        found = [("first", 0, states[0])] if key[1] <= 0 else []
        found += [("next", a, b) for a, b in zip(states, states[1:], strict=False)]
        found += [(f"seen{i}", s, v) for s, text in zip(states, rows["text"], strict=True) for i, v in enumerate(features(text))]
        yield pd.DataFrame(found, columns=["kind", "state", "value"])

    known = _numbered(lines, id_col, line_col, text_col, "role", "opens").where(F.col("role").isin(*ROLES))
    counts = _by_block(known, count, "kind string, state int, value int").groupBy("kind", "state", "value").count()
    tables = {"first": np.zeros((1, STATES)), "next": np.zeros((STATES, STATES))}
    tables |= {f"seen{i}": np.zeros((STATES, size)) for i, size in enumerate(SIZES)}
    for row in counts.collect():
        tables[row["kind"]][row["state"], row["value"]] = row["count"]
    logs = {kind: np.log((t + SMOOTHING) / (t + SMOOTHING).sum(1, keepdims=True)) for kind, t in tables.items()}
    return RoleModel(logs["first"][0], logs["next"], [logs[f"seen{i}"] for i in range(len(SIZES))])


def viterbi(scores: np.ndarray, following: np.ndarray, before: np.ndarray, last: int | None = None) -> list[int]:
    """Most likely states; ``before`` scores the first line's states, ``last`` fixes the final one."""
    best = before + scores[0]
    came = np.zeros((len(scores), scores.shape[1]), np.int64)
    for at in range(1, len(scores)):
        ways = best[:, None] + following
        came[at] = ways.argmax(0)
        best = ways.max(0) + scores[at]
    states = [int(best.argmax()) if last is None else last]
    for at in range(len(scores) - 1, 0, -1):
        states.append(int(came[at][states[-1]]))
    return states[::-1]


def passage(scores: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Best score from each state of a block's first line to each state of its last line."""
    best = np.full((scores.shape[1],) * 2, -np.inf)
    np.fill_diagonal(best, scores[0])
    for line in scores[1:]:
        best = (best[:, :, None] + following).max(1) + line
    return best


def chain_blocks(model: RoleModel, matrices: list[np.ndarray]) -> tuple[list[int], list[int]]:
    """The state before each of a transcript's blocks (-1 at its start) and at the block's end."""
    best, came = (model.first[:, None] + matrices[0]).max(0), []
    for matrix in matrices[1:]:
        ways = best[:, None] + (model.following[:, :, None] + matrix).max(1)
        came.append(ways.argmax(0))
        best = ways.max(0)
    ends = [int(best.argmax())]
    for back in reversed(came):
        ends.append(int(back[ends[-1]]))
    ends.reverse()
    return [-1, *ends[:-1]], ends


def render_turns(
    lines: DataFrame, model: RoleModel, id_col: str = "id", line_col: str = "line_no", text_col: str = "text"
) -> DataFrame:
    """Return (id, line_no, n_lines, role, opens, text): the turns of each transcript.

    ``lines`` has a row a line, in the order of ``line_no`` (equal numbers: of the text).
    A turn is rendered as ``<|role|>``, a line break and its lines without speaker marks.
    ``line_no`` is that of its first line. A turn that runs over a block border continues
    in a second row with ``opens`` false and no head, so the texts of a transcript, joined
    by line breaks, are the whole conversation. NULL texts are empty lines, lines without
    a number come first, and lines without an id are one transcript.
    """
    kind = lines.schema[id_col].dataType.simpleString()
    numbered = _numbered(lines, id_col, line_col, text_col)

    def measure(key: tuple, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        matrix = passage(model.scores(list(rows["text"])), model.following)
        yield pd.DataFrame({"id": rows["id"].iloc[:1], "block": [key[1]], "matrix": [matrix.tobytes()]})

    def borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, blocks in _runs(batches, ["id"]):
            before, end = chain_blocks(model, [np.frombuffer(m).reshape(STATES, STATES) for m in blocks["matrix"]])
            yield blocks[["id", "block"]].assign(before=before, end=end)

    def render(key: tuple, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        before, end = int(rows["before"].iloc[0]), int(rows["end"].iloc[0])
        texts = list(rows["text"])
        first = model.first if before < 0 else model.following[before]
        states = viterbi(model.scores(texts), model.following, first, end)
        # A transcript's first line opens a turn, whatever it looks like.
        heads = [at for at, s in enumerate(states) if at == 0 or s % 2 or s // 2 != states[at - 1] // 2]
        turns = []
        for at, until in zip(heads, [*heads[1:], len(texts)], strict=True):
            role = ROLES[states[at] // 2]
            opens = at > 0 or before < 0 or states[0] % 2 == 1 or before // 2 != states[0] // 2
            body = [MARK.sub("", texts[at], count=1) if opens and MARK.match(texts[at]) else texts[at], *texts[at + 1 : until]]
            text = "\n".join([f"<|{role}|>", *body] if opens else body)
            turns.append((rows["id"].iloc[0], rows["line_no"].iloc[at], until - at, role, opens, text))
        yield pd.DataFrame(turns, columns=["id", "line_no", "n_lines", "role", "opens", "text"])

    matrices = _by_block(numbered, measure, f"id {kind}, block bigint, matrix binary")
    chained = (
        matrices.repartition("id")
        .sortWithinPartitions("id", "block")
        .mapInPandas(borders, f"id {kind}, block bigint, before int, end int")
        .withColumnsRenamed({"id": "_id", "block": "_block"})
    )
    joined = numbered.join(chained, F.col("id").eqNullSafe(F.col("_id")) & (F.col("block") == F.col("_block")))
    schema = f"id {kind}, line_no bigint, n_lines int, role string, opens boolean, text string"
    return _by_block(joined.drop("_id", "_block"), render, schema)
