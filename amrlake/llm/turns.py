"""Repair the turn structure of conversations at the least cost.

A well-formed conversation is an optional system turn and then user and assistant turns
in alternation. Damaged ones have missing, empty, repeated or cut-off turns and wrong
roles. The cheapest list of edits is a shortest path over the turns with four states, one
for each role that may come next. Of equally cheap lists the first in the alphabet is taken.

Conversations can be of any length, so the path is found in pieces at the same time:

1. Each chunk of turns starts from a guess of the costs behind it and computes the
   costs in front of it. Only differences between states matter, and after a few turns
   they hardly depend on the guess.
2. Fix-up passes give each chunk the costs that its neighbour really has. A chunk stops as
   soon as the differences agree with those of its last run, and the passes end when no
   chunk is given anything new.
3. With these costs the edits are traced forwards, again from a guessed state that is
   passed on until all chunks agree.

A pass is repeated only as long as something is still passed on. Where one speaker has
thousands of turns in a row, it takes up to one pass a chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake.llm.ordering import group_key, numbered
from amrlake.llm.tables import broadcast_if_small, stored

CHUNK_TURNS = 1024
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = {"su", "ua", "au"}

# States: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# State after an inserted or re-roled turn, whose role is the one that may come next.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
ENDS = {START, ASSISTANT}
# One letter a turn: s, u, a or o (any other role), as a capital if cut off; $ ends a conversation.
END = "$"
UNREACHABLE = 1 << 20


def kept_state(state: int, letter: str) -> int | None:
    """State after keeping a turn, or None where its role can't stand."""
    role = letter.lower()
    if role == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if role == ("a" if state == USER else "u") else None


def edits(state: int, letter: str) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, next state) of all edits of a turn, by initial."""
    extra = TRUNCATED if letter.isupper() else 0
    yield "D", DELETE, state
    kept = kept_state(state, letter)
    if kept is not None:
        yield "K", extra, kept
    yield "R", REROLE + extra, NEXT[state]


@cache
def costs_before(letter: str, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to the end from each state in front of a turn, given those behind it, less the least of them."""
    if letter == END:
        costs = [0 if state in ENDS else UNREACHABLE for state in STATES]
    else:
        costs = [min(cost + behind[after] for _, cost, after in edits(state, letter)) for state in STATES]
    for _ in STATES:
        costs = [min(costs[state], INSERT + costs[NEXT[state]]) for state in STATES]
    least = min(costs)
    return tuple(cost - least for cost in costs)


@cache
def best_edits(state: int, letter: str, behind: tuple[int, ...]) -> tuple[str, int]:
    """Initials of the cheapest edits up to and with a turn, first in the alphabet, and the state after them."""
    if letter == END:
        initials = ""
        while state not in ENDS:
            state, initials = NEXT[state], initials + "I"
        return initials, state
    found = []
    before, at, inserted = 0, state, ""
    for _ in STATES:
        found += [(before + cost + behind[after], inserted + initial, after) for initial, cost, after in edits(at, letter)]
        before, at, inserted = before + INSERT, NEXT[at], inserted + "I"
    _, initials, after = min(found)
    return initials, after


def packed(costs: tuple[int, ...]) -> str:
    return " ".join(map(str, costs))


def unpacked(costs: str) -> tuple[int, ...]:
    return tuple(map(int, costs.split()))


def costs_in_front(letters: str, behind: str, last_behind: str | None, last_front: str | None) -> str:
    """Costs in front of a chunk; the last run's, once both runs agree on the way."""
    costs, last = unpacked(behind), unpacked(last_behind) if last_behind else None
    for letter in reversed(letters):
        if costs == last:
            return last_front
        costs, last = costs_before(letter, costs), last and costs_before(letter, last)
    return packed(costs)


def all_costs(letters: str, behind: str) -> list[tuple[int, ...]]:
    """Costs behind every turn of a chunk."""
    costs = [unpacked(behind)]
    for letter in reversed(letters[1:]):
        costs.append(costs_before(letter, costs[-1]))
    return costs[::-1]


def state_after(letters: str, behind: str, state: str) -> str:
    at = int(state)
    for letter, costs in zip(letters, all_costs(letters, behind), strict=True):
        _, at = best_edits(at, letter, costs)
    return str(at)


def settled(chunks: DataFrame, name: str, towards: int, guess: Column, run: Callable[..., str], inputs: list[str]) -> DataFrame:
    """Pass values from chunk to chunk until all agree; adds what each chunk is given as ``name``.

    ``run(*inputs, given, last given, last result)`` returns what a chunk passes to the
    next one in direction ``towards``.
    """

    @F.pandas_udf("string")
    def passes(*columns: pd.Series) -> pd.Series:
        return pd.Series([run(*row) for row in zip(*columns, strict=True)], dtype=object)

    nothing = F.lit(None).cast("string")
    table = chunks.withColumn(name, guess)
    table = stored(table.withColumn("_result", passes(*inputs, name, nothing, nothing)), name)
    while True:
        neighbours = table.select("_group", (F.col("_chunk") + towards).alias("_chunk"), F.col("_result").alias("_arrived"))
        met = table.join(neighbours, ["_group", "_chunk"], "left")
        news = F.coalesce(F.col("_arrived") != F.col(name), F.lit(False))
        if not met.where(news).take(1):
            return table.drop("_result")
        rerun = met.where(news).withColumn("_result", passes(*inputs, "_arrived", name, "_result"))
        rerun = rerun.withColumn(name, F.col("_arrived"))
        table = stored(rerun.unionByName(met.where(~news)).select(*table.columns), name)


def least_edits(letters: DataFrame) -> DataFrame:
    """Return (_group, _index, edits, roles) for turns given as (_group, _index, letter).

    ``edits`` has the initials of insertions before the turn and of its own edit, and
    ``roles`` the new role of each, or NULL for a turn that is kept or deleted.
    """
    ordered = numbered(letters.withColumnRenamed("_index", "_turn"), "_group", ["_turn"])
    turns = F.array_sort(F.collect_list(F.struct("_turn", "letter")))
    chunks = ordered.groupBy("_group", F.floor(F.col("_index") / CHUNK_TURNS).alias("_chunk")).agg(turns.alias("turns"))
    chunks = chunks.select("_group", "_chunk", F.array_join("turns.letter", "").alias("letters"), F.col("turns._turn").alias("turns"))
    behind = settled(chunks, "behind", -1, F.lit("0 0 3 0"), costs_in_front, ["letters"])
    start = F.when(F.col("_chunk") == 0, str(START)).otherwise(str(ASSISTANT))
    run = lambda letters, behind, given, *last: state_after(letters, behind, given)
    entered = settled(behind, "entered", 1, start, run, ["letters", "behind"])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch.to_pylist():
                state, rows = int(chunk["entered"]), []
                for turn, letter, costs in zip(
                    chunk["turns"], chunk["letters"], all_costs(chunk["letters"], chunk["behind"]), strict=True
                ):
                    initials, after = best_edits(state, letter, costs)
                    roles = []
                    for initial in initials:
                        if initial in "IR":
                            state = NEXT[state]
                            roles.append(ROLE[state])
                        else:
                            roles.append(None)
                    state = after
                    rows.append({"_group": chunk["_group"], "_index": turn, "edits": initials, "roles": roles})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("_group", pa.string()), ("_index", pa.int64()), ("edits", pa.string()), ("roles", pa.list_(pa.string()))]
    )
    return entered.mapInArrow(trace, "_group string, _index long, edits string, roles array<string>")


def with_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault`` to numbered turns: blank, duplicate, truncated or NULL, the first that holds."""
    said = turns.withColumn("_said", F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    first = said.groupBy("_group", "_said").agg(F.min("_index").alias("_first"), F.count("*").alias("_times"))
    repeated = stored(first.where("_times > 1").drop("_times"), "repeated")
    ending = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = (
        F.when(ending == "", "blank")
        .when(F.col("_first") < F.col("_index"), "duplicate")
        .when(~ending.isin(".", "!", "?"), "truncated")
    )
    return said.join(broadcast_if_small(repeated), ["_group", "_said"], "left").withColumn("fault", fault).drop("_said", "_first")


def edited_turns(turns: DataFrame) -> DataFrame:
    """Return stored (_group, _index, turn, role, fault, edits, lines) with the edits of every turn.

    ``lines`` are the repaired turns as ``role:text``, inserted ones included. Behind each
    conversation's last turn stands a row without a role for insertions at its end.
    """
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    live = turns.where("fault IS NULL OR fault = 'truncated'").select("_group", "_index", letter.alias("letter"))
    ends = turns.where("_index = 0").select("_group", F.col("_rows").alias("_index"))
    edits = least_edits(live.unionByName(ends.withColumn("letter", F.lit(END))))
    joined = turns.drop("_rows").join(edits, ["_group", "_index"], "full")
    lines = F.transform(
        F.split("edits", ""),
        lambda edit, at: F.when(edit == "I", F.concat(F.get("roles", at), F.lit(":")))
        .when(edit == "R", F.concat(F.get("roles", at), F.lit(":"), "text"))
        .when(edit == "K", F.concat("role", F.lit(":"), "text")),
    )
    done = joined.select(
        "_group",
        "_index",
        "turn",
        "role",
        "fault",
        F.coalesce("edits", F.lit("D")).alias("edits"),
        F.coalesce(F.filter(lines, lambda line: line.isNotNull()), F.array().cast("array<string>")).alias("lines"),
    )
    return stored(done, "edited")


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Return one row per conversation with its faults and its cheapest repair.

    Columns: id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated (turns with that fault, the first of these that holds), illegal
    (neighbours whose roles can't follow each other), cost, audit (initials of Keep,
    Rerole, Delete and Insert in order) and repaired_sha256 (of the repaired
    ``role:text`` lines).

    Turns are ordered by number, NULL first, then by role and text, so repeated turns
    stand side by side. NULL roles and texts count as one space. NULL is an id like any
    other. An empty table gives no rows; other columns are not read.
    """
    plain = turns.select(
        F.col(id_col).alias("id"),
        group_key(F.col(id_col)).alias("_group"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"),
    )
    ordered = numbered(plain, "_group", ["turn", "role", "text"])
    edited = edited_turns(stored(with_faults(ordered.drop("id")), "faults"))

    stretch = F.floor(F.col("_index") / CHUNK_TURNS).alias("_stretch")
    parts = F.array_sort(F.collect_list(F.struct("_index", "role", "edits", "lines")))
    cost = sum(
        F.regexp_count("edits", F.lit(initial)) * price for initial, price in (("R", REROLE), ("D", DELETE), ("I", INSERT))
    ) + F.when((F.col("fault") == "truncated") & ~F.col("edits").endswith("D"), TRUNCATED).otherwise(0)
    counts = [F.count(F.when(F.col("fault") == fault, 1)).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    pieces = edited.groupBy("_group", stretch).agg(parts.alias("parts"), F.sum(cost).cast("long").alias("cost"), *counts)
    initials = F.transform(
        F.filter("parts", lambda part: part["role"].isNotNull()), lambda part: F.rpad(F.substring(part["role"], 1, 1), 1, "?")
    )
    lines = F.flatten("parts.lines")
    pieces = pieces.select(
        "_group",
        "_stretch",
        "blank",
        "duplicate",
        "truncated",
        "cost",
        F.array_join(initials, "").alias("initials"),
        F.array_join("parts.edits", "").alias("audit"),
        F.when(F.size(lines) > 0, F.array_join(lines, "\n")).alias("text"),
    )
    numbers = edited.where("turn IS NOT NULL").groupBy("_group", "turn").count().groupBy("_group")
    gaps = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).cast("long").alias("gaps"))
    ids = plain.select("_group", "id").distinct()
    return (
        ids.join(joined_pieces(pieces), "_group")
        .join(gaps, "_group", "left")
        .select(
            "id",
            F.coalesce("gaps", F.lit(0)).alias("gaps"),
            *("blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"),
        )
    )


def joined_pieces(pieces: DataFrame) -> DataFrame:
    """Put the pieces of each conversation together, one after the other, and digest their text."""
    sums = ("blank", "duplicate", "truncated", "cost")
    schema = pa.schema(
        [("_group", pa.string()), *((name, pa.int64()) for name in (*sums, "illegal")), ("audit", pa.string()), ("repaired_sha256", pa.string())]
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, totals, audit, digest, started, last = None, {}, [], None, False, ""

        def finished() -> pa.RecordBatch:
            row = {"_group": group, **totals, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for column in range(batch.num_rows):
                piece = {name: batch.column(name)[column].as_py() for name in batch.schema.names}
                if piece["_group"] != group:
                    if group is not None:
                        yield finished()
                    group, audit, digest, started, last = piece["_group"], [], hashlib.sha256(), False, ""
                    totals = dict.fromkeys((*sums, "illegal"), 0)
                for name in sums:
                    totals[name] += piece[name]
                roles = last + piece["initials"]
                totals["illegal"] += sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:], strict=False))
                last = roles[-1:]
                audit.append(piece["audit"])
                if piece["text"] is not None:
                    digest.update(("\n" if started else "").encode() + piece["text"].encode())
                    started = True
        if group is not None:
            yield finished()

    columns = ", ".join(f"{name} long" for name in (*sums, "illegal"))
    ordered = pieces.repartition("_group").sortWithinPartitions("_group", "_stretch")
    return ordered.mapInArrow(join, f"_group string, {columns}, audit string, repaired_sha256 string")
