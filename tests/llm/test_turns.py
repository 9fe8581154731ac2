"""Repairs against a search over all edits of short conversations. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from amrlake.llm import turns as module
from amrlake.llm.turns import repair_conversations

BLANKS = " \t\n\x0b\x0c\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """(cost, audit, repaired lines) of the best edits, trying every edit at every turn."""

    @cache
    def best(at, last, inserted):
        options = []
        if at == len(rows) and last in ("", "a"):
            options.append((0, "", ()))
        if inserted < 3:
            for role in FOLLOWS[last].replace("s", ""):
                cost, audit, lines = best(at, role, inserted + 1)
                options.append((cost + 3, "I" + audit, (f"{ROLES[role]}:", *lines)))
        if at < len(rows):
            role, text, fault = rows[at]
            cost, audit, lines = best(at + 1, last, 0)
            options.append((cost + 4, "D" + audit, lines))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                if role[:1] and role[:1] in FOLLOWS[last]:
                    cost, audit, lines = best(at + 1, role[:1], 0)
                    options.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
                for new in FOLLOWS[last].replace("s", ""):
                    cost, audit, lines = best(at + 1, new, 0)
                    options.append((cost + extra + 3, "R" + audit, (f"{ROLES[new]}:{text}", *lines)))
        return min(options) if options else (10**9, "", ())

    return best(0, "", 0)


def plain_repair(turns):
    """Result row of one conversation from its (turn, role, text)."""
    turns = [(turn, *(" " if v is None else v for v in said)) for turn, *said in turns]
    ordered = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    rows, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    for _, role, text in ordered:
        stripped = text.strip(BLANKS)
        fault = "truncated" if stripped[-1:] not in (".", "!", "?") else None
        fault = "duplicate" if (role, text) in seen else fault
        fault = fault if stripped else "blank"
        seen.add((role, text))
        faults[fault] += 1
        rows.append((role, text, fault))
    cost, audit, lines = cheapest(tuple(rows))
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest


def check(spark, conversations):
    rows = [(conv, *turn, "x", 0) for conv, turns in conversations.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string, _index int")
    found = {r[0]: tuple(r[1:]) for r in repair_conversations(table).collect()}
    expected = {conv: plain_repair(turns) for conv, turns in conversations.items() if turns}
    assert found.keys() == expected.keys()
    for conv, result in expected.items():
        assert found[conv] == result, conversations[conv]


@pytest.mark.parametrize("chunk", [3, 1024])
def test_random_conversations(spark, monkeypatch, chunk):
    monkeypatch.setattr(module, "CHUNK_TURNS", chunk)
    rng = random.Random(chunk)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["One.", "Two!", "three", "Four? \n", "", " \t", "Five é.", None]
    talk = lambda n: [
        (rng.choice([i, i, i, None, 2]), rng.choices(roles, [8, 8, 2, 1, 1, 1])[0], rng.choice(texts) and f"{i}{rng.choice(texts)}")
        for i in range(n)
    ]
    conversations = {i: talk(rng.randrange(1, 9)) for i in range(150)}
    alternating = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(40)]
    conversations |= {
        1000: alternating,
        1001: alternating[1:17] + alternating[20:],
        1002: [(i, "user", f"Again {i}.") for i in range(21)],
        1003: [(i, "user", "same.") for i in range(30)] + [(40, "assistant", "Yes.")],
        None: talk(5),
    }
    check(spark, conversations)


def test_no_conversations(spark):
    check(spark, {})
