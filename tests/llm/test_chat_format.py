"""Decoding in blocks against decoding in one piece, and roles that marks do not tell.

All transcripts here are made up for the tests.
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from amrlake.llm import chat_format as cf


def random_model(seed):
    rng = np.random.default_rng(seed)
    logs = lambda *shape: np.log(rng.dirichlet(np.ones(shape[-1]), shape[:-1]))
    return cf.RoleModel(logs(cf.STATES), logs(cf.STATES, cf.STATES), [logs(cf.STATES, n) for n in cf.SIZES])


def test_viterbi_finds_the_best_of_all_paths():
    model = random_model(1)
    scores = np.random.default_rng(2).normal(size=(4, cf.STATES))
    value = lambda path: model.first[path[0]] + sum(scores[i, s] for i, s in enumerate(path)) + sum(model.following[a, b] for a, b in itertools.pairwise(path))
    best = max(itertools.product(range(cf.STATES), repeat=4), key=value)
    assert tuple(cf.viterbi(scores, model.following, model.first)) == best


def test_blocks_give_the_path_of_the_whole():
    for seed in range(20):
        model = random_model(seed)
        scores = np.random.default_rng(seed).normal(size=(23, cf.STATES))
        whole = cf.viterbi(scores, model.following, model.first)
        cuts = [scores[:7], scores[7:8], scores[8:20], scores[20:]]
        before, ends = cf.chain_blocks(model, [cf.passage(s, model.following) for s in cuts])
        parts = [
            cf.viterbi(s, model.following, model.first if b < 0 else model.following[b], e)
            for s, b, e in zip(cuts, before, ends, strict=True)
        ]
        assert sum(parts, []) == whole


TALK = [
    ("user", "User: How do I boil an egg?"),
    ("assistant", "Assistant: Put it in boiling water.\nWait for eight minutes.\nThen let it cool down in cold water."),
    ("user", "Thanks! And how long for a soft one?"),
    ("assistant", "AI: Six minutes are enough for that."),
]


def labelled(spark, copies=20):
    rows = []
    for talk in range(copies):
        at = 0
        for role, text in TALK:
            for nth, line in enumerate(text.split("\n")):
                rows.append((talk, at, line, role, nth == 0))
                at += 1
    return spark.createDataFrame(rows, "id int, line_no int, text string, role string, opens boolean")


@pytest.mark.parametrize("block_lines", [1 << 16, 3])
def test_roles_and_rendering(spark, monkeypatch, block_lines):
    monkeypatch.setattr(cf, "BLOCK_LINES", block_lines)
    lines = labelled(spark)
    turns = cf.render_turns(lines, cf.train(lines)).where("id = 0").orderBy("line_no").collect()
    assert "\n".join(t["text"] for t in turns) == (
        "<|user|>\nHow do I boil an egg?\n<|assistant|>\nPut it in boiling water.\nWait for eight minutes.\n"
        "Then let it cool down in cold water.\n<|user|>\nThanks! And how long for a soft one?\n"
        "<|assistant|>\nSix minutes are enough for that."
    )
    assert sum(t["n_lines"] for t in turns) == 6


def test_odd_rows(spark):
    model = cf.train(labelled(spark))
    rows = [(None, 0, "User: hi"), (None, 1, None), (1, None, "Q: what?"), (1, 5, "A: that"), (1, 5, "A: that"), (2, 0, ""), (3, 0, "w " * 100_000)]
    lines = spark.createDataFrame([(*r, "x") for r in rows], "id int, line_no int, text string, role string")
    turns = cf.render_turns(lines, model).collect()
    assert sum(t["n_lines"] for t in turns) == len(rows)
    assert {t["id"] for t in turns} == {None, 1, 2, 3}
    assert cf.render_turns(lines.limit(0), model).collect() == []
