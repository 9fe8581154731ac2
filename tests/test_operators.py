"""Dense keys, forward fill and size-checked lookups against brute-force versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from amrlake.operators.fill import forward_fill
from amrlake.operators.keys import dense_keys
from amrlake.operators.lookup import BROADCAST_BYTES, lookup_key


def test_dense_keys_match_sorted_ranks_on_both_paths(spark):
    # Made-up member names, with repeats, NULLs, accents, case and space variants.
    values = ["b", "a", "b", None, "Ä", "a ", "A", "z", "é", "ab", "aa", "", "b", "Zed", "ä"] * 3
    df = spark.createDataFrame([(v,) for v in values], "name string")
    expected = {v: i + 1 for i, v in enumerate(sorted({v for v in values if v is not None}, key=lambda s: s.encode()))}
    for rows_per_task in (1_000, 3):
        dim = dense_keys(df, "name", "name_id", rows_per_task=rows_per_task)
        got = {r["name"]: r["name_id"] for r in dim.df.collect()}
        assert got == expected
        assert dim.members == len(expected)


def brute_fill(rows):
    out = {}
    current = {}
    for path, pos, title, is_title in sorted(rows, key=lambda r: (r[0], r[1])):
        if is_title:
            current[path] = (title,)
        out[(path, pos)] = current.get(path, (None,))[0]
    return out


def test_forward_fill_matches_a_sequential_scan(spark):
    rng = random.Random(7)
    rows = []
    for path in ("f1", "f2", "f3"):
        for pos in range(1, 60):
            is_title = rng.random() < 0.1
            title = None if (is_title and rng.random() < 0.2) else f"{path}-t{pos}"
            rows.append((path, pos, title, is_title))
    df = spark.createDataFrame(rows, "path string, pos long, title string, is_title boolean")
    expected = brute_fill(rows)
    for block in (4, 1 << 16):
        filled = forward_fill(df, "path", "pos", F.col("is_title"), F.col("title"), "section", block_size=block)
        got = {(r["path"], r["pos"]): r["section"] for r in filled.collect()}
        assert got == expected


def test_lookup_keeps_unmatched_rows_and_counts(spark):
    members = spark.createDataFrame([("x",), ("y",)], "v string")
    dim = dense_keys(members, "v", "v_id")
    facts = spark.createDataFrame([("x",), ("x",), ("q",), (None,)], "v string")
    joined = lookup_key(facts, dim, "v")
    assert joined.count() == 4
    assert sorted((r["v"] or "", r["v_id"] or 0) for r in joined.collect()) == [
        ("", 0),
        ("q", 0),
        ("x", 1),
        ("x", 1),
    ]
    assert dim.size <= BROADCAST_BYTES
