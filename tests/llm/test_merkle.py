"""Roots and proofs against a tree built level by level in memory."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from amrlake.llm.merkle import folded, log_position, manifest, nodes_at, proof_digest, row_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_levels(nodes):
    """All levels of the tree over ``nodes``, the leaves first."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 8])) for i in range(0, len(below), 8)])
    return levels


def siblings(levels, index):
    for level in levels[:-1]:
        start = index - index % 8
        yield from (node for at, node in enumerate(level[start : start + 8], start) if at != index)
        index //= 8


def plain_manifest(rows):
    """(group, id, leaf, subroot, root, digest of the proof) for rows of (group, id, leaf)."""
    key = lambda row: (row[0] is not None, (row[0] or "").encode())
    order = lambda row: (*key(row), row[1] is not None, row[1] or 0, row[2])
    groups = [list(g) for _, g in groupby(sorted(rows, key=order), key)]
    trees = [plain_levels([leaf for *_, leaf in group]) for group in groups]
    top = plain_levels([tree[-1][0] for tree in trees]) if trees else []
    for nth, (group, tree) in enumerate(zip(groups, trees, strict=True)):
        for index, row in enumerate(group):
            proof = "".join([*siblings(tree, index), *siblings(top, nth)])
            yield (*row, tree[-1][0], top[-1][0], digest(proof))


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 63, 64, 65, 72, 513, 1000])
def test_log_positions_follow_completion(leaves):
    log, counts = [], []
    for leaf in range(leaves):
        log.append((0, leaf))
        level, done = 1, leaf + 1
        while done % 8**level == 0:
            log.append((level, done // 8**level - 1))
            level += 1
    level = 0
    while nodes_at(level, leaves) > 1:
        level += 1
        if leaves % 8**level:
            log.append((level, nodes_at(level, leaves) - 1))
    assert [log_position(level, index, leaves) for level, index in log] == list(range(len(log)))


def check(spark, rows):
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "lang string, id long, leaf string, root string, _index int")
    result = manifest(table, "lang", "id").select(
        "lang", "id", "leaf", "subroot", "root", proof_digest(F.col("proof")), folded(F.col("leaf"), F.col("proof"))
    )
    found = [tuple(r) for r in result.collect()]
    assert all(r[4] == r[6] for r in found)
    assert sorted((r[:6] for r in found), key=str) == sorted(plain_manifest(rows), key=str)


def test_groups_of_many_sizes(spark):
    sizes = {None: 9, "": 1, "a": 8, "b": 64, "é": 513, "zz": 4700} | {f"g{i}": 1 + i % 3 for i in range(20)}
    rows = [(g, (i * 7919) % 10007, digest(f"{g}{i}")) for g, size in sizes.items() for i in range(size)]
    check(spark, rows)


def test_odd_rows(spark):
    same = digest("same")
    check(spark, [("en", 1, same), ("en", 1, same), ("en", 1, digest("other")), ("en", None, same), (None, None, same)])
    check(spark, [("en", 1, same)])
    check(spark, [])


def test_row_digest_tells_values_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", "é"), (None, None)]
    table = spark.createDataFrame(rows, "a string, b string")
    found = [r[0] for r in table.select(row_digest(F.col("a"), F.col("b"))).collect()]
    part = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert found == [digest(part(a) + part(b)) for a, b in rows]


def test_a_changed_row_does_not_fit_its_proof(spark):
    rows = spark.createDataFrame([("en", i, digest(str(i))) for i in range(20)], "lang string, id long, leaf string")
    proved = manifest(rows, "lang", "id")
    changed = F.when(F.col("id") % 3 == 0, F.lit(digest("changed"))).otherwise(F.col("leaf"))
    verdicts = proved.select("id", (folded(changed, F.col("proof")) == F.col("root")).alias("fits")).collect()
    assert {r["id"]: r["fits"] for r in verdicts} == {i: i % 3 != 0 for i in range(20)}
