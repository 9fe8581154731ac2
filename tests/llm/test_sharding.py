"""Slots must be shared out evenly, and stay where they are when a shard leaves."""

from __future__ import annotations

import numpy as np
import pytest

from amrlake.llm.sharding import SLOTS, fill_slots, place, shard_names, sharded_documents


def test_even_shares_and_few_moves():
    names = shard_names(20)
    owners = fill_slots(names)
    sizes = np.bincount(owners)
    assert sizes.sum() == SLOTS and sizes.max() - sizes.min() <= 1
    fewer = [name for name in names if name != "shard-0007"]
    moved = np.mean([names[a] != fewer[b] for a, b in zip(owners, fill_slots(fewer), strict=True)])
    assert 1 / 20 <= moved < 0.12


def test_slots_are_claimed_in_turns():
    assert sorted(np.bincount(fill_slots(["a", "b", "c"], 7))) == [2, 2, 3]
    for wrong in ([], ["a", "a"], shard_names(8)):
        with pytest.raises(ValueError):
            fill_slots(wrong, 7)


def test_odd_rows(spark):
    rows = [(1, "a"), (1, "b"), (None, "c"), (None, None), (2, "x" * 100_000)]
    keyed = spark.createDataFrame(rows, "key int, slot string")
    placed = place(keyed, "key", shard_names(5))
    assert placed.columns == ["key", "slot", "shard"]
    shards = {}
    for r in placed.collect():
        assert shards.setdefault(r["key"], r["shard"]) == r["shard"]
    assert placed.count() == 5 and place(keyed.limit(0), "key", ["a"]).count() == 0


def test_all_documents(spark, small_dir):
    placed = sharded_documents(spark, small_dir)
    assert placed.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert placed.where("shard IS NULL").count() == 0
