"""Signatures and their comparison against plain sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from amrlake.llm.spot_signatures import fingerprint, likeness, signature_sets, signatures, similar_sets, similarity
from amrlake.llm.tables import stored


def test_chains_follow_common_words():
    assert len(signatures("The quick brown fox jumps over the lazy dog")) == 2
    assert set(signatures("Menu | Home; the quick, brown fox!")) == set(signatures("the QUICK brown fox"))
    assert len(signatures(" ".join(f"w{i}" for i in range(50)))) == 50
    assert len(signatures(None)) == len(signatures("")) == len(signatures(" ?! ")) == 0


def test_shared_passages_give_shared_signatures():
    listed = [f"item{i}" for i in range(200)]
    prose = " ".join(f"the word{i} of" for i in range(100))
    whole, edited = signatures(" ".join(listed)), signatures(" ".join([*listed[:100], prose]))
    assert len({*whole} & {*edited}) >= 85


def test_similarity_is_the_share_of_common_signatures():
    rng = random.Random(8)
    words = ["the", "of", "and", *(f"w{i}" for i in range(30))]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(40)]
    for a in texts:
        for b in texts:
            x, y = signatures(a), signatures(b)
            share = len({*x} & {*y}) / len({*x} | {*y}) if len(x) + len(y) else 1.0
            assert similarity(x, y) == share
            assert similarity(x, y, 0.3) == (share if share >= 0.3 else 0)


def test_columns(spark):
    text = "the house of the old man and a garden " * 3000
    rows = [(1, text, text), (2, None, ""), (3, "the end", None), (4, "the red house", "the red house"), (4, "the red house", "a tree")]
    texts = spark.createDataFrame(rows, "doc_id int, a string, b string")
    signed = texts.select("doc_id", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    got = signed.select("doc_id", likeness(F.col("a"), F.col("b")).alias("share"), "a").collect()
    assert [r["share"] for r in got] == [1, 1, 0, 1, 0]
    assert got[1]["a"] == "" and got[3]["a"] == got[4]["a"]
    assert signed.limit(0).collect() == []


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_join_finds_the_pairs_of_a_search_by_force(spark, least):
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(1, 90))]
        for _ in range(rng.randrange(1, 7)):
            texts.append("the " + " the ".join(words))
            words = words[: rng.randrange(len(words) - len(words) // 6, len(words) + 1)] + [f"w{rng.randrange(300)}"]
    # Sets of 4 and 5 signatures are exactly 0.8 alike.
    texts += ["the a1 the b1 the c1 the d1", "the a1 the b1 the c1 the d1 the e1", None, "", "?!", texts[0], texts[0]]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows], "doc_id long, text string, signature string")
    sets = stored(signature_sets(docs), "sets")
    signed = [signatures(text) for text in texts]
    first = {}
    for i, found in enumerate(signed):
        first.setdefault(found.tobytes(), i)
    assert sorted((r["id"], r["set_id"]) for r in sets.collect()) == [(i, first[s.tobytes()]) for i, s in enumerate(signed)]
    ids = [i for i in first.values() if len(signed[i])]
    want = {(i, j): share for i in ids for j in ids if i < j and (share := similarity(signed[i], signed[j], least))}
    found = similar_sets(sets, least).collect()
    assert len(found) == len(want) > 20 and {(r["set_id"], r["other_id"]): r["likeness"] for r in found} == want
    assert similar_sets(sets.limit(0), least).count() == 0
