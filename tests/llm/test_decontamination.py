"""Benchmark passages against a search for every window in every text."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from amrlake.llm.decontamination import build_index, contaminated_documents, contamination, find_passages, item_words
from amrlake.llm.tables import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window=10):
    """(doc_id, words, hit words, item ids) by comparing every position with every window."""
    grams = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            grams.setdefault(size, {}).setdefault(tuple(words[at : at + size]), set()).add(item)
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size, known in grams.items():
            for at in range(len(words) - size + 1):
                if owners := known.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= owners
        yield doc, len(words), len(hit), sorted(str(i) for i in found if i is not None)


def compare(spark, docs, items):
    d = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id bigint, text string, term string, pos int")
    i = spark.createDataFrame([(*r, "y") for r in items], "item_id bigint, text string, doc_id string")
    got = [(r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in contamination(d, i).collect()]
    assert sorted(got, key=str) == sorted(plain(docs, items), key=str)
    return got


def test_random_texts_of_few_words(spark):
    rng = random.Random(6)
    draw = lambda n: " ".join(rng.choices(["a", "B", "c", "É", "é", "d9", "the"], [9, 5, 3, 1, 1, 1, 9], k=n))
    items = [(i, draw(rng.choice([1, 2, 5, 9, 10, 11, 30]))) for i in range(25)]
    docs = [(i, draw(rng.randrange(60))) for i in range(40)]
    docs += [(100 + i, f"{draw(8)}, {items[i][1].upper()} - {draw(3)}") for i in range(25)]
    assert any(r[2] for r in compare(spark, docs, items))


def test_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    items = [(1, passage), (1, passage), (None, passage), (2, None), (3, " ?! "), (4, "Lonely"), (10, "one two three four five six seven eight nine ten"), (7, "word " * 12)]
    docs = [(1, None), (2, ""), (3, "..."), (4, passage), (4, passage), (5, "other words"), (None, f"so {passage}"), (6, "lonely LONELY É"), (8, "word " * 4000), (9, f"{passage} " * 300), (10, "x" * 200_000)]
    compare(spark, docs, items)
    compare(spark, [], items)
    compare(spark, docs, [])


def test_changed_passages_are_near_matches(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    items = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    changed = " ".join(["start", *words[:4], "other", *words[5:]])
    others = [(2, " ".join(reversed(words))), (3, "epsilon " * 5)]
    docs = spark.createDataFrame([(1, changed), *others], "doc_id int, text string")
    terms = item_words(items)
    index = build_index(docs, stored(terms.select("term").distinct(), "terms"))
    found = [(r["start"], r["window"], r["matched"]) for r in find_passages(index, terms).collect()]
    assert found == [(1, 10, 9)]
    assert {r["n_hit"] for r in contamination(docs, items).collect()} == {0}


def test_near_matches_do_not_depend_on_which_word_changed(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    short = "red green blue white black".split()
    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(short))], "item_id int, text string")
    texts = [["so", *words[:at], "other", *words[at + 1 :], "end"] for at in range(10)]
    texts += [["so", *words[:at], "new", *words[at:], "end"] for at in range(1, 10)]
    texts += [["so", *words[:at], *words[at + 1 :], "end"] for at in range(10)]
    texts += [["so", *words[:2], "x", *words[3:6], "y", *words[7:], "end"], ["so", *short[:2], "x", *short[3:]]]
    common = [" ".join(w for w in [*words, *short] if w != rare) for rare in ("epsilon", "blue")]
    for others in ([], [" ".join(reversed(text.split())) for text in common]):
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*texts, *map(str.split, others)])], "doc_id int, text string")
        found = {r["doc_id"]: (r["n_near"], r["n_hit"]) for r in contamination(docs, items).collect()}
        assert found == {i: (int(i < len(texts)), 0) for i in found}
    alone = spark.createDataFrame([(1, " ".join(texts[4]))], "doc_id int, text string")
    assert [(r["n_near"], r["n_hit"]) for r in contamination(alone, items).collect()] == [(1, 0)]


def test_runs_without_python_workers(spark, small_dir):
    plan = contaminated_documents(spark, small_dir)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize("size", ["sf0.01"])
def test_documents(spark, data_root, size):
    folder = f"{data_root}/{size}"
    docs, items = (
        [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = {
        (doc, words, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0)
        for doc, words, hit, ids in plain(docs, items)
    }
    assert sum(r[5] for r in expected) > 0
    assert {tuple(r)[:6] for r in contaminated_documents(spark, folder).collect()} == expected


def near_starts(words, window, allowed=2):
    """Positions at which ``window`` stands in ``words`` with at most ``allowed`` of its words changed."""
    size = len(window)
    for at in range(len(words) - size + 1):
        if sum(a != b for a, b in zip(words[at : at + size], window, strict=True)) <= allowed:
            yield at


def test_no_near_match_is_lost(spark):
    """Copies with up to two words replaced, against a search for every window at every position."""
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, rng.choices(vocabulary, k=rng.choice([10, 14, 40]))) for i in range(12)]
    docs = []
    for doc in range(60):
        _, words = rng.choice(items)
        at = rng.randrange(len(words) - 9)
        copied = words[at : at + 10]
        for changed in rng.sample(range(10), rng.randrange(3)):
            copied[changed] = rng.choice(vocabulary)
        docs.append((doc, rng.choices(vocabulary, k=rng.randrange(5)) + copied + rng.choices(vocabulary, k=5)))
    words = item_words(spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id int, text string"))
    texts = spark.createDataFrame([(d, " ".join(w)) for d, w in docs], "doc_id int, text string")
    index = build_index(texts, stored(words.select("term").distinct(), "terms"))
    ids = {r["row"]: r["doc_id"] for r in index.select("row", "doc_id").distinct().collect()}
    found = {(ids[r["row"]], r["item_id"], r["start"]) for r in find_passages(index, words).collect()}
    expected = {
        (doc, item, at)
        for doc, text in docs
        for item, passage in items
        for first in range(len(passage) - 9)
        for at in near_starts(text, passage[first : first + 10])
    }
    assert len(expected) >= 60
    assert expected <= found
