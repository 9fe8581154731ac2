"""Likelihoods against a list of all segmentations, and accuracy on documents kept out of training."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from amrlake.llm import language_id as li

PIECES = ["▁", "▁a", "a", "ab", "b", "ba", "▁ab", "bab"]


def segmentations(word, pieces):
    if not word:
        yield []
    for piece in pieces:
        if word.startswith(piece):
            for rest in segmentations(word[len(piece) :], pieces):
                yield [piece, *rest]


def test_likelihood_sums_all_segmentations():
    index = {piece: i for i, piece in enumerate(PIECES)}
    table = np.random.default_rng(0).random((len(PIECES), 2)) / 4
    table = np.vstack([table, [li.RARE_CHARACTER] * 2])
    words = ["a", "ab", "abab", "babba", "b"]
    got = li.log_likelihoods(words, li.Vocabulary(PIECES), table)
    for word, scores in zip(words, got, strict=True):
        cuts = list(segmentations("▁" + word, PIECES))
        assert np.allclose(np.exp(scores), sum(np.prod([table[index[p]] for p in cut], axis=0) for cut in cuts))
    assert np.isfinite(li.log_likelihoods(["xyz"], li.Vocabulary(PIECES), table)).all()


def test_long_words_are_scored_whole(monkeypatch):
    table = np.random.default_rng(1).random((len(PIECES), 3)) / 4
    table = np.vstack([table, [li.RARE_CHARACTER] * 3])
    pieces, rng = li.Vocabulary(PIECES), np.random.default_rng(2)
    for block in (1, 2, 7, 10_000):
        monkeypatch.setattr(li, "LONG_WORD_BLOCK", block)
        for length in (1, 2, 3, 20, 40):
            word = "".join(rng.choice(list("aabbx"), length))
            whole = li.log_likelihoods([word], pieces, table)[0]
            assert np.allclose(li.long_word_log_likelihood(word, pieces, table), whole)
    assert np.isfinite(li.long_word_log_likelihood("abx" * 5000, pieces, table)).all()
    model = li.LanguageModel(["u", "v", "w"], pieces, table)
    (found, _), = model.predict(["ab" * 300], {}, np.empty((0, 3)))
    assert found == "uvw"[li.long_word_log_likelihood("ab" * 300, pieces, table).argmax()]


def test_fit_never_lowers_the_likelihood(monkeypatch):
    pieces = li.Vocabulary(PIECES)
    counts = Counter({"ab": 5, "abab": 3, "b": 1})
    monkeypatch.setattr(li, "SMOOTHING", 0)
    before = -math.inf
    for rounds in (1, 2, 5):
        monkeypatch.setattr(li, "ROUNDS", rounds)
        table = np.append(li.fit_pieces(counts, pieces), [li.RARE_CHARACTER])[:, None]
        now = sum(n * li.log_likelihoods([w], pieces, table)[0, 0] for w, n in counts.items())
        assert now >= before
        before = now


def test_held_out_documents(spark, mid_dir):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    rows = li.document_languages(spark, mid_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r["score"] <= 1 for r in rows)
    tested = [r for r in rows if r["held_out"]]
    right = sum(r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in tested)
    assert len(tested) > 150 and right >= 0.97 * len(tested)


def test_odd_rows(spark):
    english = "the house and the garden of the old man"
    french = "la maison et le jardin du vieil homme"
    rows = [(i, english if i % 2 else french, "en" if i % 2 else "fr", 0.0) for i in range(40)]
    odd = {100: None, 101: "", 102: " 12 ²_ ", 103: "the old house " * 20_000, 104: "é" * 90_000, 105: "日本語", 106: "the garden"}
    rows += [(i, text, None, 1.0) for i, text in odd.items()] + [(None, "la maison du vieil homme", "fr", 1.0), (3, english, "en", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double")
    got = li.predict_languages(docs).collect()
    assert len(got) == len(rows)
    named = {r["doc_id"]: r["lang_pred"] for r in got}
    assert [named[i] for i in (100, 101, 102)] == ["und"] * 3
    assert (named[103], named[106], named[None]) == ("en", "en", "fr")
    assert {named[104], named[105]} <= {"en", "fr"}
    assert li.predict_languages(docs.limit(0)).collect() == []
    unlabelled = li.predict_languages(docs.withColumn("lang", docs["lang"].substr(9, 1)).where("lang IS NULL"))
    assert {r["lang_pred"] for r in unlabelled.collect()} == {"und"}


@pytest.fixture(autouse=True)
def few_documents(monkeypatch):
    monkeypatch.setattr(li, "TRAINING_DOCUMENTS", 200)
