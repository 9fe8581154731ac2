"""The stages of the corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline
from amrlake.llm.tables import stored

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, hit_id string, component string"
ENGLISH = "the house and garden of an old man stood near some river where children played every summer day with their friends".split()
FRENCH = "la maison et le jardin du vieil homme se trouvaient pres de une riviere ou les enfants jouaient chaque jour avec leurs amis".split()


def text_of(words, seed, count=60):
    return " ".join(random.Random(seed).choices(words, k=count))


def test_each_stage_drops_only_what_it_is_for(spark, scratch):
    passage = " ".join(f"{word}q" for word in ENGLISH[:12])
    shared = "this made-up line stands in two documents"
    rows = [(i, "s", "en" if i % 2 else "fr", text_of(ENGLISH if i % 2 else FRENCH, i)) for i in range(30)]
    rows += [(40, "s", None, rows[1][3].replace(" ", "\n", 30)), (45, "s", "en", rows[5][3]), (41, "s", "en", None), (42, "s", "en", " 12 "), (None, "s", "en", text_of(ENGLISH, 99))]
    rows += [(43, "s", "en", f"{text_of(ENGLISH, 43)} {passage} {text_of(ENGLISH, 44)}")]
    rows += [(i, "s", "en", f"{text_of(ENGLISH, i)}\n{shared}") for i in (50, 51)]
    rows += [rows[3]]
    docs = spark.createDataFrame([(*r[:3], len(r[3] or ""), r[3], "x", "y") for r in rows], SCHEMA)
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, scratch), name.replace(" ", "_"))
        assert after.columns == docs.columns
        docs = after
        kept.append(sorted((r["doc_id"] for r in docs.collect()), key=str))
    everyone = [r[0] for r in rows]
    without = lambda ids, *gone: sorted((i for i in ids if i not in gone), key=str)
    assert kept[0] == kept[1] == without(everyone, 41, 42)
    assert {r["doc_id"]: shared in r["text"] for r in docs.collect() if r["doc_id"] in (50, 51)} == {50: True, 51: False}
    # A copy with the same lines has none left, and stays as an empty text.
    assert [r["text"] for r in docs.where("doc_id = 45").collect()] == [""]
    # The copy of document 1 with other line breaks and the repeated row of document 3 go.
    assert kept[2] == sorted({*kept[0]} - {40}, key=str)
    assert kept[3] == without(kept[2], 43)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {*kept[3]}


def test_stages_take_empty_tables(spark, scratch):
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
