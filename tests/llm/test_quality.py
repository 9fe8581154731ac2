"""Quality scores on labels that the model has not seen, and on odd rows."""

from __future__ import annotations

import random

from amrlake.llm.quality import document_quality


def test_held_out_labels(spark, mid_dir):
    scores = {r["doc_id"]: r for r in document_quality(spark, mid_dir).collect()}
    assert len(scores) == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").collect()
    unseen = [(r["quality"], scores[r["doc_id"]]) for r in labels if scores[r["doc_id"]]["held_out"]]
    assert len(unseen) > 40
    good, bad = ([s["score"] for quality, s in unseen if quality == wanted] for wanted in (1, 0))
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert ranked > 0.98
    assert sum(s["predicted"] == quality for quality, s in unseen) / len(unseen) > 0.95
