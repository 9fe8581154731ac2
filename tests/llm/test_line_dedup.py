"""Repeated-line removal against a document-by-document loop."""

from __future__ import annotations

import hashlib
import re

from amrlake.llm.line_dedup import document_line_dedup, drop_repeated_lines


def plain(rows, min_chars=10):
    """(id, text) after removal, lines before, lines dropped."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders.get(key(x), ())) < 2 or doc == min(holders[key(x)])]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_odd_rows(spark):
    rows = [
        (4, "Same line here\nown words of four\n\n same LINE here\t"),
        (2, "same line here\nsame line here\nshort"),
        (3, "\x0bSame line here\r\nshort\nÉté été été\n"),
        (6, "été été été\nÉté été été"),
        (5, "nine char\nnine char"),
        (7, "nine char\n same line here"),
        (None, "Same line here"),
        (8, None),
        (9, ""),
        (10, "told twice by one row"),
        (10, "told twice by one row"),
        (11, "x" * 300_000 + "\nsame line here"),
    ]
    docs = spark.createDataFrame([(d, t, "a", 0, "k") for d, t in rows], "doc_id bigint, text string, line string, n_lines int, id string")
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "line", "id", "n_lines", "n_dropped"]
    got = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in out.collect()]
    assert sorted(got, key=str) == sorted(plain(rows), key=str)
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    expected = {(d, n, gone, hashlib.sha256(t.encode()).hexdigest()) for d, t, n, gone in plain(rows)}
    assert sum(gone for _, _, gone, _ in expected) > 0
    assert {tuple(r) for r in document_line_dedup(spark, small_dir).collect()} == expected


def test_repeated_rows_are_one_document(spark):
    line = "a line that is long enough"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line)], "doc_id long, text string")
    assert {r["n_dropped"] for r in drop_repeated_lines(docs, min_documents=3).collect()} == {0}
    more = docs.unionAll(spark.createDataFrame([(3, line)], docs.schema))
    assert sorted((r["doc_id"], r["n_dropped"]) for r in drop_repeated_lines(more, min_documents=3).collect()) == [(1, 0), (1, 0), (2, 1), (3, 1)]
