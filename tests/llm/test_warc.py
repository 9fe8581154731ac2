"""Archives must give back what was written, also to a plain reader of WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

from amrlake.llm import warc


def expected(pages, min_bytes=0):
    bodies = [(page, (html or "").encode()) for page, html in pages]
    for page, body in bodies:
        best = max((p for p, b in bodies if b == body and p is not None), default=None)
        response = len(body) < min_bytes or page is None or page == best
        yield page, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), *(("response", None) if response else ("revisit", str(best)))


def write(spark, scratch, pages, **options):
    rows = [(p, f"http://a.org/{i}\r\nX: y" if i % 2 else None, h, "other", 3) for i, (p, h) in enumerate(pages)]
    return warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string, file string, id int"), scratch, **options)


PAGES = [(1, "same"), (2, "same"), (3, None), (4, ""), (5, "é\r\n\r\nWARC/1.1\r\n"), (6, "x" * 300_000), (2, "same"), (None, "same"), (None, "alone"), (7, "ab"), (8, "ab")]


def test_round_trip(spark, scratch):
    for least in (0, 3):
        index = write(spark, f"{scratch}/{least}", PAGES, min_bytes=least)
        records = warc.read_records(index, f"{scratch}/{least}").collect()
        got = [(r["id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in records]
        assert sorted(got, key=str) == sorted(expected(PAGES, least), key=str)
        stored = {bytes(r["payload"]).decode() for r in records if r["record_type"] == "response"}
        assert stored == {html or "" for _, html in PAGES}
        assert all(r["payload"] is None for r in records if r["record_type"] == "revisit")


def test_selected_records_and_whole_files(spark, scratch):
    index = write(spark, scratch, PAGES)
    chosen = warc.read_records(index.where("id IN (5, 6)"), scratch).collect()
    assert {r["id"]: bytes(r["payload"]).decode() for r in chosen} == dict(PAGES[4:6])
    plain = b"".join(gzip.decompress(file.read_bytes()) for file in Path(scratch).glob("*.warc.gz"))
    assert plain.startswith(b"WARC/1.1\r\n") and plain.count(b"WARC-Record-ID") == len(PAGES)
    assert b"\r\nX: y" not in plain


def test_no_pages(spark, scratch):
    index = write(spark, scratch, [])
    assert warc.read_records(index, scratch).collect() == []


def test_reads_are_coalesced():
    rows = [{"file": f, "offset": o, "length": n} for f, o, n in [("a", 0, 10), ("a", 20, 10), ("a", 10**6, 5), ("a", 10**6 + 5, warc.READ_BYTES), ("b", 0, 1)]]
    assert [len(group) for group in warc.read_ranges(rows)] == [2, 1, 1, 1]


def test_all_pages(spark, small_dir):
    pages = [tuple(r) for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "html").collect()]
    got = {(r[0], r[1], r[2], r[3], r[4] and str(r[4])) for r in warc.archived_pages(spark, small_dir).collect()}
    assert got == set(expected(pages))
