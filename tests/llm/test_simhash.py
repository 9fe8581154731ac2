"""Near-duplicate groups against fingerprints and links computed one by one."""

from __future__ import annotations

import random
import re

import xxhash

from amrlake.llm.simhash import fingerprint, link_fingerprints, near_duplicates
from amrlake.llm.simhash import document_near_duplicates


def plain_fingerprint(text, width=3):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def groups(ids_and_prints, bits=2):
    """Smallest id reachable from each row, over all pairs."""
    name = list(range(len(ids_and_prints)))
    for i, (_, a) in enumerate(ids_and_prints):
        for j, (_, b) in enumerate(ids_and_prints[:i]):
            if (a ^ b).bit_count() <= bits and name[i] != name[j]:
                old = name[i]
                name = [name[j] if n == old else n for n in name]
    return [
        min((d for n, (d, _) in zip(name, ids_and_prints, strict=True) if n == own and d is not None), default=None)
        for own in name
    ]


def test_fingerprints_are_majorities_of_shingle_hashes():
    rng = random.Random(2)
    for text in (None, "", " \n", "One", "One two", "É é ẞ a", "a b\x1cc d e", *(" ".join(rng.choices("abCdé", k=n)) for n in (3, 4, 50))):
        assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text)


def test_links_join_exactly_what_is_within_the_distance(spark):
    rng = random.Random(3)
    values = {0, 1, 3, 7, 15, -1, -2, 5 << 60}
    for _ in range(12):
        seed = rng.getrandbits(64) - 2**63
        values.add(seed)
        for _ in range(12):
            for _ in range(rng.randrange(1, 4)):
                seed = (seed ^ 1 << rng.randrange(64)) % 2**64
            seed = seed - 2**64 if seed >= 2**63 else seed
            values.add(seed)
    rows = [(i, v % 2**64) for i, v in enumerate(sorted(values))]
    links = link_fingerprints(spark.createDataFrame([(v,) for v in sorted(values)], "fingerprint bigint"))
    pairs = [(r["a"] % 2**64, r["b"] % 2**64) for r in links.collect()]
    assert pairs and all((a ^ b).bit_count() <= 2 for a, b in pairs)
    name = {v: i for i, v in rows}
    for _ in rows:
        for a, b in pairs:
            name[a] = name[b] = min(name[a], name[b])
    assert [name[v] for _, v in rows] == groups(rows)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))
    texts = [(5, None), (3, ""), (None, "  "), (9, long), (8, long + " end"), (7, long), (7, long), (None, "alone here"), (1, "One two")]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in texts], "doc_id bigint, text string, component string, fingerprint int")
    got = sorted((str(r["id"]), r["fingerprint"] % 2**64, r["component"]) for r in near_duplicates(docs).collect())
    prints = [(d, plain_fingerprint(t)) for d, t in texts]
    assert got == sorted((str(d), f, c) for (d, f), c in zip(prints, groups(prints), strict=True))
    assert near_duplicates(docs.limit(0)).collect() == []


def test_document_groups(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    prints = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs]
    expected = {(d, f"{f:016x}", c) for (d, f), c in zip(prints, groups(prints), strict=True)}
    assert {tuple(r) for r in document_near_duplicates(spark, small_dir).collect()} == expected
