"""Packed pieces put together again must give every document's ids, without gaps or overlaps."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from amrlake.llm.packing import Encoder, default_ranks, pack, pack_documents, packed_documents, plan_sequences, token_pieces
from amrlake.llm.tables import stored


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_tokenizer(tokenizer):
    with open(default_ranks(), "rb") as file:
        encoder = Encoder(file.read())
    rng = random.Random(4)
    parts = ["a", "The", "é", " ", "  ", "\n", "\t", " ", "\x1c", " ", "'s", "'", "12", "...", "日本", "🙂", "\r\n", "don't"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    texts += ["a <|endoftext|> b", "x" * 5000, " ", "  ", "   a   "]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert array("I", ids).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    assert list(encoder.encode(pa.array(["a b", None, "c"]).slice(1))) == [b"", encoder.ids("c")]
    assert list(encoder.encode(pa.array([], pa.string()))) == []


def test_plan_uses_every_piece_once():
    rng = random.Random(5)
    for n in (0, 1, 30, 5000):
        counts = defaultdict(int)
        for _ in range(n):
            counts[rng.choice([1, 7, 255, 256, 1024, rng.randint(1, 1024)])] += 1
        used = defaultdict(int)
        for kind in plan_sequences(counts):
            assert kind.count > 0 and sum(kind.lengths) <= kind.tier
            assert kind.tier == 1024 or sum(kind.lengths) == kind.tier
            for length in kind.lengths:
                used[length] += kind.count
        assert used == counts


def check_sequences(rows):
    """Offsets are gapless from 0; returns the share of padding."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["tier"], r["step_group"]))
    padded = total = 0
    for pieces in sequences.values():
        end = 0
        for offset, length, *_ in sorted(pieces):
            assert offset == end and length > 0
            end += length
        (tier,) = {p[2] for p in pieces}
        assert len({p[3] for p in pieces}) == 1
        assert end == tier or (tier == 1024 and end < 1024)
        padded += tier - end
        total += tier
    return padded / max(total, 1)


def test_documents(spark, mid_dir, tokenizer):
    rows = packed_documents(spark, mid_dir).collect()
    assert check_sequences(rows) < 0.02
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len(by_doc) == len(docs)
    for doc in docs:
        ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        at = 0
        for r in sorted(by_doc[doc["doc_id"]], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(array("I", ids[at : at + r["length"]]).tobytes())
            at += r["length"]
        assert at == len(ids)


def test_packed_sequences_hold_the_tokens(spark, tokenizer):
    texts = {1: "The first text.", 2: "word " * 3000, 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    whole = defaultdict(list)
    for r in sorted(pack_documents(docs).collect(), key=lambda r: r["start"]):
        ids = array("I", bytes(r["ids"])).tolist()
        assert len(ids) == r["length"]
        whole[r["doc_id"]] += ids
    assert whole == {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for d, t in texts.items()}


def test_odd_rows_keep_their_ids(spark, tokenizer):
    texts = [(1, None), (2, ""), (3, "same"), (3, "same"), (None, "no id"), (4, "word " * 30_000), (5, "z" * 100_000)]
    docs = spark.createDataFrame([(d, t, "x", 5) for d, t in texts], "doc_id bigint, text string, tier string, length int")
    rows = pack(stored(token_pieces(docs, default_ranks()), "odd")).collect()
    check_sequences(rows)
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    whole = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["start"]):
        whole[r["id"]] += array("I", bytes(r["ids"])).tolist()
    expected = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for d, t in texts}
    expected[3] = sorted(expected[3] * 2)
    assert {d: sorted(ids) if d == 3 else ids for d, ids in whole.items()} == expected
    assert pack(stored(token_pieces(docs.limit(0), default_ranks()), "none")).collect() == []
