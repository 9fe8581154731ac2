"""Pack tokenised documents into training sequences of several lengths.

1. Tokenise each document once and cut it into pieces of at most one window. Each
   task numbers its pieces of every length while it writes them.
2. Count the pieces by length. This table has at most a row a length, however
   many documents there are, so the packing is planned on it: every plan step
   says "so many sequences hold pieces of these lengths".
3. Route pieces to context tiers (the window, its half, its quarter ...) by
   length. Long tiers are packed first and their gaps are filled from shorter
   tiers; what is left packs its own tier where it fills it exactly, and joins
   long windows where it does not.
4. A piece's rank among all of its length is its number plus the pieces of earlier
   tasks, a table of one row a task and length. The rank gives its place in the plan.
   The pieces themselves stay where they are, unless that table is too large to
   broadcast. Sequences of one kind are dealt to the step groups in turn, so that
   groups get equal shares of every tier.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrlake.llm.tables import broadcast_if_small, stored

WINDOW = 1024
TIERS = (1024, 512, 256)
END_ID = 0
# Sequences of one optimiser step.
STEP_SEQUENCES = 256

# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# Texts that are not the same as their words between single spaces: white space behind a space, or a special token.
UNEVEN = r" [\s\v\x{85}\p{Z}]| $|<\|"
# Texts that are encoded together.
TEXTS_AT_ONCE = 2000


class Encoder:
    """Token ids, as little-endian 32-bit integers, of many texts at once.

    The split pattern always starts a new part at a space before a word, so a text's
    ids are those of its words one after the other, and a word that several texts
    share is encoded once.
    """

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL)
        self.starts_word = np.zeros(max(*table.values(), *SPECIAL.values()) + 1, bool)
        self.starts_word[[rank for token, rank in table.items() if token.startswith(b" ")]] = True

    def ids(self, text: str) -> bytes:
        """Ids of one text, special tokens included."""
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def words(self, words: pa.Array) -> pa.Array:
        """Ids of words that hold no space, each as if behind one."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()
        ids = self.encoding.encode_to_numpy(f" {joined}", disallowed_special=())
        bounds = 4 * np.append(np.flatnonzero(self.starts_word[ids]), len(ids))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text; a NULL text has none."""
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, UNEVEN)
        split = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        starts = split.offsets.to_numpy()
        behind_space = np.ones(len(split.values), bool)
        behind_space[starts[:-1]] = False
        coded = split.values.filter(pa.array(behind_space)).dictionary_encode()
        ids = self.words(coded.dictionary).take(coded.indices)
        bounds = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy()))[starts - np.arange(len(starts))]
        joined = memoryview(ids.buffers()[2] or b"")
        for at, first in enumerate(split.values.take(pa.array(starts[:-1]))):
            if uneven[at].as_py():
                yield self.ids(texts[at].as_py())
            else:
                yield self.ids(first.as_py()) + joined[bounds[at] : bounds[at + 1]]


@lru_cache(maxsize=1)
def encoder_of(ranks: bytes) -> Encoder:
    """The encoder of a rank file; a Python worker keeps it for its next tasks."""
    return Encoder(ranks)


def token_pieces(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Return (id, start, length, ids, doc_tokens, task, nth): each document's tokens, cut every ``window`` ids.

    ``nth`` counts the pieces of one length that one ``task`` gives, from 0.
    ``ids`` holds little-endian unsigned 32-bit integers; the id 0 ends every
    document, so a NULL or empty text is one piece of one id. ``ranks_file`` is a
    tiktoken rank file, read here and sent to the tasks.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    size = 4 * window

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks)
        end = array("I", [END_ID]).tobytes()
        task, given = TaskContext.get().partitionId(), Counter()
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                rows, starts, pieces, totals, numbers = [], [], [], [], []
                for row, ids in enumerate(encoder.encode(batch.column(1))):
                    ids += end
                    for start in range(0, len(ids), size):
                        piece = ids[start : start + size]
                        rows.append(row)
                        starts.append(start // 4)
                        pieces.append(piece)
                        totals.append(len(ids) // 4)
                        numbers.append(given[len(piece)])
                        given[len(piece)] += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(starts, pa.int64()),
                        pa.array([len(piece) // 4 for piece in pieces], pa.int64()),
                        pa.array(pieces, pa.binary()),
                        pa.array(totals, pa.int64()),
                        pa.array([task] * len(rows), pa.int32()),
                        pa.array(numbers, pa.int64()),
                    ],
                    ["id", "start", "length", "ids", "doc_tokens", "task", "nth"],
                )

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    columns = "start bigint, length bigint, ids binary, doc_tokens bigint, task int, nth bigint"
    return chosen.mapInArrow(cut, f"id {kind}, {columns}")


@dataclass
class Kind:
    """``count`` sequences of size ``tier`` that each hold pieces of these ``lengths``."""

    lengths: list[int]
    count: int
    tier: int


def plan_sequences(counts: dict[int, int], tiers: tuple[int, ...] = TIERS) -> list[Kind]:
    """Plan sequences that use up all counted pieces, the longest first.

    The plan is short: each kind uses up, but for a few pieces, one of the lengths.
    """
    left = {length: count for length, count in counts.items() if count > 0}
    window = max(tiers)
    kinds = []
    while left:
        longest = max(left)
        own = min(tier for tier in tiers if tier >= longest)
        for tier in sorted({own, window}):
            lengths = _fill(longest, tier, left)
            if tier == window or sum(lengths) == tier:
                break
        count = min(left[length] // lengths.count(length) for length in set(lengths))
        for length in lengths:
            left[length] -= count
        left = {length: number for length, number in left.items() if number}
        kinds.append(Kind(lengths, count, tier))
    return kinds


def _fill(longest: int, tier: int, left: dict[int, int]) -> list[int]:
    """A piece and, in the gap behind it, the longest pieces that still fit."""
    lengths, gap = [longest], tier - longest
    for length in sorted(left, reverse=True):
        times = min(gap // length, left[length] - lengths.count(length))
        lengths += [length] * times
        gap -= times * length
    return lengths


def _places(kinds: list[Kind]) -> dict[str, np.ndarray]:
    """The plan by piece: for each length, which ranks go to which sequences and offsets."""
    rows, offsets, used, sequence = [], [], {}, 0
    for kind in kinds:
        at: dict[int, list[int]] = {}
        for length, offset in zip(kind.lengths, np.cumsum([0, *kind.lengths]), strict=False):
            at.setdefault(length, []).append(int(offset))
        for length, places in at.items():
            first = used.get(length, 0)
            rows.append((length, first, len(places), sequence, len(offsets), kind.tier))
            offsets += places
            used[length] = first + len(places) * kind.count
        sequence += kind.count
    table = np.array(sorted(rows), np.int64).reshape(-1, 6)
    names = ("length", "first", "times", "sequence", "offsets", "tier")
    return dict(zip(names, table.T, strict=True)) | {"offset": np.array(offsets, np.int64)}


def pack(pieces: DataFrame, tiers: tuple[int, ...] = TIERS, step_sequences: int = STEP_SEQUENCES) -> DataFrame:
    """Replace task and nth of stored pieces by sequence_id, offset, tier and step_group.

    ``pieces`` has a ``length`` of 1 to the longest tier in every row, and (task, length,
    nth) tells its rows apart, nth counting from 0. It is read twice, and must be a
    written table: computed again, a task's pieces could come with other numbers. All
    other columns are kept as they are; columns with the names above are replaced.
    A sequence holds its pieces without gaps from offset 0. It fills its tier
    exactly, unless that is the longest one, where the rest is padding.
    """
    pieces = pieces.drop("sequence_id", "offset", "tier", "step_group", "_before", "_place")
    numbered = stored(pieces.groupBy("length", "task").count(), "numbered")
    sizes = numbered.groupBy("length").agg(F.sum("count").alias("count"))
    counts = {row["length"]: row["count"] for row in sizes.collect()}
    kinds = plan_sequences(counts, tiers)
    places = _places(kinds)
    groups = max(1, -(-sum(kind.count for kind in kinds) // step_sequences))

    @F.pandas_udf("sequence_id bigint, offset bigint, tier int, step_group bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        # Plan rows are sorted by length, then rank, so one search finds each piece's row.
        keys = (places["length"] << 40) + places["first"]
        row = np.searchsorted(keys, (length.to_numpy() << 40) + rank.to_numpy(), "right") - 1
        nth = rank.to_numpy() - places["first"][row]
        sequence = places["sequence"][row] + nth // places["times"][row]
        offset = places["offset"][places["offsets"][row] + nth % places["times"][row]]
        return pd.DataFrame(
            {"sequence_id": sequence, "offset": offset, "tier": places["tier"][row], "step_group": sequence % groups}
        )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = numbered.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(broadcast_if_small(stored(before, "before")), ["length", "task"])
    placed = ranked.withColumn("_place", place("length", F.col("nth") + F.col("_before")))
    return placed.select(*(c for c in pieces.columns if c not in ("task", "nth")), "_place.*")


def default_ranks() -> str:
    """Byte-level rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Pack (doc_id, text) rows; returns each piece with its token ids and its place, as ``pack`` does."""
    pieces = token_pieces(docs, ranks_file or default_ranks()).withColumnRenamed("id", "doc_id")
    return pack(stored(pieces, "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens; shows a checksum of each piece's ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
