"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word shingles,
so similar texts differ in few bits. To find all fingerprints within a given
number of bits without comparing all pairs:

1. Embed each fingerprint as the bit counts of its 32 two-bit segments. The
   Manhattan distance of two such vectors is never more than the number of
   differing bits, so it is a safe first filter.
2. Range-join on the grid of vectors: each fingerprint covers the grid cells
   within half the distance; two fingerprints that are near enough share a cell.
   Those that are alone in all their cells have no partner and leave here.
3. Verify the rest exactly: two fingerprints are within the distance if and only
   if some 64-bit word lies within half of it from both. Fingerprints that meet
   at such a word are linked to the smallest one there, so a group of thousands
   of near copies costs a row a member, not a row a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrlake.llm.components import connected_components
from amrlake.llm.tables import stored

HASH_SEED = 42
# Hashes whose bits are counted at once, which bounds memory for very long texts.
BLOCK = 1 << 16

# Bit counts of the 32 two-bit segments, each again in two bits: from the lower
# and the upper bits of the segments, "both set" gives 2 and "one set" gives 1.
LOW = f"(fingerprint & {0x5555555555555555}L)"
HIGH = f"(shiftrightunsigned(fingerprint, 1) & {0x5555555555555555}L)"
SEGMENT_COUNTS = f"shiftleft({LOW} & {HIGH}, 1) | ({LOW} ^ {HIGH})"

# A 64-bit word (step -1) or the one that differs from it in bit ``step``.
NEAR_WORD = "IF(step < 0, place, place ^ shiftleft(1L, step))"

# A grid cell (step -1) or one at Manhattan distance 1: an even step lowers the
# count of the segment at bits (step, step + 1), an odd one raises that at
# (step - 1, step). NULL where a count would leave 0..2. In two bits, 0 and 1
# differ in the low bit, 1 and 2 in both.
NEAR_CELL = """CASE
    WHEN step < 0 THEN place
    WHEN step % 2 = 0 THEN CASE shiftrightunsigned(place, step) & 3
        WHEN 1 THEN place ^ shiftleft(1L, step)
        WHEN 2 THEN place ^ shiftleft(3L, step) END
    ELSE CASE shiftrightunsigned(place, step - 1) & 3
        WHEN 0 THEN place ^ shiftleft(1L, step - 1)
        WHEN 1 THEN place ^ shiftleft(3L, step - 1) END
END"""


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = iter([b" ".join(words)])
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
        count = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        size = min(BLOCK, count - start)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED, size)), np.uint64, size
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count).view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """Return (id, fingerprint) with one row per row of ``docs``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [fingerprint(text.as_py(), width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(signed, pa.int64())], ["id", "fingerprint"]
            )

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(sign, f"id {chosen.schema['id'].dataType.simpleString()}, fingerprint bigint")


def _around(df: DataFrame, start: str, near: str, steps: int) -> DataFrame:
    """Every place within ``steps`` steps of each fingerprint's ``start``; ``near`` is one step."""
    reached = df.selectExpr("fingerprint", f"{start} AS place")
    for _ in range(steps):
        reached = (
            reached.selectExpr("fingerprint", "place", "explode(sequence(-1, 63)) AS step")
            .selectExpr("fingerprint", f"{near} AS place")
            .where("place IS NOT NULL")
        )
    return reached if steps < 2 else reached.distinct()


def _met(places: DataFrame) -> DataFrame:
    """Fingerprints that share a place with another one, beside the smallest one there."""
    there = Window.partitionBy("place")
    return places.select(
        "fingerprint",
        F.min("fingerprint").over(there).alias("smallest"),
        F.max("fingerprint").over(there).alias("largest"),
    ).where("smallest < largest")


def link_fingerprints(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all of ``distinct``'s fingerprints within ``max_bits`` bits.

    Every returned link is within the distance, and two fingerprints within the
    distance are always connected through links. ``max_bits`` must be even.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even and not negative")
    crowded = _met(_around(distinct, SEGMENT_COUNTS, NEAR_CELL, max_bits // 2))
    suspects = stored(crowded.select("fingerprint").distinct(), "suspects")
    exact = _met(_around(suspects, "fingerprint", NEAR_WORD, max_bits // 2))
    return exact.where("fingerprint <> smallest").selectExpr("fingerprint AS a", "smallest AS b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return (id, fingerprint, component): the group of near duplicates of every row.

    ``component`` is the smallest id that can be reached over links of at most
    ``max_bits`` differing bits. NULL and empty texts have fingerprint 0 and are
    linked like any other; repeated rows are returned as often as they come; a
    row without an id belongs to its group but never names it (a group without
    any id has a NULL component). Other columns of ``docs`` are not read.
    """
    signed = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct")
    groups = connected_components(link_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component")), "root")
    return signed.join(named.select("fingerprint", "component"), "fingerprint").select(
        "id", "fingerprint", "component"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose fingerprints are linked by 2 or fewer differing bits."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
