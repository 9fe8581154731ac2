"""Document fingerprints that survive edits around the main text.

A signature is a common word and the chain of content words that follows it. Common
words stand all over natural prose but rarely in menus and adverts, so the set of a
text's signatures describes its prose (Theobald et al., "SpotSigs: Robust and Efficient
Near Duplicate Detection in Large Web Collections", 2008). Texts are compared by the
share of signatures they have in common; the sizes of two sets alone bound that share,
so pairs of different size are told apart without looking at their members.
"""

from __future__ import annotations

import math
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amrlake.llm.tables import stored

# Common words of English, German, French and Spanish that open a chain.
ANCHORS = frozenset(
    """
    the a an and of to in is was that for it with as on by
    der die das und ist ein eine zu den von mit für
    le la les un une et est de des du que qui dans pour
    el los las y es en una del se por con
    """.split()
)
CHAIN_WORDS = 3
# A word with no anchor among so many words before and behind it opens a chain, too.
QUIET_WORDS = 10
LEAST_LIKENESS = 0.8
# Keeps products of sizes and likenesses from being rounded over a whole number.
ROUNDING = 1e-9
WORD = re.compile(r"[^\W_]+")


def signatures(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of a text's distinct signatures; none for a text without words.

    A chain at the end of the text may be shorter. Passages without common words (lists,
    other languages) are signed by the chains from every word. What opens a chain depends
    on the words nearby only, so a passage that two texts share gives both the same
    signatures, but for its edges.
    """
    words = WORD.findall(text.lower()) if text else []
    content: list[str] = []
    spots = []
    for word in words:
        if word in ANCHORS:
            spots.append((word, len(content)))
        else:
            content.append(word)
    edges = [-QUIET_WORDS, *(at for _, at in spots), len(content) + QUIET_WORDS]
    for before, behind in pairwise(edges):
        spots += [("", i) for i in range(before + QUIET_WORDS, behind - QUIET_WORDS)]
    chains = {" ".join([anchor, *content[i : i + CHAIN_WORDS]]) for anchor, i in spots}
    return np.unique(np.fromiter(map(xxhash.xxh32_intdigest, chains), np.uint32, len(chains)))


def similarity(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, or 0 where it is below ``least``.

    Two empty sets are equal. Sets whose sizes rule ``least`` out are not compared.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    share = common / (small + large - common)
    return share if share >= least else 0.0


def _read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4")


def fingerprint(texts: Column) -> Column:
    """Fingerprint of a text column: the sorted signatures, eight hexadecimal digits each.

    Equal texts have equal fingerprints. That of a NULL or empty text is empty.
    """

    @F.arrow_udf("string")
    def sign(batch: pa.Array) -> pa.Array:
        return pa.array((signatures(text.as_py()).astype(">u4").tobytes().hex() for text in batch), pa.string())

    return sign(texts)


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Similarity of two fingerprint columns, 0 to 1, or 0 where it is below ``least``."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = ((x.as_py(), y.as_py()) for x, y in zip(left, right, strict=True))
        return pa.array((1.0 if x == y else similarity(_read(x), _read(y), least) for x, y in pairs), pa.float64())

    return compare(a, b)


def signature_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, set_id, fingerprint): each document's signature set, named by the smallest id that has it.

    Documents without an id are left out, repeated rows come once. All texts without
    words share one set, the empty one.
    """
    chosen = docs.where(F.col(id_col).isNotNull())
    signed = stored(chosen.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint")), "signed")
    named = signed.groupBy("fingerprint").agg(F.min("id").alias("set_id"))
    return signed.join(named, "fingerprint").select("id", "set_id", "fingerprint").distinct()


def similar_sets(sets: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """Return (set_id, other_id, likeness) for all pairs of different sets that are at least so alike.

    ``sets`` holds what ``signature_sets`` returns, as a written table. Copies cost nothing
    here, as they share a set. ``set_id`` is the smaller id, and ``least`` lies above 0 and below 1.

    Sets are partitioned by size, so wide that similar ones are in the same or in
    neighbouring partitions. Of a set, only its rarest signatures are looked up: two sets
    that are similar enough can't differ in all of them. Pairs found so are compared.
    """
    whole = sets.where("id = set_id AND fingerprint <> ''").select("set_id", "fingerprint")
    size = F.length("fingerprint") / 8
    members = F.expr("transform(sequence(1, length(fingerprint), 8), at -> substring(fingerprint, at, 8))")
    spread = whole.select("set_id", size.cast("int").alias("size"), F.explode(members).alias("signature"))
    uses = spread.groupBy("signature").agg(F.count("*").alias("uses"))
    rarest = Window.partitionBy("set_id").orderBy("uses", "signature")
    # A signature of one set only links nothing, but counts as one of the rarest.
    looked_up = (
        spread.join(uses, "signature")
        .withColumn("nth", F.row_number().over(rarest))
        .where((F.col("nth") <= F.col("size") - F.ceil(least * F.col("size") - ROUNDING) + 1) & (F.col("uses") > 1))
        .withColumn("part", F.floor(F.log("size") / (-math.log(least) * (1 + ROUNDING))))
    )
    looked_up = stored(looked_up.select("set_id", "size", "signature", "part"), "rarest_signatures")
    smaller = looked_up.select(
        F.col("set_id").alias("a"),
        F.col("size").alias("a_size"),
        F.col("part").alias("a_part"),
        "signature",
        F.explode(F.array("part", F.col("part") + 1)).alias("part"),
    )
    larger = looked_up.withColumnsRenamed({"set_id": "b", "size": "b_size"})
    once = (F.col("a_part") < F.col("part")) | (F.col("a") < F.col("b"))
    fits = F.least("a_size", "b_size") >= least * F.greatest("a_size", "b_size") - ROUNDING
    pairs = smaller.join(larger, ["signature", "part"]).where(once & fits)
    pairs = pairs.select(F.least("a", "b").alias("set_id"), F.greatest("a", "b").alias("other_id")).distinct()
    other = whole.select(F.col("set_id").alias("other_id"), F.col("fingerprint").alias("other"))
    compared = pairs.join(whole, "set_id").join(other, "other_id")
    alike = compared.select("set_id", "other_id", likeness(F.col("fingerprint"), F.col("other"), least).alias("likeness"))
    return alike.where("likeness > 0")
