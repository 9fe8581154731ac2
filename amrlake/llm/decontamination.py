"""Find benchmark passages in a corpus with a distributed positional inverted index.

1. Store the postings (document row, position) of every benchmark word in the
   corpus, in one pass over the texts.
2. For each window of consecutive benchmark words, take its two rarest words and
   intersect their postings, adjusted by their offsets in the benchmark item. Few
   places have both, even where each word alone is frequent.
3. For passages with some words changed, also take the places where two groups of
   three consecutive words of one window stand, at most one position apart. A window of
   ten has eight such groups and a changed word breaks three of them, so two changes
   leave two whole, whichever words they hit.
4. Intersect the postings of the words around those places only, and one position
   before and after. Where a whole window stands in place it is an exact match; where
   most of it does, a near one. Behind an inserted or a missing word the rest of a
   window may stand one position off.

Items are cut into segments of a few window starts each, so a long item costs no more
at a place than a short one.

Everything is a join or a grouping in the JVM. Benchmark tables are broadcast
while they are small; the corpus side never is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrlake.llm.tables import broadcast_if_small, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Runs of ASCII letters and digits and of all characters beyond ASCII.
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
NEAR_WORDS = 8
# An item of so many words may have one changed that leaves no three in a row.
PAIRED_WORDS = 5
# Window starts of an item that are looked up together.
SEGMENT_STARTS = 8


def _words(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))


def _lowered(word: str) -> Column:
    """``word`` with A-Z, and no other letter, in lower case."""
    return F.when(F.lower(word) == F.col(word), F.col(word)).otherwise(F.translate(word, UPPER, LOWER))


def _group(first: Column, second: Column, third: Column) -> Column:
    """Hash of three consecutive words; equal hashes only mark places to look at."""
    return F.hash(F.lower(first), F.lower(second), F.lower(third))


def item_words(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Return (item, item_id, item_pos, term, n_words, window) for each word of each benchmark item.

    ``item`` tells rows with equal ids apart; ``window`` is the length of the item's windows.
    """
    split = items.select(F.col(id_col).alias("item_id"), _words(text_col).alias("words"))
    words = stored(split.select(F.monotonically_increasing_id().alias("item"), "*"), "items")
    return stored(
        words.select("item", "item_id", "words", F.posexplode("words").alias("item_pos", "word")).select(
            "item",
            "item_id",
            "item_pos",
            _lowered("word").alias("term"),
            F.size("words").alias("n_words"),
            F.least(F.size("words"), F.lit(WINDOW_WORDS)).alias("window"),
        ),
        "item_words",
    )


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return stored postings (row, doc_id, pos, term, n_words, group) of the given terms in ``docs``.

    ``row`` numbers the rows of ``docs``. Each row's last word is always posted, with
    ``n_words`` set there only, so the index also knows every document and its length;
    a text without words has one posting without a position. ``group`` is a hash of the
    word and the two behind it.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), _words(text_col).alias("words")
    )
    words = texts.select("row", "doc_id", "words", F.posexplode_outer("words").alias("pos", "word"))
    following = [F.get("words", F.col("pos") + i) for i in (1, 2)]
    words = words.withColumn("group", _group(F.col("word"), *following)).withColumn("word", _lowered("word"))
    length = F.coalesce(F.size(F.coalesce("words", F.array().cast("array<string>"))), F.lit(0))
    posted = words.join(broadcast_if_small(terms), words["word"] == terms["term"], "left").select(
        "row",
        "doc_id",
        "pos",
        "term",
        F.when(F.col("pos").isNull() | (F.col("pos") == length - 1), length).alias("n_words"),
        F.when(F.col("term").isNotNull(), F.col("group")).alias("group"),
    )
    return stored(posted.where("term IS NOT NULL OR n_words IS NOT NULL"), "postings")


def rare_pairs(words: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return (pair, item, segment, item_pos, term, needed): the rarest two words of every window.

    Windows with a word that the corpus lacks are left out, as they have no exact match.
    Items of five words also give their first two words and the two behind these, of
    which one changed word leaves a pair whole. ``needed`` is the number of words in the
    pair (one for an item of one word).
    """
    counted = words.join(frequencies, "term", "left").withColumn("frequency", F.coalesce("frequency", F.lit(0)))
    window = Window.partitionBy("item").orderBy("item_pos").rowsBetween(0, WINDOW_WORDS - 1)
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("frequency", "item_pos", "term")).over(window)), 1, 2)
    pairs = (
        counted.select("item", "item_pos", "n_words", "window", rarest.alias("rarest"))
        .where("item_pos <= n_words - window AND rarest[0].frequency > 0")
        .select(
            "item",
            F.floor(F.col("item_pos") / SEGMENT_STARTS).alias("segment"),
            F.transform("rarest", lambda word: F.struct(word["item_pos"], word["term"])).alias("rarest"),
        )
    )
    halves = (
        words.where((F.col("n_words") == PAIRED_WORDS) & (F.col("item_pos") < 4))
        .groupBy("item", F.floor(F.col("item_pos") / 2))
        .agg(F.array_sort(F.collect_list(F.struct("item_pos", "term"))).alias("rarest"))
    )
    pairs = pairs.union(halves.select("item", F.lit(0).cast("bigint"), "rarest")).distinct()
    numbered = pairs.select(F.monotonically_increasing_id().alias("pair"), "*")
    listed = numbered.select("pair", "item", "segment", F.size("rarest").alias("needed"), F.inline("rarest"))
    return stored(listed.toDF("pair", "item", "segment", "needed", "item_pos", "term"), "pairs")


def in_segments(words: DataFrame, ahead: int) -> DataFrame:
    """Repeat each row for the segments with a window that reaches ``ahead`` positions to it."""
    first = F.greatest(F.col("item_pos") - ahead, F.lit(0))
    last = F.least(F.col("item_pos"), F.col("n_words") - F.col("window"))
    segments = F.sequence(*(F.floor(at / SEGMENT_STARTS) for at in (F.least(first, last), last)))
    return words.withColumn("segment", F.explode(segments))


def word_groups(words: DataFrame) -> DataFrame:
    """Return (item, segment, item_pos, group, needed): three consecutive words of items that can have near matches.

    ``needed`` is the number of groups that a near match keeps at least.
    """
    order = Window.partitionBy("item").orderBy("item_pos")
    group = _group(F.col("term"), F.lead("term", 1).over(order), F.lead("term", 2).over(order))
    groups = words.withColumn("group", group).where(f"n_words > {PAIRED_WORDS} AND item_pos <= n_words - 3")
    needed = F.when(F.col("window") == WINDOW_WORDS, 2).otherwise(1).alias("needed")
    return stored(in_segments(groups, WINDOW_WORDS - 3).select("item", "segment", "item_pos", "group", needed), "groups")


def candidate_places(postings: DataFrame, words: DataFrame) -> DataFrame:
    """Return stored (row, item, segment, shift): where windows of a segment may stand.

    ``shift`` is the position in the document minus that in the item.
    """
    frequencies = postings.groupBy("term").agg(F.count("*").alias("frequency"))
    pairs = broadcast_if_small(rare_pairs(words, frequencies))
    shift = F.col("pos") - F.col("item_pos")
    place = ["row", "item", "segment"]
    paired = (
        postings.join(pairs, "term")
        .groupBy(*place, "pair", shift.alias("shift"), "needed")
        .agg(F.count("*").alias("present"))
        .where("present = needed")
        .select(*place, F.col("shift").alias("first"), F.col("shift").alias("last"))
    )
    # Groups whose shifts differ by one at most meet under the larger shift or the one above.
    grouped = (
        postings.join(broadcast_if_small(word_groups(words)), "group")
        .select(*place, "item_pos", "needed", shift.alias("shift"), F.explode(F.array(shift, shift + 1)).alias("near"))
        .groupBy(*place, "near", "needed")
        .agg(
            (F.max("item_pos") > F.min("item_pos")).alias("two"), F.min("shift").alias("first"), F.max("shift").alias("last")
        )
        .where("two OR needed = 1")
        .select(*place, "first", "last")
    )
    around = F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("shift")
    return stored(paired.union(grouped).distinct().select(*place, around).distinct(), "places")


def find_passages(index: DataFrame, words: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """Return (row, item, item_id, start, window, matched): where benchmark windows stand in documents.

    ``start`` is the position of the window's first word in document row ``row``, and
    ``matched`` how many of its ``window`` words stand in place: all of them for an
    exact match, at least ``near_words`` of ten for a near one. In a near match one word
    may be inserted, which counts like a changed one, or missing. Of near matches of
    a window that start one position apart, the best is returned.
    """
    postings = index.where("term IS NOT NULL").select("row", "pos", "term", "group")
    places = candidate_places(postings, words)
    sought = broadcast_if_small(stored(in_segments(words, WINDOW_WORDS - 1), "segments"))
    wanted = places.join(sought, ["item", "segment"]).withColumn("pos", F.col("item_pos") + F.col("shift"))
    rows = broadcast_if_small(stored(places.select("row").distinct(), "rows"))
    standing = postings.join(rows, "row", "left_semi").select("row", "pos", "term", F.lit(1).alias("here"))
    looked_up = wanted.join(standing, ["row", "pos", "term"], "left").fillna(0, ["here"])
    looked_up = looked_up.repartition("row", "item", "segment")

    # Does the same word of the item stand one position later or earlier?
    shifts = Window.partitionBy("row", "item", "segment", "item_pos").orderBy("shift")
    for name, by in (("later", 1), ("earlier", -1)):
        looked_up = looked_up.withColumn(name, F.coalesce(F.max("here").over(shifts.rangeBetween(by, by)), F.lit(0)))
    order = Window.partitionBy("row", "item", "segment", "shift").orderBy("item_pos")
    for name in ("here", "later", "earlier"):
        looked_up = looked_up.withColumn(f"{name}_sum", F.sum(name).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    looked_up = looked_up.withColumn("skipped_sum", F.lead("earlier_sum").over(order))
    ahead = order.rowsBetween(0, WINDOW_WORDS - 1)

    def parted(rest: str, until: str) -> Column:
        """Most words in place if those behind some word of the window count by ``rest``."""
        best = F.max(F.col("here_sum") - F.col(until)).over(ahead.rowsBetween(0, WINDOW_WORDS - 2))
        return best + F.last(rest).over(ahead) - F.col("here_sum") + F.col("here")

    scored = (
        looked_up.withColumn("in_place", F.sum("here").over(ahead))
        .withColumn("inserted", parted("later_sum", "later_sum") - 1)
        .withColumn("missing", parted("earlier_sum", "skipped_sum"))
        .withColumn("matched", F.greatest("in_place", "inserted", "missing"))
        .where(F.floor(F.col("item_pos") / SEGMENT_STARTS) == F.col("segment"))
        .where(F.col("item_pos") <= F.col("n_words") - F.col("window"))
        .where(F.col("matched") * WINDOW_WORDS >= F.col("window") * near_words)
    )
    rank = F.struct("matched", "in_place", "shift")
    return (
        scored.withColumn("best", F.max(rank).over(shifts.rangeBetween(-1, 1)))
        .where((F.col("in_place") == F.col("window")) | (F.col("best") == rank))
        .select("row", "item", "item_id", F.col("pos").alias("start"), "window", "matched")
    )


def covered_words(passages: DataFrame) -> DataFrame:
    """Return (row, n_hit): how many positions of each row the passages cover, overlaps counted once."""
    spans = passages.groupBy("row", "start").agg((F.col("start") + F.max("window")).alias("end"))
    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.coalesce(F.max("end").over(before), F.lit(0)), F.col("start"))
    added = spans.select("row", F.greatest(F.col("end") - reached, F.lit(0)).alias("added"))
    return added.groupBy("row").agg(F.sum("added").alias("n_hit"))


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Return one row per row of ``docs``: doc_id, n_words, n_hit, item_ids and n_near.

    A word is hit if it lies in an exact occurrence of a window of ten consecutive words
    of an item, or of a whole shorter item. ``item_ids`` are the items with such a window
    (sorted text, without NULL ids and repeats), ``n_near`` counts the windows that stand
    there with some words changed, inserted or missing. Case matters only beyond A-Z. NULL and empty texts
    have no words, and items without words match nothing. Repeated document rows are
    judged one by one; other columns are not read.
    """
    words = item_words(items, item_col, item_text_col)
    index = build_index(docs, stored(words.select("term").distinct(), "terms"), id_col, text_col)
    passages = stored(find_passages(index, words), "passages")
    exact = F.col("matched") == F.col("window")
    hits = passages.groupBy("row").agg(
        F.array_sort(F.collect_set(F.when(exact, F.col("item_id").cast("string")))).alias("item_ids"),
        F.count(F.when(~exact, 1)).alias("n_near"),
    )
    hits = hits.join(covered_words(passages.where(exact)), "row", "left")
    return index.where("n_words IS NOT NULL").join(hits, "row", "left").select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce(F.col("n_hit").cast("bigint"), F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words stand in benchmark passages, and in which items."""
    found = contamination(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )
