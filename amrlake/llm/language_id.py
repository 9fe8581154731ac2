"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word can be cut into pieces in many ways; its likelihood is the sum over all of
them, which a forward pass over the word's positions gives without listing the
cuts. The probabilities are learned from labelled texts by expectation
maximisation, with the matching backward pass for the expected piece counts.
A text's score is the posterior of its best language, all languages being
equally likely at first.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrlake.llm.tables import broadcast_if_small, stored

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
# Only pieces of letters can be part of a word.
WORD_PIECE = re.compile(f"{WORD_START}?[^\\W\\d_]*")
# Longer words are rare, except in scripts without spaces; they are scored one by one.
LONG_WORD = 32
# Letters of a long word whose pieces are looked up at once.
LONG_WORD_BLOCK = 10_000
# Probability of a character that is no piece of the vocabulary.
RARE_CHARACTER = 1e-7
# Added to each expected count, so that no piece is impossible in any language.
SMOOTHING = 0.01
ROUNDS = 4
# Documents a language is learned from at most; the fit needs no more.
TRAINING_DOCUMENTS = 1000
# Characters scored at once and words remembered by a Python worker, which bound its memory.
BLOCK_CHARS = 500_000
REMEMBERED_WORDS = 200_000


def read_pieces(vocabulary: str) -> list[str]:
    """Lower-case pieces of a SentencePiece model file that words can hold."""
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    ids = range(model.get_piece_size())
    names = (model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({name for name in names if name == name.lower() and WORD_PIECE.fullmatch(name)})


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case."""
    return WORD.findall(text.lower())


def _extended(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Hashes of strings that each have one more character."""
    return (hashes + characters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Finds pieces inside many words at once, by 64-bit hashes of their characters."""

    def __init__(self, pieces: list[str]):
        hashes = np.zeros(len(pieces), np.uint64)
        for at, piece in enumerate(pieces):
            for character in piece:
                hashes[at : at + 1] = _extended(hashes[at : at + 1], np.uint64(ord(character)))
        self.size = len(pieces)
        self.longest = max(map(len, pieces), default=1)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        # Most parts of words are no pieces; their first bits usually tell.
        self.known = np.zeros(1 << 22, bool)
        self.known[hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are pieces, and the pieces' ids."""
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), self.size - 1)
        sure = self.hashes[at] == hashes[maybe]
        return maybe[sure], self.order[at[sure]]

    def lattices(self, words: list[str]) -> Iterator[tuple[np.ndarray, int, list]]:
        """Group words by length and find their pieces.

        Yields the positions of a group's words, their length with the start mark, and
        (from, to, rows, piece ids) for every span, in order, with the words of the group in
        which it is a piece. A character that is no piece has the id ``size``.
        """
        by_length: dict[int, list[int]] = {}
        for at, word in enumerate(words):
            by_length.setdefault(len(word) + 1, []).append(at)
        for length, members in by_length.items():
            marked = np.array([WORD_START + words[at] for at in members], f"U{length}")
            characters = marked.view(np.uint32).reshape(-1, length).T.astype(np.uint64)
            spans = []
            for start in range(length):
                hashes = np.zeros(len(members), np.uint64)
                for end in range(start + 1, min(length, start + self.longest) + 1):
                    hashes = _extended(hashes, characters[end - 1])
                    rows, ids = self.find(hashes)
                    if end == start + 1:
                        single = np.full(len(members), self.size)
                        single[rows] = ids
                        rows, ids = np.arange(len(members)), single
                    if len(rows):
                        spans.append((start, end, rows, ids))
            yield np.array(members), length, spans


def log_likelihoods(words: list[str], vocabulary: Vocabulary, probabilities: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word (rows) in each language (columns)."""
    result = np.empty((len(words), probabilities.shape[1]))
    for members, length, spans in vocabulary.lattices(words):
        reached = np.zeros((length + 1, len(members), probabilities.shape[1]))
        reached[0] = 1
        for start, end, rows, ids in spans:
            reached[end, rows] += reached[start, rows] * probabilities[ids]
        result[members] = np.log(reached[length])
    return result


def long_word_log_likelihood(word: str, vocabulary: Vocabulary, probabilities: np.ndarray) -> np.ndarray:
    """Log-likelihood of one word of any length in each language.

    Blocks of letters hand their last forward values on, so that pieces across a border
    count. The values are scaled on the way, as those of a long word are too small for a float.
    """
    characters = np.frombuffer((WORD_START + word).encode("utf-32-le"), np.uint32).astype(np.uint64)
    reach, logs = vocabulary.longest + 1, np.zeros(probabilities.shape[1])
    carried = np.zeros((reach, len(logs)))
    carried[0] = 1
    for first in range(0, len(characters), LONG_WORD_BLOCK):
        part = characters[first : first + LONG_WORD_BLOCK + vocabulary.longest - 1]
        size = min(LONG_WORD_BLOCK, len(characters) - first)
        hashes, found = np.zeros(size, np.uint64), []
        for length in range(1, min(vocabulary.longest, len(part)) + 1):
            starts = min(size, len(part) - length + 1)
            hashes = _extended(hashes[:starts], part[length - 1 : length - 1 + starts])
            rows, ids = vocabulary.find(hashes)
            if length == 1:
                single = np.full(size, vocabulary.size)
                single[rows] = ids
                rows, ids = np.arange(size), single
            found.append((rows, np.full(len(rows), length), ids))
        starts, lengths, ids = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(starts, kind="stable")
        ends, chances = (starts + lengths)[order], probabilities[ids[order]]
        bounds = np.searchsorted(starts[order], np.arange(size + 1))
        reached = np.concatenate([carried, np.zeros((size, len(logs)))])
        for start in range(size):
            if start % 16 == 0:
                peak = reached[start : start + reach].max(0)
                reached[start : start + reach] /= peak
                logs += np.log(peak)
            pieces = slice(bounds[start], bounds[start + 1])
            reached[ends[pieces]] += reached[start] * chances[pieces]
        carried = reached[size:]
    return logs + np.log(carried[0])


def fit_pieces(counts: Counter, vocabulary: Vocabulary) -> np.ndarray:
    """Piece probabilities under which the counted words are most likely."""
    words = list(counts)
    times = np.array([counts[word] for word in words], float)
    groups = list(vocabulary.lattices(words))
    probabilities = np.full(vocabulary.size, 1 / vocabulary.size)
    for _ in range(ROUNDS):
        table = np.append(probabilities, RARE_CHARACTER)
        expected = np.zeros(len(table))
        for members, length, spans in groups:
            before, after = np.zeros((2, length + 1, len(members)))
            before[0] = after[length] = 1
            for start, end, rows, ids in spans:
                before[end, rows] += before[start, rows] * table[ids]
            for start, end, rows, ids in reversed(spans):
                after[start, rows] += after[end, rows] * table[ids]
            weight = times[members] / before[length]
            for start, end, rows, ids in spans:
                uses = weight[rows] * before[start, rows] * table[ids] * after[end, rows]
                expected += np.bincount(ids, uses, len(table))
        counted = expected[:-1] + SMOOTHING
        probabilities = counted / counted.sum()
    return probabilities


@dataclass
class LanguageModel:
    """Piece probabilities of each language; its size depends on the vocabulary and the languages only."""

    languages: list[str]
    vocabulary: Vocabulary
    probabilities: np.ndarray

    def predict(self, texts: list[str | None], remembered: dict[str, int], scores: np.ndarray) -> Iterator[tuple[str, float]]:
        """Language and posterior of each text.

        ``remembered`` maps words to rows of ``scores``; both are filled and used again.
        """
        found = [words_of(text) if text and any(map(str.isalpha, text)) else [] for text in texts]
        long = [[word for word in words if len(word) > LONG_WORD] for words in found]
        found = [[word for word in words if len(word) <= LONG_WORD] if some else words for words, some in zip(found, long, strict=True)]
        if len(remembered) > REMEMBERED_WORDS:
            remembered.clear()
        new = list(set(chain.from_iterable(found)) - remembered.keys())
        rows = range(len(remembered), len(remembered) + len(new))
        if rows.stop > len(scores):
            scores.resize((rows.stop * 5 // 4, len(self.languages)), refcheck=False)
        scores[rows.start : rows.stop] = log_likelihoods(new, self.vocabulary, self.probabilities)
        remembered.update(zip(new, rows, strict=True))
        for words, long_words in zip(found, long, strict=True):
            if not (words or long_words) or not self.languages:
                yield UNKNOWN, 0.0
                continue
            total = scores[np.fromiter(map(remembered.__getitem__, words), np.int64, len(words))].sum(0)
            for word in long_words:
                total += long_word_log_likelihood(word, self.vocabulary, self.probabilities)
            best = int(total.argmax())
            yield self.languages[best], float(1 / np.exp(total - total[best]).sum())


def train(labelled: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model on labelled texts, one task a language.

    At most ``TRAINING_DOCUMENTS`` documents of each language are used, chosen by a
    hash of their id. Words of more than ``LONG_WORD`` letters are learned from in parts of
    that length, as if they were words. Rows without a language are ignored. Languages whose texts
    hold no letter, and an empty table, give no language.
    """
    pieces = Vocabulary(read_pieces(vocabulary))

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        words = chain.from_iterable(map(words_of, group["text"].dropna()))
        counts = Counter(word[at : at + LONG_WORD] for word in words for at in range(0, len(word), LONG_WORD))
        fitted = [fit_pieces(counts, pieces).tobytes()] if counts else []
        return pd.DataFrame({"lang": [key[0]] * len(fitted), "probabilities": fitted})

    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where("lang IS NOT NULL AND id IS NOT NULL")
    # A hash lets about three times as many through as are used, however large the language.
    sizes = rows.groupBy("lang").agg((3 * TRAINING_DOCUMENTS / F.count("*")).alias("share"))
    drawn = rows.select("id", "lang").withColumn("draw", F.xxhash64("id") / F.lit(2.0**64) + 0.5)
    order = Window.partitionBy("lang").orderBy("draw", "id")
    chosen = (
        drawn.join(broadcast_if_small(stored(sizes, "sizes")), "lang")
        .where("draw < share")
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= TRAINING_DOCUMENTS)
    )
    chosen = broadcast_if_small(stored(chosen.select("id", "lang").distinct(), "training"))
    fitted = (
        rows.join(chosen, ["id", "lang"], "left_semi")
        .groupBy("lang")
        .applyInPandas(fit, "lang string, probabilities binary")
        .orderBy("lang")
        .collect()
    )
    table = np.array([np.frombuffer(row["probabilities"]) for row in fitted]).reshape(len(fitted), pieces.size).T
    table = np.vstack([table, np.full(len(fitted), RARE_CHARACTER)])
    return LanguageModel([row["lang"] for row in fitted], pieces, table)


def identify(texts: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column.

    A text that is NULL or holds no letter is ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        remembered: dict[str, int] = {}
        scores = np.empty((0, len(model.languages)))
        for batch in batches:
            rows = []
            for block in blocks(batch):
                rows.extend(model.predict(block, remembered, scores))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    # Spark evaluates a deterministic function again for every filter and column that uses it.
    return predict.asNondeterministic()(texts)


def blocks(texts: pd.Series) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``BLOCK_CHARS`` characters, or one longer text."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fourth of all, by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def default_vocabulary() -> str:
    """SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def predict_languages(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add held_out, lang_pred and score to ``docs``, with a model learned from its own labels.

    Only rows that are not held out are learned from. Columns of these names are replaced.
    """
    model = train(docs.where(~held_out(F.col("doc_id"))), vocabulary or default_vocabulary())
    whole = docs.drop("held_out", "lang_pred", "score", "_identified")
    identified = whole.withColumn("_identified", identify(F.col("text"), model))
    return identified.select(
        *whole.columns, held_out(F.col("doc_id")).alias("held_out"), "_identified.lang_pred", "_identified.score"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and whether it was kept out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return predict_languages(docs).select("doc_id", "held_out", "lang_pred", "score")
