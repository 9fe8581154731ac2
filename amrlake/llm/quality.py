"""Text quality learned from trusted good documents and the corpus itself.

Labels of bad text age quickly and never cover all kinds of junk, so the classifier
does without them. It sees trusted documents and all others, of which an unknown share
is good too (positive-unlabelled learning):

1. Describe each whole text by a few numbers: shares of kinds of characters, repeated
   words and lines, lengths.
2. Fit a logistic model by minimising the unbiased risk: the loss of trusted documents
   as good ones, plus the loss of all documents as bad ones, less what good documents
   contribute to it. That difference is a risk and can't be negative; steps that would
   make it so, by learning the trusted documents by heart, are shortened.
3. The share of good documents is estimated from a first model: above the score that
   half of the trusted documents reach, nearly all documents are good.

Every step of the fit sums over all documents where they are; only the sums, a few
hundred numbers, reach the driver.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.llm.tables import broadcast_if_small, stored

# Kinds of ASCII characters whose share of a text is a feature.
CHARACTER_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\r",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
SHARES = len(CHARACTER_KINDS) + 3
# First guess of the share of good documents; the estimate replaces it.
FIRST_PRIOR = 0.5
# A document counts as good from this score on.
GOOD_SCORE = 0.3
PENALTY = 1e-3
STEPS = 25
STEP_SIZES = (1.0, 0.5, 0.25, 0.1, 0.03)
BINS = 1000

_KINDS = np.array([[byte in kind for kind in CHARACTER_KINDS] for byte in range(256)], float)


def text_features(text: str) -> list[float]:
    """Shares between 0 and 1, then logarithms of lengths. The empty text is valid too."""
    content = text.encode()
    kinds = np.bincount(np.frombuffer(content, np.uint8), minlength=256) @ _KINDS / (len(content) + 1)
    words, lines = text.split(), text.split("\n")
    repeated = sum(map(operator.eq, words, words[1:])) / (len(words) + 1)
    return [
        *kinds,
        repeated,
        len(set(words)) / (len(words) + 1),
        len(set(lines)) / len(lines),
        np.log(len(words) + 1),
        np.log((len(content) + 1) / len(lines)),
    ]


def described(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return stored (id, features) for each row of ``docs``; NULL texts count as empty."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [text_features(text.as_py() or "") for text in batch.column(1)]
            column = pa.array(features, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["id", "features"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return stored(chosen.mapInArrow(describe, f"id {kind}, features array<double>"), "features")


def expanded(features: np.ndarray) -> np.ndarray:
    """Model inputs: the features, roots of the shares and products that tell repetition from length."""
    shares, words = features[:, :SHARES], features[:, SHARES]
    distinct = features[:, SHARES - 2]
    more = [distinct**2, words**2, distinct * words]
    return np.column_stack([np.ones(len(features)), features, np.sqrt(shares), *more])


def feature_rows(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten(), float).reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum ``part(features, trusted)`` over blocks of all rows; None without rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                block = part(feature_rows(batch.column(0)), np.array(batch.column(1), bool))
                total = block if total is None else total + block
        if total is not None:
            at = pa.array(np.arange(len(total)))
            yield pa.RecordBatch.from_arrays([at, pa.array(total)], ["at", "value"])

    parts = rows.select("features", "trusted").mapInArrow(add, "at long, value double")
    totals = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")
    return totals["value"].to_numpy() if len(totals) else None


def softplus(values: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, values)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


class QualityModel:
    """A logistic model over standardised inputs; ``prior`` is the estimated share of good documents."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray):
        self.centre, self.spread = centre, spread
        self.weights = np.zeros(len(centre))
        self.prior = FIRST_PRIOR

    def inputs(self, features: np.ndarray) -> np.ndarray:
        values = np.clip((expanded(features) - self.centre) / self.spread, -5, 5)
        values[:, 0] = 1
        return values

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.inputs(features) @ self.weights)


def _fit(model: QualityModel, rows: DataFrame, documents: float, trusted_documents: float) -> None:
    """Minimise the non-negative risk for the model's prior, by Newton's method."""
    size = len(model.weights)

    def sums(candidates: list[np.ndarray]) -> list[tuple]:
        """Risk, slope and curvature for several weights, in one pass over all documents."""

        def part(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
            inputs, found = model.inputs(features), []
            for weights in candidates:
                values = inputs @ weights
                score = sigmoid(values)
                good = values[trusted]
                curvature = (inputs * (score * (1 - score))[:, None]).T @ inputs
                losses = [softplus(-good).sum(), softplus(good).sum(), softplus(values).sum()]
                found += [losses, inputs[trusted].sum(0), score @ inputs, curvature.ravel()]
            return np.concatenate(found)

        totals = summed(rows, part).reshape(len(candidates), -1)
        results = []
        for weights, total in zip(candidates, totals, strict=True):
            as_good, as_bad = total[:2] * model.prior / trusted_documents
            bad_risk = total[2] / documents - as_bad
            slope = total[3 + size : 3 + 2 * size] / documents - model.prior * total[3 : 3 + size] / trusted_documents
            curvature = total[3 + 2 * size :].reshape(size, size) / documents
            risk = as_good + max(0.0, bad_risk) + PENALTY / 2 * weights @ weights
            results.append((risk, bad_risk, slope + PENALTY * weights, curvature + PENALTY * np.eye(size), weights))
        return results

    model.weights = np.zeros(size)
    (current,) = sums([model.weights])
    for _ in range(STEPS):
        risk, _, slope, curvature, weights = current
        step = np.linalg.solve(curvature, slope)
        tried = sums([weights - size_ * step for size_ in STEP_SIZES])
        better = [result for result in tried if result[1] >= 0 and result[0] < risk - 1e-6]
        if not better:
            break
        current = min(better, key=lambda result: result[0])
        model.weights = current[4]


def _estimated_prior(model: QualityModel, rows: DataFrame, documents: float, trusted_documents: float) -> float:
    """Share of good documents: how thin trusted scores are spread among all, where at least half of them lie."""

    def part(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        bins = np.minimum((model.scores(features) * BINS).astype(int), BINS - 1)
        return np.concatenate([np.bincount(bins, minlength=BINS), np.bincount(bins[trusted], minlength=BINS)]).astype(float)

    of_all, of_trusted = np.cumsum(summed(rows, part).reshape(2, BINS)[:, ::-1], axis=1)
    enough = of_trusted >= trusted_documents / 2
    ratios = (of_all[enough] / documents) / (of_trusted[enough] / trusted_documents)
    return float(np.clip(ratios.min(), 0.05, 0.95))


def train(rows: DataFrame) -> QualityModel | None:
    """Fit a model on stored (features, trusted) rows; None if no row is trusted."""

    def moments(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        inputs = expanded(features)
        return np.concatenate([[len(inputs), trusted.sum()], inputs.sum(0), (inputs**2).sum(0)])

    totals = summed(rows, moments)
    if totals is None or not totals[1]:
        return None
    documents, trusted_documents = totals[:2]
    mean, square = (totals[2:] / documents).reshape(2, -1)
    model = QualityModel(mean, np.sqrt(np.maximum(square - mean**2, 0)) + 1e-6)
    _fit(model, rows, documents, trusted_documents)
    model.prior = _estimated_prior(model, rows, documents, trusted_documents)
    _fit(model, rows, documents, trusted_documents)
    return model


def quality_scores(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, score) for each row of ``docs``: how likely its text is a good one.

    ``trusted`` holds ids of documents known to be good; ids that ``docs`` lacks and
    repeated ids change nothing. Only texts enter a score: equal texts have equal scores,
    and NULL and empty texts are scored alike. Without any trusted document there is
    nothing to learn from, and every score is 0.5. Other columns are not read.
    """
    features = described(docs, id_col, text_col)
    known = trusted.select(F.col(trusted.columns[0]).alias("id")).distinct().withColumn("trusted", F.lit(True))
    rows = features.join(broadcast_if_small(stored(known, "trusted")), "id", "left").fillna(False, ["trusted"])
    model = train(stored(rows, "described"))

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(column.tolist(), float)))

    return features.select("id", (score("features") if model else F.lit(0.5)).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept out of training: a fifth of all, by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the good ones among the labels that are not held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    good = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    scores = quality_scores(docs, good.where("quality = 1").select("doc_id")).withColumnRenamed("id", "doc_id")
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
