"""Drop lines that many documents repeat (menus, notices, boilerplate).

Each document gives the hashes of its normalised lines; a grouped count finds
the hashes that several documents share; those lines stay in the document with
the smallest id and leave all others, which are put together again from the
lines that remain, in their old order. Only hashes are grouped and joined, so a
line that a third of all documents hold costs a short row a document and
combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.llm.tables import broadcast_if_small, stored

# ASCII white space, stripped at both ends of a line.
BLANKS = b" \t\n\x0b\x0c\r"


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a normalised line, or None if it has fewer than ``min_chars`` characters."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def line_hashes(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """Return (id, line): each distinct line hash of each document."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes = [], []
            for row, text in enumerate(batch.column(1)):
                found = {line_hash(line, min_chars) for line in text.as_py().encode().split(b"\n")} - {None}
                rows.extend([row] * len(found))
                hashes.extend(found)
            ids = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(hashes, pa.binary())], ["id", "line"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    return chosen.mapInArrow(explode, f"id {chosen.schema['id'].dataType.simpleString()}, line binary")


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_documents: int = 2,
) -> DataFrame:
    """Return ``docs`` with the repeated lines gone, and the columns n_lines and n_dropped.

    A line counts as repeated if, stripped and with A-Z in lower case, it has at
    least ``min_chars`` characters and stands in at least ``min_documents``
    documents. It stays in the document with the smallest id, there as often as it
    comes. A NULL or empty text is one empty line and comes back as an empty text.
    Documents without an id keep all their lines and count for no other. Rows with
    the same id are one document: what is repeated only among them stays. Columns
    of ``docs`` named n_lines or n_dropped are replaced; others are kept.
    """
    hashes = stored(line_hashes(docs, id_col, text_col, min_chars), "lines")
    repeated = (
        hashes.groupBy("line")
        .agg(F.count("*").alias("rows"), F.min("id").alias("keeper"), F.max("id").alias("last"))
        .where((F.col("rows") >= min_documents) & (F.col("keeper") < F.col("last")))
    )
    if min_documents > 2:
        # Rows with the same id are one document; with two documents, the smallest and the largest id tell.
        ids = hashes.join(repeated, "line", "left_semi").distinct().groupBy("line").count()
        repeated = repeated.join(ids.where(F.col("count") >= min_documents), "line", "left_semi")
    # A small table needs no shuffle; beside a larger stored one, Spark can split the hashes of a very common line.
    repeated = broadcast_if_small(stored(repeated.select("line", "keeper"), "repeated"))
    leaving = (
        hashes.join(repeated, "line")
        .where("id <> keeper")
        .groupBy(F.col("id").alias("_leaving_id"))
        .agg(F.collect_set("line").alias("_leaving"))
    )

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def reassemble(texts: pd.Series, leaving: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, leaving, strict=True):
            lines = text.split("\n")
            kept = lines
            if gone is not None:
                gone = set(gone)
                kept = [line for line in lines if line_hash(line.encode(), min_chars) not in gone]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    whole = docs.drop("_leaving_id", "_leaving", "_result", "n_lines", "n_dropped")
    joined = whole.join(leaving, whole[id_col] == leaving["_leaving_id"], "left")
    done = joined.withColumn("_result", reassemble(F.coalesce(F.col(text_col), F.lit("")), "_leaving"))
    return done.select(
        *(F.col("_result.text").alias(c) if c == text_col else F.col(c) for c in whole.columns),
        "_result.n_lines",
        "_result.n_dropped",
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeated, and a digest of what stays."""
    kept = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
