"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes the documents that the stage before kept and returns what stays of
them; the last one returns the packed pieces. A stage's result is written as Parquet
and read again, so that no stage repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.llm.decontamination import contamination
from amrlake.llm.language_id import UNKNOWN, predict_languages
from amrlake.llm.line_dedup import drop_repeated_lines
from amrlake.llm.packing import pack_documents
from amrlake.llm.simhash import near_duplicates
from amrlake.llm.tables import broadcast_if_small, stored

# Documents whose best language is less likely than this are in no clear language. A text in a
# language that no document is labelled with is taken for the nearest one that is.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are NULL, without letters or in no clear language; name the language where it is missing."""
    known = predict_languages(docs).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that several documents share out of all but one of them.

    Every document stays, an exact copy of another one as an empty text.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group, once; documents without an id all stay."""
    groups = stored(near_duplicates(docs), "groups").where("id = component")
    counted = stored(groups.groupBy(F.col("id").alias("doc_id")).agg(F.count("*").alias("times")), "kept")
    single = broadcast_if_small(counted.where("times = 1").select("doc_id"))
    repeated = broadcast_if_small(counted.where("times > 1").select("doc_id"))
    return (
        docs.join(single, "doc_id", "left_semi")
        .unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
        .unionByName(docs.where("doc_id IS NULL"))
        .select(*docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, with all rows that share their id."""
    found = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = stored(found.where("n_hit > 0").select(F.col("doc_id").alias("hit_id")).distinct(), "contaminated")
    hit = broadcast_if_small(hit)
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmarks", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
