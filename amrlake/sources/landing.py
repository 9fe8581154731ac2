"""Reading the raw landing zone.

The landing zone is stored as line tables: one row per line of each landed CSV
export, keyed by ``(file_path, line_no)``. Four tables hold the four kinds of
export (``coverage_lines``, ``signal_lines``, ``system_lines``,
``indicator_lines``) and ``file_arrivals`` logs when files landed.

A table may be a single Parquet file or a folder of Parquet files. Raw CSV
exports that still sit as text files can be brought into the same shape with
:func:`scan_text_exports`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_TABLES = ("coverage_lines", "signal_lines", "system_lines", "indicator_lines")

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
    ]
)


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A landing table by name under ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, table))


def read_lines(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A line table with its three columns in a fixed order."""
    return read_table(spark, source_dir, table).select("file_path", "line_no", "value")


def read_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "file_arrivals").select(
        "arrival_id", "file_path", "landed_at", "channel"
    )


def file_name(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def path_folder(path: Column, index: int) -> Column:
    """The index-th (1-based) segment of a path if it is a folder, NULL for the file name itself."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) > index, F.get(parts, index - 1))


def name_year_between(name: Column) -> Column:
    """Four digits between '_' and '-' in a file name, else NULL."""
    return F.nullif(F.regexp_extract(name, r"_([0-9]{4})-", 1), F.lit("")).cast("int")


def name_year_after_last_underscore(name: Column) -> Column:
    """Four digits right after the last '_' of a file name, else NULL."""
    return F.nullif(F.regexp_extract(name, r"_([0-9]{4})[^_]*$", 1), F.lit("")).cast("int")


def name_specimen(name: Column) -> Column:
    """Capital letters between '-' and '.csv' in a file name, else NULL."""
    return F.nullif(F.regexp_extract(name, r"-([A-Z]+)\.csv", 1), F.lit(""))


def scan_text_exports(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV exports read as text into ``(file_path, line_no, value)`` rows.

    ``path`` may be a file, a folder or a glob. Lines are numbered from 1 in
    file order without sorting a file in one task: Spark reads each split of a
    file in order, so a line's position is its offset inside its split plus
    the number of lines in the file's earlier splits. Only the per-split line
    counts (one row per split) are ordered and summed.
    """
    raw = spark.read.text(path)
    tagged = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value"),
    )
    splits = tagged.groupBy("file_path", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"),
    )
    numbered = tagged.join(offsets, ["file_path", "_block"])
    return numbered.select(
        F.expr("try_url_decode(file_path)").alias("file_path"),
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long").alias("line_no"),
        "value",
    )


def stream_table(spark: SparkSession, source_dir: str, table: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table as a stream of newly arriving Parquet files.

    A table stored as a folder is streamed as it is; a table stored as a single
    file is streamed from its folder, restricted to that file's name.
    """
    path = table_path(source_dir, table)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Shared cluster storage holds tables as folders; only a local path can be a single file.
    local = "://" not in path and not path.startswith("file:")
    if local and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)
    return reader.parquet(path)


def land_text_exports(spark: SparkSession, raw_path: str, table_dir: str) -> DataFrame:
    """Store raw CSV exports as a line table (one row per line) and return it.

    ``raw_path`` may be a folder or a glob of exports; the line table is the
    form every cleaning job reads.
    """
    lines = scan_text_exports(spark, raw_path)
    lines.write.mode("errorifexists").parquet(table_dir)
    return spark.read.parquet(table_dir)
