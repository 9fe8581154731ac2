"""Landing-zone bookkeeping: which files landed, when, and what they hold.

The arrival log may repeat an entry (same ``arrival_id``) and may name files
that never landed; some landed files have no log entry. These jobs reconcile
the log with the line tables and replay Silver as of a past moment.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.plans.layouts import LAYOUTS
from amrlake.plans.silver import ROW_BUILDERS, SILVER_COLUMNS, country_coverage_rows
from amrlake.sources.landing import (
    LINE_TABLES,
    file_name,
    name_specimen,
    name_year_after_last_underscore,
    path_folder,
    read_arrivals,
    read_lines,
)
from amrlake.sources.storage import write_and_publish

# Default moment for replaying Silver coverage as it stood.
DEFAULT_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrival log with repeated entries of one ``arrival_id`` kept once."""
    return read_arrivals(spark, source_dir).dropDuplicates(["arrival_id"])


def landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per logged file: first and last landing time and number of deliveries."""
    per_file = deliveries(spark, source_dir).groupBy("file_path").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.countDistinct("arrival_id").alias("deliveries"),
    )
    return per_file.select(
        "file_path",
        "first_landed_at",
        "last_landed_at",
        "deliveries",
        (F.col("deliveries") > 1).alias("resent"),
    )


def landed_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct file paths present in the four line tables, with the table holding them."""
    frames = [
        read_lines(spark, source_dir, table).select("file_path").distinct().withColumn("table", F.lit(table))
        for table in LINE_TABLES
    ]
    return _union(frames)


def reconcile_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paths logged but absent from the line tables, and present but never logged.

    The discrepancy list is written as its own table for follow-up.
    """
    logged = read_arrivals(spark, source_dir).select("file_path").distinct()
    present = landed_paths(spark, source_dir).select("file_path").distinct()
    missing = logged.join(present, "file_path", "left_anti").withColumn(
        "status", F.lit("logged_not_landed")
    )
    unlogged = present.join(logged, "file_path", "left_anti").withColumn(
        "status", F.lit("landed_not_logged")
    )
    return write_and_publish(spark, missing.unionByName(unlogged), "audit", "landing_discrepancies")


def export_of(table: str, name):
    """The export kind read from ``table`` whose name test ``name`` passes, else NULL."""
    result = F.lit(None).cast("string")
    for layout in reversed(LAYOUTS):
        if layout.table == table:
            result = F.when(layout.name_test(name), F.lit(layout.export)).otherwise(result)
    return result


def file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per landed file: layer, network, export kind, year and specimen, line counts."""
    per_file = []
    for table in LINE_TABLES:
        lines = read_lines(spark, source_dir, table)
        counts = lines.groupBy("file_path").agg(F.countDistinct("line_no").alias("line_count"))
        per_file.append(counts.withColumn("export", export_of(table, file_name(F.col("file_path")))))
    files = _union(per_file)

    produced = _union(
        [
            ROW_BUILDERS[name][1](read_lines(spark, source_dir, ROW_BUILDERS[name][0]))
            .groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("rows"))
            for name in SILVER_COLUMNS
        ]
    ).groupBy("file_path").agg(F.sum("rows").alias("rows"))

    name = file_name(F.col("file_path"))
    joined = files.join(produced, "file_path", "left")
    return joined.select(
        "file_path",
        path_folder(F.col("file_path"), 2).alias("layer"),
        path_folder(F.col("file_path"), 3).alias("network"),
        name.alias("file_name"),
        "export",
        name_year_after_last_underscore(name).alias("name_year"),
        name_specimen(name).alias("name_specimen"),
        F.col("line_count").cast("long").alias("line_count"),
        F.when(F.col("export").isNotNull(), F.coalesce(F.col("rows"), F.lit(0)))
        .cast("long")
        .alias("output_rows"),
    )


def freshness_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export kind and name year: files, files landed, first and last landing."""
    inventory = file_inventory(spark, source_dir).where(F.col("export").isNotNull())
    landed = deliveries(spark, source_dir).groupBy("file_path").agg(
        F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
    )
    joined = inventory.select("file_path", "export", "name_year").join(landed, "file_path", "left")
    return joined.groupBy("export", "name_year").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("first").alias("landed"),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
    )


def coverage_as_of(
    spark: SparkSession, source_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Silver country coverage rebuilt from the files logged as landed by ``cutoff``."""
    counted = (
        read_arrivals(spark, source_dir)
        .where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp"))
        .select("file_path")
        .distinct()
    )
    rows = country_coverage_rows(read_lines(spark, source_dir, "coverage_lines"))
    return rows.join(counted, "file_path", "left_semi").select(*SILVER_COLUMNS["coverage_maps"])
