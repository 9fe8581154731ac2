"""Incremental ingest of newly landed export lines into Silver.

Line-level exports (country coverage, pathogen-by-antibiotic, reporting status)
are cleaned line by line, so the batch cleaning transform runs unchanged on a
stream and appends to a Parquet sink; the checkpoint records which input files
were processed, which makes restarts resume without loss or duplicates.

Indicator exports are sectioned: a row's indicator comes from a title line
above it, so a file can only be cleaned whole and in line order. Their lines
are staged per micro-batch, and every file touched by a batch is cleaned again
from all of its staged lines; readers keep, per file, the newest cleaning.

Calling a job again goes on from its last checkpoint and reads only what has
landed since. A rebuild starts a new output folder and a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrlake.plans.layouts import INDICATORS, REPORTING_STATUS
from amrlake.plans.silver import (
    SILVER_COLUMNS,
    country_coverage_rows,
    indicator_rows,
    pathogen_antibiotic_rows,
    reporting_status_rows,
)
from amrlake.sources.landing import ARRIVAL_SCHEMA, LINE_SCHEMA, file_name, stream_table
from amrlake.sources.storage import job_root, publish_table, write_and_publish
from amrlake.streaming.batches import BatchOutputs


def start_line_ingest(
    lines: DataFrame, transform, columns: list[str], output_path: str, checkpoint_path: str, available_now: bool = True
):
    """Start a stream that cleans each new line once and appends it to ``output_path``."""
    rows = transform(lines).select(*columns)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run_line_ingest(
    spark: SparkSession, source_dir: str, table: str, transform, silver: str, rebuild: bool
) -> DataFrame:
    root = job_root(spark, f"ingest_{table}", source_dir, rebuild)
    output, checkpoint = f"{root}/{silver}", f"{root}/_checkpoint"
    # As many files a batch as cores: the lines are spread over that many partitions.
    cores = spark.sparkContext.defaultParallelism
    lines = stream_table(spark, source_dir, table, LINE_SCHEMA, max_files_per_trigger=cores)
    query = start_line_ingest(lines, transform, SILVER_COLUMNS[silver], output, checkpoint)
    query.awaitTermination()
    publish_table(spark, "silver", silver, output)
    return spark.read.schema(
        rows_schema(spark, transform, SILVER_COLUMNS[silver])
    ).parquet(output)


def rows_schema(spark: SparkSession, transform, columns: list[str]):
    empty = spark.createDataFrame([], LINE_SCHEMA)
    return transform(empty).select(*columns).schema


def ingest_new_coverage_files(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """Stream newly landed coverage lines into Silver ``coverage_maps``, each line once."""
    return _run_line_ingest(spark, source_dir, "coverage_lines", country_coverage_rows, "coverage_maps", rebuild)


def ingest_new_signal_files(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """Stream newly landed pathogen-by-antibiotic lines into Silver, each line once."""
    return _run_line_ingest(
        spark, source_dir, "signal_lines", pathogen_antibiotic_rows, "pathogen_antibiotic_coverage", rebuild
    )


# Sectioned exports ------------------------------------------------------------


INDICATOR_SCHEMA = "file_path string, indicator string, status string, cta_count bigint, percentage double"


def indicator_batch_writer(outputs: BatchOutputs):
    """foreachBatch function: stage new indicator lines, re-clean the files they touch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        attempt = outputs.new_attempt()
        new_lines = batch.where(INDICATORS.name_test(file_name(F.col("file_path"))))
        outputs.write(new_lines, "indicator_lines", batch_id, attempt)
        touched = new_lines.select("file_path").distinct()
        earlier = outputs.read("indicator_lines", "file_path string, line_no bigint, value string", before=batch_id)
        staged = earlier.drop("batch_id").unionByName(new_lines)
        whole_files = staged.join(touched, "file_path", "left_semi")
        cleaned = indicator_rows(whole_files).select("file_path", *SILVER_COLUMNS["system_indicators"])
        outputs.write(cleaned, "system_indicators", batch_id, attempt)
        outputs.commit(batch_id, attempt)

    return apply


def current_indicators(outputs: BatchOutputs) -> DataFrame:
    """Per file, the rows of its most recent cleaning."""
    rows = outputs.read("system_indicators", INDICATOR_SCHEMA)
    latest = rows.groupBy("file_path").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["file_path", "batch_id"], "left_semi").select(
        *SILVER_COLUMNS["system_indicators"]
    )


def ingest_new_system_files(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """Stream indicator and reporting-status exports into Silver.

    Reporting-status lines are appended line by line. Indicator files are
    cleaned whole: the returned table is the current indicator snapshot, each
    file cleaned from all of its lines landed so far. Both become the current
    Silver tables.
    """
    root = job_root(spark, "ingest_system_lines", source_dir, rebuild)
    status_path = f"{root}/{REPORTING_STATUS.silver_table}"
    status = start_line_ingest(
        stream_table(spark, source_dir, "system_lines", LINE_SCHEMA),
        reporting_status_rows,
        SILVER_COLUMNS[REPORTING_STATUS.silver_table],
        status_path,
        f"{root}/_checkpoint_status",
    )
    outputs = BatchOutputs(spark, f"{root}/indicators")
    indicators = (
        stream_table(spark, source_dir, "indicator_lines", LINE_SCHEMA)
        .writeStream.foreachBatch(indicator_batch_writer(outputs))
        .option("checkpointLocation", f"{root}/_checkpoint_indicators")
        .trigger(availableNow=True)
        .start()
    )
    status.awaitTermination()
    indicators.awaitTermination()
    publish_table(spark, "silver", REPORTING_STATUS.silver_table, status_path)
    return write_and_publish(spark, current_indicators(outputs), "silver", INDICATORS.silver_table)


# Arrival monitoring -------------------------------------------------------------


ARRIVAL_ROW_SCHEMA = "arrival_id bigint, file_path string, landed_date date, resend boolean"


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def arrivals_batch_writer(outputs: BatchOutputs):
    """foreachBatch function: keep first sightings of arrival ids, recount the days they touch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        attempt = outputs.new_attempt()
        entries = batch.dropDuplicates(["arrival_id"]).select(
            "arrival_id",
            "file_path",
            utc_date(F.col("landed_at")).alias("landed_date"),
            (F.col("channel") == "resend").alias("resend"),
        )
        seen = outputs.read("arrivals", ARRIVAL_ROW_SCHEMA, before=batch_id)
        new = entries.join(seen.select("arrival_id"), "arrival_id", "left_anti")
        outputs.write(new, "arrivals", batch_id, attempt)
        days = new.select("landed_date").distinct()
        all_rows = seen.drop("batch_id").unionByName(new)
        counts = (
            all_rows.join(days, "landed_date", "left_semi")
            .groupBy("landed_date")
            .agg(
                F.count(F.lit(1)).alias("deliveries"),
                F.countDistinct("file_path").alias("files"),
                F.count(F.when(F.col("resend"), 1)).alias("resends"),
            )
        )
        outputs.write(counts, "daily", batch_id, attempt)
        outputs.commit(batch_id, attempt)

    return apply


def daily_counts(outputs: BatchOutputs) -> DataFrame:
    """Per landing date, the counts of the most recent batch that touched it."""
    rows = outputs.read("daily", "landed_date date, deliveries bigint, files bigint, resends bigint")
    latest = Window.partitionBy("landed_date").orderBy(F.col("batch_id").desc())
    return (
        rows.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select("landed_date", "deliveries", "files", "resends")
    )


def arrivals_by_day(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """Streaming count of landed export files per UTC landing day."""
    root = job_root(spark, "arrivals", source_dir, rebuild)
    outputs = BatchOutputs(spark, f"{root}/arrivals")
    query = (
        stream_table(spark, source_dir, "file_arrivals", ARRIVAL_SCHEMA)
        .writeStream.foreachBatch(arrivals_batch_writer(outputs))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return daily_counts(outputs)
