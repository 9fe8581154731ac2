"""Keep Silver country coverage current by merging each delivered file.

The arrival log is read as a stream. For every micro-batch of deliveries, the
rows cleaned from each delivered coverage file are stored tagged with that
delivery; the current table keeps, per source file, only the rows of its
latest delivery (by landing time, then arrival id). A re-delivery therefore
replaces the file's earlier rows instead of adding to them. Applied deliveries
are recorded, and the stream checkpoint lets the job resume after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.plans.layouts import COUNTRY_COVERAGE
from amrlake.plans.silver import SILVER_COLUMNS, country_coverage_rows
from amrlake.sources.landing import ARRIVAL_SCHEMA, file_name, read_lines, stream_table
from amrlake.sources.storage import job_root, write_and_publish
from amrlake.streaming.batches import BatchOutputs

DELIVERY_SCHEMA = "arrival_id bigint, file_path string, landed_at timestamp"
COVERAGE_SCHEMA = (
    "file_path string, delivery struct<landed_at: timestamp, arrival_id: bigint>, year int, specimen string, "
    "infection_type string, country string, bcis_per_million double, isolates bigint, "
    "isolates_per_million double, isolates_with_ast bigint, ast_result double"
)


def merge_batch_writer(outputs: BatchOutputs, lines: DataFrame):
    """foreachBatch function: clean the files delivered in a batch and store them per delivery."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        attempt = outputs.new_attempt()
        delivered = batch.dropDuplicates(["arrival_id"]).select(
            "arrival_id", "file_path", "landed_at"
        )
        outputs.write(delivered, "applied_deliveries", batch_id, attempt)
        coverage = delivered.where(is_coverage_file(F.col("file_path")))
        latest = coverage.groupBy("file_path").agg(
            F.max(F.struct("landed_at", "arrival_id")).alias("delivery")
        )
        file_lines = lines.join(latest.select("file_path"), "file_path", "left_semi")
        rows = country_coverage_rows(file_lines).join(latest, "file_path")
        outputs.write(
            rows.select("file_path", "delivery", *SILVER_COLUMNS["coverage_maps"]),
            "coverage_rows",
            batch_id,
            attempt,
        )
        outputs.commit(batch_id, attempt)

    return apply


def is_coverage_file(path: F.Column) -> F.Column:
    return COUNTRY_COVERAGE.name_test(file_name(path))


def current_coverage(outputs: BatchOutputs) -> DataFrame:
    """Per source file, the rows of its latest applied delivery.

    A delivery that the log repeats in a later batch is stored again there; the rows of
    one batch count.
    """
    rows = outputs.read("coverage_rows", COVERAGE_SCHEMA).withColumn("applied", F.struct("delivery", "batch_id"))
    latest = rows.groupBy("file_path").agg(F.max("applied").alias("applied"))
    return rows.join(latest, ["file_path", "applied"], "left_semi").select(
        *SILVER_COLUMNS["coverage_maps"]
    )


def late_coverage(outputs: BatchOutputs, lines: DataFrame) -> DataFrame:
    """Rows of files that had no rows yet when their deliveries were applied, but have some now."""
    delivered = outputs.read("applied_deliveries", DELIVERY_SCHEMA).where(is_coverage_file(F.col("file_path")))
    merged = outputs.read("coverage_rows", COVERAGE_SCHEMA).select("file_path").distinct()
    waiting = delivered.select("file_path").distinct().join(merged, "file_path", "left_anti")
    rows = country_coverage_rows(lines.join(waiting, "file_path", "left_semi"))
    return rows.select(*SILVER_COLUMNS["coverage_maps"])


def upsert_silver_by_file(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """Merge every logged delivery of a coverage file into Silver, replacing earlier rows.

    The result becomes the current Silver table. A file may be logged before its lines land.
    """
    root = job_root(spark, "merge", source_dir, rebuild)
    outputs = BatchOutputs(spark, f"{root}/coverage")
    lines = read_lines(spark, source_dir, "coverage_lines")
    query = (
        stream_table(spark, source_dir, "file_arrivals", ARRIVAL_SCHEMA)
        .writeStream.foreachBatch(merge_batch_writer(outputs, lines))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    coverage = current_coverage(outputs).unionByName(late_coverage(outputs, lines))
    return write_and_publish(spark, coverage, "silver", "coverage_maps")
