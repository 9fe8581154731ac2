"""Announce a network's data year once all of its exports have landed.

The arrival log is read as a stream. Every batch keeps the first landing of each
export it names; a year whose six exports are all known is announced in the batch
that completes it, and never again. Entries may come in any order and repeatedly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.plans.landing_log import export_of
from amrlake.plans.layouts import COUNTRY_COVERAGE, PATHOGEN_ANTIBIOTIC, PATHOGEN_INFECTION
from amrlake.sources.landing import (
    ARRIVAL_SCHEMA,
    file_name,
    name_specimen,
    name_year_after_last_underscore,
    path_folder,
    stream_table,
)
from amrlake.sources.storage import job_root
from amrlake.streaming.batches import BatchOutputs

# What a complete year consists of: coverage of four specimens, and two exports on pathogens.
PARTS = ["BLOOD", "STOOL", "URINE", "UROGENITAL", PATHOGEN_ANTIBIOTIC.export, PATHOGEN_INFECTION.export]
SIGHTING_SCHEMA = "network string, year int, part string, landed_at timestamp"
ANNOUNCEMENT_SCHEMA = "network string, year int, complete_at timestamp"


def first_landings(arrivals: DataFrame) -> DataFrame:
    """First landing of each part of a network's year; other files are left out."""
    name = file_name(F.col("file_path"))
    exports = [export_of(layout.table, name) for layout in (COUNTRY_COVERAGE, PATHOGEN_ANTIBIOTIC, PATHOGEN_INFECTION)]
    export = F.coalesce(*exports)
    parts = arrivals.where(F.col("file_path").endswith(".csv")).select(
        path_folder(F.col("file_path"), 3).alias("network"),
        name_year_after_last_underscore(name).alias("year"),
        F.when(export == COUNTRY_COVERAGE.export, name_specimen(name)).otherwise(export).alias("part"),
        "landed_at",
    )
    known = parts.where(F.col("part").isin(PARTS)).dropna(subset=["network", "year"])
    return known.groupBy("network", "year", "part").agg(F.min("landed_at").alias("landed_at"))


def year_states(sightings: DataFrame) -> DataFrame:
    """Per network and year: parts landed, when the last of them first landed, and what is missing."""
    first = sightings.groupBy("network", "year", "part").agg(F.min("landed_at").alias("landed_at"))
    years = first.groupBy("network", "year").agg(
        F.count("*").alias("landed"), F.max("landed_at").alias("last"), F.collect_set("part").alias("parts")
    )
    missing = F.array_except(F.array(*map(F.lit, PARTS)), "parts")
    complete = F.when(F.size(missing) == 0, F.col("last")).alias("complete_at")
    return years.select("network", "year", "landed", complete, F.array_join(missing, ",").alias("missing"))


def announcement_writer(outputs: BatchOutputs):
    """foreachBatch function: store new landings and announce the years that they complete."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        attempt = outputs.new_attempt()
        outputs.write(first_landings(batch), "sightings", batch_id, attempt)
        path = f"{outputs.root}/sightings/batch_id={batch_id}/attempt={attempt}"
        new = batch.sparkSession.read.schema(SIGHTING_SCHEMA).parquet(path)
        touched = new.select("network", "year").distinct()
        seen = outputs.read("sightings", SIGHTING_SCHEMA, before=batch_id).drop("batch_id")
        states = year_states(seen.unionByName(new).join(touched, ["network", "year"], "left_semi"))
        told = outputs.read("announcements", ANNOUNCEMENT_SCHEMA, before=batch_id)
        complete = states.where("complete_at IS NOT NULL").join(told, ["network", "year"], "left_anti")
        outputs.write(complete.select("network", "year", "complete_at"), "announcements", batch_id, attempt)
        outputs.commit(batch_id, attempt)

    return apply


def announcements(outputs: BatchOutputs) -> DataFrame:
    """Every announced year once, with the batch that announced it."""
    return outputs.read("announcements", ANNOUNCEMENT_SCHEMA)


def completeness_outputs(spark: SparkSession, source_dir: str, rebuild: bool = False) -> BatchOutputs:
    return BatchOutputs(spark, f"{job_root(spark, 'completeness', source_dir, rebuild)}/years")


def announce_complete_years(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """Announce newly completed years, and return the state of every network's year."""
    outputs = completeness_outputs(spark, source_dir, rebuild)
    query = (
        stream_table(spark, source_dir, "file_arrivals", ARRIVAL_SCHEMA)
        .writeStream.foreachBatch(announcement_writer(outputs))
        .option("checkpointLocation", f"{outputs.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return year_states(outputs.read("sightings", SIGHTING_SCHEMA))
