"""Corrected tables beside the cleaned ones: late resistance values and country spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrlake.operators.lookup import sized
from amrlake.plans.landing_log import landed_files
from amrlake.plans.silver import STATS_COLUMNS, pathogen_antibiotic_rows
from amrlake.plans.star import TABLE_COLUMNS, Star
from amrlake.sources.landing import file_name, name_year_after_last_underscore, path_folder, read_lines
from amrlake.sources.storage import new_run_root, overwrite_table, publish_tables, write_and_publish


GRAIN = ["network", "year", "specimen", "pathogen", "antibiotic"]
# Parts that rows are dealt to. Spark writes up to 200 parts without holding their rows in memory.
PARTS = 200


def with_age(rows: DataFrame) -> DataFrame:
    """Add each row's network, and its ``age``: the greatest one of a grain is its newest line.

    Rows are dealt out evenly. Grouping them by grain sorts a task's rows, which would
    otherwise be all lines of a large stored file.
    """
    name_year = name_year_after_last_underscore(file_name(F.col("file_path"))).alias("name_year")
    dealt = rows.hint("rebalance", PARTS, "file_path", "line_no")
    return dealt.withColumn("network", path_folder(F.col("file_path"), 3)).withColumn(
        "age", F.struct(name_year, "file_path", "line_no")
    )


def latest_corrections(rows: DataFrame) -> DataFrame:
    """One row per network and grain: that of the newest export, picked in one aggregation.

    ``rows`` are cleaned resistance rows with their file_path and line_no. Of several
    lines, the one from the file with the latest year in its name counts, then the last
    path, then the last line. Its values are taken as they are, NULLs included.
    """
    newest = with_age(rows).groupBy(*GRAIN).agg(
        F.max_by(F.struct(*STATS_COLUMNS, "file_path", "line_no"), "age").alias("kept"),
        (F.countDistinct("file_path", "line_no") - 1).alias("superseded"),
    )
    return newest.select(*GRAIN, "kept.*", "superseded")


def apply_late_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the resistance table with corrected values only; the cleaned table stays as it is."""
    rows = pathogen_antibiotic_rows(read_lines(spark, source_dir, "signal_lines"))
    return write_and_publish(spark, latest_corrections(rows), "silver", "pathogen_antibiotic_corrected")


def revisions(rows: DataFrame, first_landed: DataFrame) -> DataFrame:
    """All versions of each grain's values, with the period in which each one held.

    ``first_landed`` has file_path and first_landed_at; rows of other files are left out.
    At any moment the newest export known by then counts, so an older export that lands
    late begins no version, and neither does one that repeats the values. Rows are reduced
    to one per grain and landing moment before they are put in order.
    """
    known = with_age(rows).join(first_landed.select("file_path", "first_landed_at"), "file_path")
    state = F.struct("age", F.struct(*STATS_COLUMNS).alias("values"))
    moments = known.groupBy(*GRAIN, "first_landed_at").agg(F.max_by(state, "age").alias("state"))
    grain = Window.partitionBy(*GRAIN).orderBy("first_landed_at")
    so_far = grain.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = moments.withColumn("state", F.max_by("state", "state.age").over(so_far))
    begun = states.withColumn("before", F.lag("state.values").over(grain)).where(
        "before IS NULL OR NOT state.values <=> before"
    )
    return begun.select(
        *GRAIN,
        F.row_number().over(grain).cast("long").alias("version"),
        "state.values.*",
        "state.age.file_path",
        F.col("first_landed_at").alias("valid_from"),
        F.lead("first_landed_at").over(grain).alias("valid_to"),
    )


def track_resistance_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history of every resistance value, so that past figures can be traced."""
    rows = pathogen_antibiotic_rows(read_lines(spark, source_dir, "signal_lines"))
    history = revisions(rows, landed_files(spark, source_dir))
    return write_and_publish(spark, history, "silver", "pathogen_antibiotic_history")


def unified_names(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Map each country member to the most frequent spelling of its name.

    Names are the same if they are equal without spaces at both ends and in lower case.
    ``members`` has geography_id and country, ``rows`` one country per coverage row.
    """
    counts = rows.where("country IS NOT NULL").groupBy("country").agg(F.count("*").alias("rows"))
    counted = members.join(counts, "country").withColumn("_name", F.lower(F.trim("country")))
    # The least of (-rows, country): most rows first, then the first by code point.
    spelling = F.min(F.struct(-F.col("rows"), F.col("country"), F.col("geography_id")))
    groups = counted.groupBy("_name").agg(spelling.alias("_best"), F.count("*").alias("variants"))
    return counted.join(groups, "_name").select(
        "geography_id",
        "country",
        F.col("_best.geography_id").alias("unified_id"),
        F.col("_best.country").alias("unified_country"),
        "rows",
        "variants",
    )


def unify_country_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Give spelling variants of a country one key, in the dimension and in the coverage fact.

    The unified dimension and fact are written and published together; returns the map.
    """
    root = new_run_root(spark, "unified")

    def write(df: DataFrame, name: str) -> DataFrame:
        overwrite_table(df, f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    star = Star.from_landing(spark, source_dir)
    star.silver.coverage_maps = write(star.silver.coverage_maps, "coverage_maps")
    star.silver_is_computed = False
    unified = write(unified_names(star.dim_geography, star.silver.coverage_maps), "country_names")
    dimension = unified.where("geography_id = unified_id").select("geography_id", "country")
    write(dimension, "dim_geography_unified")
    new_keys = unified.select("geography_id", "unified_id")
    fact = star.fact_country_coverage.join(sized(star.geography, new_keys), "geography_id", "left")
    fact = fact.drop("geography_id").withColumnRenamed("unified_id", "geography_id")
    write(fact.select(*TABLE_COLUMNS["fact_country_coverage"]), "fact_country_coverage_unified")
    names = ("dim_geography_unified", "fact_country_coverage_unified")
    publish_tables(spark, [("gold", name, f"{root}/{name}") for name in names])
    return unified
