"""All measures for every selection that a dashboard's filters can make.

A fact is first summed by its finest keys, a small table; its cube then gives every
coarser selection from these sums, and the measures are computed from the sums of the
selection, never from finer measures. Key 0 stands for "not selected", so that facts with
different keys meet in plain joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.functions.blank import blank_difference, safe_ratio
from amrlake.operators.lookup import attach_value
from amrlake.plans.measures import attach_scalar, capacity_aggregate, finish_measures, implementation_aggregate
from amrlake.plans.star import Star

# Selections of a fact that are still sent to every executor.
BROADCAST_SELECTIONS = 500_000
ALL = 0


def selections(star: Star, fact: str, keys: list[str], **sums: Column) -> DataFrame:
    """Sums of a fact for each selection of ``keys``; an unselected key is 0.

    Rows without a member count only where that key is not selected.
    """
    finest = star.aggregate(fact, keys, *(column.alias(name) for name, column in sums.items()))
    cube = finest.cube(*keys).agg(
        *(F.sum(name).alias(name) for name in sums), *(F.grouping(key).alias(f"_{key}") for key in keys)
    )
    selected = [F.when(F.col(f"_{key}") == 1, ALL).otherwise(F.col(key)).alias(key) for key in keys]
    return cube.select(*selected, *sums).dropna(subset=keys)


def measure_selections(star: Star) -> DataFrame:
    """Every measure for each year, specimen and country, or year, specimen, pathogen and antibiotic, totals included."""
    coverage = selections(
        star,
        "fact_country_coverage",
        ["year", "infection_id", "geography_id"],
        tested=F.sum("isolates_with_ast"),
        isolates=F.sum("isolates"),
        densities=F.sum("bcis_per_million"),
        dense=F.count("bcis_per_million"),
    )
    resistance_keys = ["year", "infection_id", "pathogen_id", "antibiotic_id"]
    sums = selections(star, "fact_global_amr", resistance_keys, rates=F.sum("rate_median"), rated=F.count("rate_median"))
    resistance = sums.select(*resistance_keys, safe_ratio(F.col("rates"), F.col("rated")).alias("resistance_mean"))
    # A year is compared with the one before, the whole window with its last year but one.
    before = resistance.where(F.col("year") != ALL).withColumnRenamed("resistance_mean", "prior_mean")
    prior = before.withColumn("year", F.col("year") + 1).unionByName(
        before.where(F.col("year") == star.end - 1).withColumn("year", F.lit(ALL))
    )
    by_year = capacity_aggregate(star, ["year"])
    capacity = by_year.unionByName(capacity_aggregate(star, []).withColumn("year", F.lit(ALL)))

    # Keys are 1..n, so all selections are counted out without a join.
    none = F.lit(ALL).cast("long")
    upto = lambda n: F.explode(F.sequence(none, F.lit(n).cast("long")))
    countries = star.dim_geography.select("geography_id", none.alias("pathogen_id"), none.alias("antibiotic_id"))
    drugs = star.spark.range(star.pathogen.members + 1).select(
        none.alias("geography_id"), F.col("id").alias("pathogen_id"), upto(star.antibiotic.members).alias("antibiotic_id")
    )
    rows = countries.unionByName(drugs).withColumn("infection_id", upto(star.infection.members))
    years = F.array(F.lit(ALL), *(F.lit(year) for year in range(star.start, star.end + 1)))
    rows = rows.withColumn("year", F.explode(years))

    count = (star.end - star.start + 2) * (star.infection.members + 1)
    count *= (star.pathogen.members + 1) * (star.antibiotic.members + 1)
    small = F.broadcast if count <= BROADCAST_SELECTIONS else lambda df: df
    df = (
        rows.join(coverage, ["year", "infection_id", "geography_id"], "left")
        .join(small(resistance), resistance_keys, "left")
        .join(small(prior), resistance_keys, "left")
        .join(F.broadcast(capacity), "year", "left")
    )
    df = df.withColumns(
        {
            "ast_completeness": safe_ratio(F.col("tested"), F.col("isolates")),
            "testing_density": safe_ratio(F.col("densities"), F.col("dense")),
            "resistance_yoy": F.round(blank_difference(F.col("resistance_mean"), F.col("prior_mean")), 9),
        }
    )
    df = finish_measures(attach_scalar(df, implementation_aggregate(star.fact_current_indicators)))
    for dimension in (star.infection, star.geography, star.pathogen, star.antibiotic):
        df = attach_value(df, dimension)
    return df.select(
        F.nullif(F.col("year"), F.lit(ALL)).alias("year"),
        "specimen",
        "country",
        "pathogen",
        "antibiotic",
        "active_reporting",
        "ast_completeness",
        "testing_density",
        "implementation_score",
        "reliability_score",
        "resistance_mean",
        "strict_trend",
        "resistance_yoy",
        "flagged",
    )


def measure_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every measure for every selection of year, specimen and either country or pathogen and antibiotic."""
    return measure_selections(Star.from_landing(spark, source_dir))
