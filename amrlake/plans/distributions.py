"""Distributions of resistance rates, put together from the five-number summaries of many reports."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrlake.plans.silver import silver_rows
from amrlake.plans.star import WINDOW_END, WINDOW_START

SUMMARY = ["rate_min", "rate_q1", "rate_median", "rate_q3", "rate_max"]
COMBINATION = ["year", "specimen", "pathogen", "antibiotic"]
QUARTILES = {"pooled_q1": 0.25, "pooled_median": 0.5, "pooled_q3": 0.75}
# Shares of CTAs that differ by less are equal; sums of rounded numbers differ by less.
SAME_SHARE = 1e-9
# A quarter that lies closer together than this is taken as lying at its upper end.
LEAST_WIDTH = 1e-6


def _step(rate: Column, mass: Column, density: Column, ctas: Column, reports: int = 0, unusable: int = 0) -> Column:
    return F.struct(
        rate.alias("rate"),
        mass.cast("double").alias("mass"),
        density.cast("double").alias("density"),
        ctas.cast("long").alias("ctas"),
        F.lit(reports).alias("reports"),
        F.lit(unusable).alias("unusable"),
    )


def pooled_distribution(rows: DataFrame) -> DataFrame:
    """Pool the summaries of each year, specimen, pathogen and antibiotic, weighted by reporting CTAs.

    Between two neighbouring numbers of a summary lies a quarter of its CTAs, spread
    evenly, or at one point if both are equal. The share of CTAs up to a rate is thus a
    broken line: each summary adds to its slope where a quarter begins and takes it back
    where the quarter ends. These changes are summed by rate first, so a combination is
    as large as its number of different rates, however many reports it has.

    Summaries with a missing or falling number, or without CTAs, are only counted;
    combinations that have no others are left out.
    """
    zero, ctas = F.lit(0), F.col("ctas_reported_bcis")
    rising = reduce(and_, (F.col(low) <= F.col(high) for low, high in pairwise(SUMMARY)))
    steps = [_step(F.col(SUMMARY[0]), zero, zero, ctas, reports=1)]
    for low, high in pairwise(map(F.col, SUMMARY)):
        wide = high - low >= LEAST_WIDTH
        density = F.when(wide, ctas / 4 / (high - low)).otherwise(0)
        steps += [_step(low, zero, density, zero), _step(high, F.when(wide, 0).otherwise(ctas / 4), -density, zero)]
    counted = F.array(_step(F.lit(None).cast("double"), zero, zero, zero, unusable=1))
    spread = rows.select(*COMBINATION, F.explode(F.when(rising & (ctas > 0), F.array(*steps)).otherwise(counted)).alias("step"))
    sums = [F.sum(name).alias(name) for name in ("mass", "density", "ctas", "reports", "unusable")]
    points = spread.select(*COMBINATION, "step.*").groupBy(*COMBINATION, "rate").agg(*sums)

    whole = Window.partitionBy(*COMBINATION)
    so_far = whole.orderBy("rate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.sum(value).over(so_far) for value in (F.col("mass"), F.col("density"), F.col("density") * F.col("rate"))]
    total = F.sum("ctas").over(whole)
    line = points.withColumn("upto", (running[0] + F.col("rate") * running[1] - F.coalesce(running[2], zero)) / total)
    line = line.withColumn("under", F.col("upto") - F.col("mass") / total)
    ends = []
    for name, share in QUARTILES.items():
        short = F.col("upto") < share - SAME_SHARE
        ends.append(F.max(F.when(short, F.struct("rate", "upto"))).alias(f"{name}_from"))
        ends.append(F.min(F.when(~short, F.struct("rate", "under"))).alias(f"{name}_to"))
    pooled = line.groupBy(*COMBINATION).agg(
        F.min("rate").alias("pooled_min"), F.max("rate").alias("pooled_max"), *sums[2:], *ends
    )
    return pooled.where("reports > 0").select(
        *COMBINATION,
        "pooled_min",
        *(_rate_at(share, F.col(f"{name}_from"), F.col(f"{name}_to")).alias(name) for name, share in QUARTILES.items()),
        "pooled_max",
        "ctas",
        "reports",
        "unusable",
    )


def _rate_at(share: float, start: Column, end: Column) -> Column:
    """Smallest rate with this share up to it, which is passed between two points of the line."""
    part = (share - start["upto"]) / (end["under"] - start["upto"])
    passed = end["under"] > share + SAME_SHARE
    return F.when(start.isNotNull() & passed, start["rate"] + part * (end["rate"] - start["rate"])).otherwise(end["rate"])


def pooled_resistance_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Worldwide distribution of resistance rates per year, specimen, pathogen and antibiotic."""
    rows = silver_rows(spark, source_dir, "pathogen_antibiotic_coverage")
    return pooled_distribution(rows.where(F.col("year").between(WINDOW_START, WINDOW_END)))
