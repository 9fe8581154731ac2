"""Analyses for choosing antibiotics: expected effect, cross-resistance and real changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.functions.blank import safe_ratio
from amrlake.operators.lookup import attach_value, lookup_key
from amrlake.plans.star import Star
from amrlake.plans.trends import network_rows, written

REPORTER = ["network", "infection_id"]
DRUG_BUG = ["pathogen_id", "antibiotic_id"]
# Fewest settings in which two antibiotics must both have a rate to be compared.
LEAST_SETTINGS = 3
# Means of equal rates differ by less than this; real rates don't.
SAME_RATE = 1e-9


def reporter_rates(star: Star, spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum and number of resistance rates per network, specimen, pathogen, antibiotic and year.

    The exports are read once and grouped by names; keys are looked up for the groups only.
    """
    names = {"specimen": "infection", "pathogen": "pathogen", "antibiotic": "antibiotic"}
    rows = network_rows(spark, source_dir, "pathogen_antibiotic_coverage")
    grouped = rows.groupBy("network", "year", *names).agg(
        F.sum("rate_median").alias("rates"), F.count("rate_median").alias("rated")
    )
    # Names without a rate or outside the window are members of their dimension too.
    grouped = written(grouped, "rates_by_reporter")
    for name in ("pathogen", "antibiotic"):
        star.__dict__[name] = star._members(name, grouped)
    keyed = star.windowed(grouped).where("antibiotic <> '' AND rated > 0")
    for name, attribute in names.items():
        keyed = lookup_key(keyed, getattr(star, attribute), name)
    # Specimens without a key are one group.
    keys = [*REPORTER, *DRUG_BUG, "year"]
    summed = keyed.where("pathogen_id IS NOT NULL").groupBy(*keys)
    return summed.agg(F.sum("rates").alias("rates"), F.sum("rated").alias("rated"))


def cross_resistance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of two antibiotics' resistance rates for a pathogen over networks, years and specimens.

    A setting has one row per antibiotic before pairs are formed, so their number depends
    on the antibiotics and not on the exports' rows.
    """
    star = Star.from_landing(spark, source_dir)
    rates = reporter_rates(star, spark, source_dir).withColumn("rate", F.col("rates") / F.col("rated"))
    rates = written(rates.drop("rates", "rated"), "rates_by_setting")
    other = rates.select(*(F.col(column).alias(f"other_{column}") for column in rates.columns))
    setting = [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in (*REPORTER, "year", "pathogen_id")]
    pairs = rates.join(other, [*setting, F.col("antibiotic_id") < F.col("other_antibiotic_id")])
    varies = [F.max(rate) - F.min(rate) > SAME_RATE for rate in ("rate", "other_rate")]
    # Unlike corr, this has no error for rates that are all the same.
    correlation = F.try_divide(F.covar_pop("rate", "other_rate"), F.stddev_pop("rate") * F.stddev_pop("other_rate"))
    found = (
        pairs.groupBy("pathogen_id", "antibiotic_id", "other_antibiotic_id")
        .agg(
            F.count("*").alias("settings"),
            F.when(varies[0] & varies[1], F.round(correlation, 9)).alias("correlation"),
            F.avg("rate").alias("first_mean"),
            F.avg("other_rate").alias("second_mean"),
        )
        .where(F.col("settings") >= LEAST_SETTINGS)
    )
    first = attach_value(attach_value(found, star.pathogen), star.antibiotic, "first_antibiotic")
    both = first.withColumnsRenamed({"antibiotic_id": "first_id", "other_antibiotic_id": "antibiotic_id"})
    return attach_value(both, star.antibiotic, "second_antibiotic").select(
        "pathogen_id",
        "pathogen",
        "first_id",
        "first_antibiotic",
        F.col("antibiotic_id").alias("second_id"),
        "second_antibiotic",
        "settings",
        "correlation",
        "first_mean",
        "second_mean",
    )


def decompose_resistance_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly change of resistance, split into that of steady reporters and that of who reports.

    A reporter's year counts for itself and as the year before the next one, so both years
    meet by grouping, without a join.
    """
    star = Star.from_landing(spark, source_dir)
    roles = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    spread = reporter_rates(star, spark, source_dir).select("*", roles)
    now, before = F.col("later") == 0, F.col("later") == 1
    sums = [
        F.sum(F.when(role, F.col(value))).alias(f"{value}_{name}")
        for name, role in (("now", now), ("before", before))
        for value in ("rates", "rated")
    ]
    spread = spread.withColumn("year", (F.col("year") + F.col("later")).cast("int"))
    reporters = spread.groupBy(*REPORTER, *DRUG_BUG, "year").agg(*sums)
    own_change = F.col("rates_now") / F.col("rated_now") - F.col("rates_before") / F.col("rated_before")
    changes = (
        reporters.groupBy(*DRUG_BUG, "year")
        .agg(
            (F.sum("rates_now") / F.sum("rated_now") - F.sum("rates_before") / F.sum("rated_before")).alias("change"),
            F.avg(own_change).alias("like_for_like"),
            F.count(own_change).alias("steady"),
            F.count_if(F.col("rated_before").isNull()).alias("joined"),
            F.count_if(F.col("rated_now").isNull()).alias("lost"),
        )
        .where("change IS NOT NULL")
    )
    return attach_value(attach_value(changes, star.pathogen), star.antibiotic).select(
        "pathogen_id",
        "pathogen",
        "antibiotic_id",
        "antibiotic",
        "year",
        F.round("change", 9).alias("change"),
        F.round("like_for_like", 9).alias("like_for_like"),
        F.round(F.col("change") - F.col("like_for_like"), 9).alias("reporting_effect"),
        "steady",
        "joined",
        "lost",
    )


def empiric_treatment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of infections that an antibiotic should treat while the pathogen is still unknown.

    Each pathogen counts by its isolates. ``known_share`` tells which part of all isolates
    belongs to pathogens whose resistance to the antibiotic is known.
    """
    star = Star.from_landing(spark, source_dir)
    place = ["year", "infection_id"]
    sums = [F.sum("rate_median").alias("rates"), F.count("rate_median").alias("rated")]
    rates = star.aggregate("fact_global_amr", [*place, *DRUG_BUG], *sums).where(
        "infection_id IS NOT NULL AND pathogen_id IS NOT NULL AND rated > 0"
    )
    volumes = star.aggregate("fact_global_pathogen", [*place, "pathogen_id"], F.sum("total_bcis").alias("volume"))
    # Pathogens without a key come as one row a name; together they are one group.
    volumes = volumes.where("infection_id IS NOT NULL").groupBy(*place, "pathogen_id").agg(F.sum("volume").alias("volume"))
    volumes = written(volumes.where("volume > 0"), "isolates_by_pathogen")
    totals = volumes.groupBy(*place).agg(F.sum("volume").alias("total"))
    treated = F.col("volume") * (1 - F.col("rates") / F.col("rated") / 100)
    expected = (
        rates.join(volumes, [*place, "pathogen_id"])
        .groupBy(*place, "antibiotic_id")
        .agg(F.sum(treated).alias("treated"), F.sum("volume").alias("known"), F.count("*").alias("pathogens"))
        .join(totals, place)
    )
    return attach_value(attach_value(expected, star.infection), star.antibiotic).select(
        "year",
        "infection_id",
        "specimen",
        "antibiotic_id",
        "antibiotic",
        safe_ratio(F.col("treated"), F.col("known")).alias("expected_coverage"),
        safe_ratio(F.col("known"), F.col("total")).alias("known_share"),
        "pathogens",
    )
