"""The ten reporting measures, evaluated at any grain as one DataFrame plan.

Facts live at different grains: country coverage has year, country and
specimen; the resistance fact has year, specimen, pathogen and antibiotic;
system capacity has only year, and the indicator snapshot has nothing. Joining
facts row to row would multiply rows, so each fact is aggregated on its own by
the keys it carries, and the small aggregates are joined afterwards. A fact
without a requested key repeats its coarser value (for example the yearly
resistance mean on every country of that year).

Measures (ratios are fractions):

* active_reporting  = sum(reporting_any_bci) / sum(enrolled_ctas)       (capacity)
* ast_completeness  = sum(isolates_with_ast) / sum(isolates)            (coverage)
* ast_check         = the same formula, kept as a diagnostic
* testing_density   = mean(bcis_per_million)                            (coverage)
* implementation_score = sum(percentage where status is available) / 100 (indicators)
* resistance_mean   = mean(rate_median)                                 (resistance)
* reliability_score = 100 * (0.4*S + 0.4*A + 0.2*min(D/500, 1))
* strict_trend      = resistance_mean where reliability_score >= 40
* resistance_yoy    = resistance_mean(y) - resistance_mean(y - 1)
* surveillance gap  = density < 50 and completeness < 0.5
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake.functions.blank import (
    blank_difference,
    gap_colour,
    gap_flag,
    mask_below,
    reliability_score,
    safe_ratio,
)
from amrlake.operators.lookup import attach_value, slice_by
from amrlake.plans.star import Star


def attach_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row, as one scalar subquery.

    The aggregate is computed once and its value is inlined into each row, so
    no join (and no cross product) is planned.
    """
    packed = scalar.select(F.struct(*scalar.columns).alias("_scalar")).scalar()
    return df.withColumns({c: packed.getField(c) for c in scalar.columns})


# Aggregates per fact ---------------------------------------------------------


def coverage_aggregate(star: Star, keys: list[str], *more: Column) -> DataFrame:
    """A (ast_completeness), D (testing_density) and ``more`` over coverage rows, by ``keys``."""
    return star.aggregate(
        "fact_country_coverage",
        keys,
        safe_ratio(F.sum("isolates_with_ast"), F.sum("isolates")).alias("ast_completeness"),
        F.avg("bcis_per_million").alias("testing_density"),
        *more,
    )


def capacity_aggregate(star: Star, keys: list[str]) -> DataFrame:
    return star.fact_system_capacity.groupBy(*keys).agg(
        safe_ratio(F.sum("reporting_any_bci"), F.sum("enrolled_ctas")).alias("active_reporting")
    )


def resistance_aggregate(star: Star, keys: list[str], *more: Column) -> DataFrame:
    return star.aggregate("fact_global_amr", keys, F.avg("rate_median").alias("resistance_mean"), *more)


def implementation_aggregate(indicators: DataFrame) -> DataFrame:
    """One row: implementation_score and its per-indicator normalised form."""
    available = F.lower(F.col("status")) == "available"
    summed = F.sum(F.when(available, F.col("percentage")))
    indicators_n = F.countDistinct("indicator")
    return indicators.agg(
        (summed / F.lit(100.0)).alias("implementation_score"),
        F.try_divide(summed, indicators_n * F.lit(100.0)).alias(
            "implementation_score_normalized"
        ),
    )


# Yearly measures -------------------------------------------------------------


def yearly_measures(star: Star, normalize: bool = False) -> DataFrame:
    """Every measure per year of the window, years without data included."""
    years = star.dim_year
    coverage = coverage_aggregate(star, ["year"])
    capacity = capacity_aggregate(star, ["year"])
    resistance = resistance_aggregate(star, ["year"])
    # Joined on its own year as it is, so that Spark sees one row a year and drops the
    # join, and the scan behind it, from queries that do not use the column.
    prior = resistance.select(
        F.col("year").alias("prior_year"), F.col("resistance_mean").alias("prior_resistance_mean")
    )
    implementation = implementation_aggregate(star.fact_current_indicators)

    df = (
        years.join(coverage, "year", "left")
        .join(capacity, "year", "left")
        .join(resistance, "year", "left")
        .join(prior, F.col("year") - 1 == F.col("prior_year"), "left")
        .drop("prior_year")
    )
    df = attach_scalar(df, implementation)
    return finish_measures(df, normalize).withColumns(
        {
            "resistance_yoy": blank_difference(
                F.col("resistance_mean"), F.col("prior_resistance_mean")
            ),
            "resistance_yoy_strict": F.col("resistance_mean") - F.col("prior_resistance_mean"),
        }
    )


def finish_measures(df: DataFrame, normalize: bool = False) -> DataFrame:
    """Derived measures from the aggregated columns of one grain."""
    score_input = "implementation_score_normalized" if normalize else "implementation_score"
    score = reliability_score(F.col(score_input), F.col("ast_completeness"), F.col("testing_density"))
    df = df.withColumn("reliability_score", score)
    flagged = gap_flag(F.col("testing_density"), F.col("ast_completeness"))
    derived = {"flagged": flagged, "colour": gap_colour(flagged)}
    if "resistance_mean" in df.columns:
        derived["strict_trend"] = mask_below(F.col("resistance_mean"), F.col("reliability_score"))
    return df.withColumns(derived)


def grand_total(star: Star) -> DataFrame:
    """All measures over every window row as one row, recomputed from the facts."""
    coverage = coverage_aggregate(star, [])
    capacity = capacity_aggregate(star, [])
    prior_rate = F.when(F.col("year") == star.end - 1, F.col("rate_median"))
    resistance = star.fact("fact_global_amr", ()).agg(
        F.avg("rate_median").alias("resistance_mean"), F.avg(prior_rate).alias("prior_resistance_mean")
    )
    implementation = implementation_aggregate(star.fact_current_indicators)
    df = coverage
    for part in (capacity, resistance, implementation):
        df = attach_scalar(df, part)
    df = finish_measures(df)
    return df.select(
        "active_reporting",
        "ast_completeness",
        "testing_density",
        "implementation_score",
        "reliability_score",
        "resistance_mean",
        "strict_trend",
        blank_difference(F.col("resistance_mean"), F.col("prior_resistance_mean")).alias(
            "resistance_yoy"
        ),
        "flagged",
    )


def country_year_roster(star: Star) -> DataFrame:
    """Every geography member with every window year (a generator, not a join)."""
    return star.dim_geography.withColumn(
        "year", F.explode(F.sequence(F.lit(star.start), F.lit(star.end)))
    ).select("geography_id", "country", "year")


def country_year_measures(star: Star) -> DataFrame:
    """Every measure per country and year; country-less facts repeat their yearly value."""
    return measure_table(star, ("geography_id", "year")).select(
        "geography_id",
        "country",
        "year",
        "active_reporting",
        "ast_completeness",
        "testing_density",
        "reliability_score",
        "resistance_mean",
        "strict_trend",
        "flagged",
    )


def yearly_reliability(star: Star) -> DataFrame:
    """year -> reliability_score, a table of at most one row per window year."""
    return yearly_measures(star).select("year", "reliability_score")


def with_year_reliability(df: DataFrame, star: Star) -> DataFrame:
    scores = yearly_reliability(star)
    return df.join(F.broadcast(scores), "year", "left").withColumn(
        "strict_trend", mask_below(F.col("resistance_mean"), F.col("reliability_score"))
    )


# Key columns of the facts that measures aggregate.
COVERAGE_KEYS = ("year", "geography_id", "infection_id")
RESISTANCE_KEYS = ("year", "infection_id", "pathogen_id", "antibiotic_id")
CAPACITY_KEYS = ("year",)


def _sliced(star: Star, aggregate: Callable, own: tuple[str, ...], by: tuple[str, ...], slices: dict[str, str]) -> DataFrame:
    """Aggregate one fact by those keys of ``by`` that it has, for the sliced members only.

    Sliced keys are grouped too, so that the slice picks from the few grouped rows.
    """
    applied = {key: member for key, member in slices.items() if key in own}
    df = aggregate(star, [key for key in dict.fromkeys((*by, *applied)) if key in own])
    for key, member in applied.items():
        df = slice_by(df, star.dimension(key), F.col(star.dimension(key).value_col) == member)
    return df.drop(*(key for key in applied if key not in by))


def measure_table(star: Star, by: tuple[str, ...] = ("year",), slices: dict[str, str] | None = None) -> DataFrame:
    """Every measure in total or by any selection of key columns.

    ``by`` names ``year`` and any of ``geography_id``, ``infection_id``, ``pathogen_id``
    and ``antibiotic_id``. ``slices`` keeps one member of a dimension, by
    key column and name, for example ``{"infection_id": "BLOOD"}``. Both reach every fact
    that has the key; a fact without it stays whole and repeats its coarser value.
    Every combination of window years and members appears, with or without data.
    """
    slices = slices or {}
    members = [key for key in by if key != "year"]
    known = {*COVERAGE_KEYS, *RESISTANCE_KEYS}
    if not {*by, *slices} <= known or "year" in slices:
        raise ValueError(f"no measures by {by!r} for {slices!r}")
    if not members and not slices:
        return yearly_measures(star) if by else grand_total(star)
    parts = [
        (_sliced(star, aggregate, own, by, slices), [key for key in by if key in own])
        for aggregate, own in (
            (coverage_aggregate, COVERAGE_KEYS),
            (resistance_aggregate, RESISTANCE_KEYS),
            (capacity_aggregate, CAPACITY_KEYS),
        )
    ]
    implementation = implementation_aggregate(star.fact_current_indicators)
    if members:
        df = None
        for key in members:
            dim = star.dimension(key)
            if df is None:
                df = dim.df
            else:
                # Keys are 1..n, so all members of a further dimension need no join.
                more = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(max(dim.members, 1)).cast("long")))
                df = attach_value(df.withColumn(key, more), dim)
            df = df.where(F.col(dim.value_col) == slices[key]) if key in slices else df.where(F.col(dim.value_col).isNotNull())
        df = df.withColumn("year", F.explode(F.sequence(F.lit(star.start), F.lit(star.end)))) if "year" in by else df
        df = attach_scalar(df, implementation)
    else:
        df = attach_scalar(star.dim_year, implementation) if by else implementation
    for part, keys in parts:
        # A table by year has one row for each year of the window.
        part = F.broadcast(part) if keys == ["year"] else part
        df = df.join(part, keys, "left") if keys else attach_scalar(df, part)
    return finish_measures(df)
