"""Reporting queries over the star schema: measures by grain, report pages and
distribution summaries.

Each public function takes ``(spark, source_dir)``, builds the star schema from
the landing zone under ``source_dir`` and returns a DataFrame. The measure
logic itself lives in :mod:`amrlake.plans.measures` and works on any
:class:`~amrlake.plans.star.Star`, including Gold tables read back with
:class:`~amrlake.plans.star.WrittenStar`.

Rosters (every member crossed with every window year) are generated with
``explode(sequence(...))`` on the dimension, which grows linearly with the
dimension and never joins two large tables. Aggregates are computed per fact
first and joined afterwards; the per-year and one-row tables they are joined
with have a size bounded by the window, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrlake.functions.blank import safe_ratio
from amrlake.functions.parsing import infection_type
from amrlake.operators.lookup import attach_value, sized
from amrlake.plans import measures as M
from amrlake.plans.silver import reporting_status_rows
from amrlake.plans.star import WINDOW_END, WINDOW_START, Star
from amrlake.sources.landing import path_folder, read_lines

# Relative accuracy parameter of the quantile sketches (rank error <= n / accuracy).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Rows returned by the top-k reports.
TOP_K = 10
# Share of AST-tested isolates a country-year needs to leave the blind-spot list.
BLIND_SPOT_COMPLETENESS = 0.8
# Specimen codes every country is expected to report.
EXPECTED_SPECIMENS = ("BLOOD", "STOOL", "URINE", "UROGENITAL")


def _star(spark: SparkSession, source_dir: str | Star, start: int = WINDOW_START, end: int = WINDOW_END) -> Star:
    """The star schema over a landing folder; a schema that exists already is taken as it is."""
    if isinstance(source_dir, Star):
        return source_dir
    return Star.from_landing(spark, source_dir, start, end)


def _years(star: Star) -> F.Column:
    return F.explode(F.sequence(F.lit(star.start), F.lit(star.end)))


def _ranked(df: DataFrame, order: list, k: int = TOP_K) -> DataFrame:
    """The first k rows by ``order`` with rank 1..k (top-k per partition, then merged)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# Measures by year ------------------------------------------------------------


def active_reporting_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of enrolled CTAs reporting any blood culture isolate, per window year."""
    return M.yearly_measures(_star(spark, source_dir)).select("year", "active_reporting")


def ast_completeness_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of isolates with susceptibility testing, per window year."""
    return M.yearly_measures(_star(spark, source_dir)).select("year", "ast_completeness")


def resistance_mean_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted mean of median resistance rates, per window year."""
    return M.yearly_measures(_star(spark, source_dir)).select("year", "resistance_mean")


def reliability_score_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data reliability score (0-100 nominal), per window year."""
    return M.yearly_measures(_star(spark, source_dir)).select("year", "reliability_score")


def strict_trend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resistance mean per year, hidden where the reliability score is below 40."""
    return M.yearly_measures(_star(spark, source_dir)).select("year", "strict_trend")


def resistance_yoy_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of the resistance mean against the previous calendar year."""
    return M.yearly_measures(_star(spark, source_dir)).select(
        "year", "resistance_yoy", "resistance_yoy_strict"
    )


def implementation_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summed share of CTAs where each surveillance indicator is available."""
    star = _star(spark, source_dir)
    return M.implementation_aggregate(star.fact_current_indicators)


def measure_grand_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures over the whole window as one row."""
    return M.grand_total(_star(spark, source_dir))


def measure_table_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every measure for each country and window year."""
    return M.country_year_measures(_star(spark, source_dir))


def measures_for_specimen(spark: SparkSession, source_dir: str, specimen: str = "BLOOD") -> DataFrame:
    """Yearly measures with specimen-carrying facts sliced to one specimen code."""
    return M.measure_table(_star(spark, source_dir), ("year",), {"infection_id": specimen}).select(
        "year",
        "ast_completeness",
        "testing_density",
        "resistance_mean",
        "active_reporting",
        "reliability_score",
        "strict_trend",
    )


def testing_density_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean BCIs per million per country and window year, empty country-years included."""
    star = _star(spark, source_dir)
    coverage = M.coverage_aggregate(star, ["geography_id", "year"])
    roster = M.country_year_roster(star)
    return roster.join(coverage, ["geography_id", "year"], "left").select(
        "geography_id", "country", "year", "testing_density"
    )


def surveillance_gap_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries whose testing density and AST completeness are both too low."""
    return M.measure_table(_star(spark, source_dir), ("geography_id",)).select(
        "geography_id", "country", "testing_density", "ast_completeness", "flagged", "colour"
    )


def ast_check_by_specimen_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnostic AST completeness for each specimen code and window year."""
    star = _star(spark, source_dir)
    agg = M.coverage_aggregate(star, ["infection_id", "year"])
    roster = star.dim_infection.withColumn("year", _years(star))
    return roster.join(agg, ["infection_id", "year"], "left").select(
        "infection_id", "specimen", "year", F.col("ast_completeness").alias("ast_check")
    )


def coverage_by_specimen_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """AST completeness, testing density and reporting countries per specimen and year."""
    star = _star(spark, source_dir)
    agg = M.coverage_aggregate(
        star, ["infection_id", "year"], F.countDistinct("geography_id").alias("countries")
    )
    roster = star.dim_infection.withColumn("year", _years(star))
    return roster.join(agg, ["infection_id", "year"], "left").select(
        "infection_id",
        "specimen",
        infection_type(F.col("specimen")).alias("infection_type"),
        "year",
        "ast_completeness",
        "testing_density",
        F.coalesce(F.col("countries"), F.lit(0)).cast("long").alias("countries"),
    )


# Report pages ----------------------------------------------------------------


def report_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overview page: testing density and active reporting share per year."""
    return M.yearly_measures(_star(spark, source_dir)).select(
        "year", "testing_density", "active_reporting"
    )


def report_dual_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship page: resistance mean, reliability score and masked trend per year."""
    return M.yearly_measures(_star(spark, source_dir)).select(
        "year", "resistance_mean", "reliability_score", "strict_trend"
    )


def report_gap_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap map page: per country density, completeness, reliability and the gap flag."""
    return M.measure_table(_star(spark, source_dir), ("geography_id",)).select(
        "geography_id",
        "country",
        "testing_density",
        "ast_completeness",
        "reliability_score",
        "flagged",
        "colour",
    )


FUNNEL_STAGES = ("total_ctas", "enrolled_ctas", "reporting_any_bci", "reporting_80_ast")


def report_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporting funnel per year with each stage's share of the previous stage."""
    star = _star(spark, source_dir)
    sums = star.fact_system_capacity.groupBy("year").agg(
        *[F.sum(stage).alias(stage) for stage in FUNNEL_STAGES]
    )
    per_year = star.dim_year.join(F.broadcast(sums), "year", "left")
    stages = []
    for number, stage in enumerate(FUNNEL_STAGES, start=1):
        previous = F.lit(None) if number == 1 else safe_ratio(F.col(stage), F.col(FUNNEL_STAGES[number - 2]))
        stages.append(
            F.struct(
                F.lit(number).alias("stage_no"),
                F.lit(stage).alias("stage"),
                F.col(stage).cast("long").alias("cta_count"),
                previous.cast("double").alias("share_of_previous"),
            )
        )
    return per_year.select("year", F.inline(F.array(*stages)))


def report_blind_spots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster country-years whose AST completeness is missing or below 0.8."""
    star = _star(spark, source_dir)
    agg = M.coverage_aggregate(star, ["geography_id", "year"]).drop("testing_density")
    roster = M.country_year_roster(star)
    joined = roster.join(agg, ["geography_id", "year"], "left")
    low = F.col("ast_completeness").isNull() | (F.col("ast_completeness") < BLIND_SPOT_COMPLETENESS)
    return joined.where(low).select("geography_id", "country", "year", "ast_completeness")


def report_pathogen_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 pathogens by total blood culture isolates in the window."""
    star = _star(spark, source_dir)
    totals = (
        star.fact("fact_global_pathogen", ("pathogen_id",)).where(F.col("pathogen_id").isNotNull())
        .groupBy("pathogen_id")
        .agg(F.sum("total_bcis").alias("total_bcis"))
    )
    named = attach_value(totals, star.pathogen)
    ranked = _ranked(named, [F.col("total_bcis").desc_nulls_last(), F.col("pathogen").asc()])
    return ranked.select("rank", "pathogen_id", "pathogen", "total_bcis")


def report_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pathogen by antibiotic matrix of mean median resistance.

    One row a pathogen; ``resistance`` maps each antibiotic it was tested against to the
    mean, so the matrix may have any number of antibiotics.
    """
    cells = pathogen_antibiotic_resistance(spark, source_dir).where(F.col("resistance_mean").isNotNull())
    cell = F.when(F.col("antibiotic").isNotNull(), F.struct("antibiotic", "resistance_mean"))
    return cells.groupBy("pathogen_id", "pathogen").agg(
        F.map_from_entries(F.array_sort(F.collect_list(cell))).alias("resistance")
    )


# Pathogen and antibiotic views ----------------------------------------------


def pathogen_antibiotic_resistance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long form of the heatmap: mean median resistance per pathogen and antibiotic."""
    star = _star(spark, source_dir)
    agg = M.resistance_aggregate(star, ["pathogen_id", "antibiotic_id"], F.count(F.lit(1)).alias("rows"))
    named = attach_value(attach_value(agg, star.pathogen), star.antibiotic)
    return named.select(
        "pathogen_id", "pathogen", "antibiotic_id", "antibiotic", "resistance_mean", "rows"
    )


def _member_trend(star: Star, key: str) -> DataFrame:
    agg = M.resistance_aggregate(star, [key, "year"])
    dim = star.dimension(key)
    roster = dim.df.withColumn("year", _years(star))
    trend = M.with_year_reliability(roster.join(agg, [key, "year"], "left"), star)
    return trend.select(key, dim.value_col, "year", "resistance_mean", "reliability_score", "strict_trend")


def antibiotic_strict_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resistance trend per antibiotic and year, masked in unreliable years."""
    return _member_trend(_star(spark, source_dir), "antibiotic_id")


def pathogen_strict_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resistance trend per pathogen and year, masked in unreliable years."""
    return _member_trend(_star(spark, source_dir), "pathogen_id")


def pathogen_specimen_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Isolate volume and reporting CTAs per pathogen and specimen over the window."""
    star = _star(spark, source_dir)
    agg = star.fact_global_pathogen.groupBy("pathogen_id", "infection_id").agg(
        F.sum("total_bcis").alias("total_bcis"),
        F.sum("total_bcis_ast").alias("total_bcis_ast"),
        F.sum("ctas_reported_bcis").alias("ctas_reported_bcis"),
    )
    named = attach_value(attach_value(agg, star.pathogen), star.infection)
    return named.select(
        "pathogen_id",
        "pathogen",
        "infection_id",
        "specimen",
        "total_bcis",
        "total_bcis_ast",
        "ctas_reported_bcis",
        safe_ratio(F.col("total_bcis_ast"), F.col("total_bcis")).alias("ast_share"),
    )


def top_antibiotics_by_resistance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 antibiotics with the highest mean median resistance over the window."""
    star = _star(spark, source_dir)
    agg = M.resistance_aggregate(star, ["antibiotic_id"], F.count(F.lit(1)).alias("rows"))
    named = attach_value(agg.where(F.col("resistance_mean").isNotNull()), star.antibiotic)
    ranked = _ranked(named, [F.col("resistance_mean").desc(), F.col("antibiotic").asc()])
    return ranked.select("rank", "antibiotic_id", "antibiotic", "resistance_mean", "rows")


def resistance_quartiles_by_pathogen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of median resistance across antibiotic rows, per pathogen and year."""
    star = _star(spark, source_dir)
    agg = star.aggregate(
        "fact_global_amr",
        ["pathogen_id", "year"],
        F.count("rate_median").alias("n"),
        F.percentile_approx("rate_median", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"),
    )
    named = attach_value(agg.where("n > 0"), star.pathogen)
    return named.select(
        "pathogen_id",
        "pathogen",
        "year",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


def unmatched_pathogens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pathogens of the infection-by-pathogen exports missing from the pathogen dimension."""
    star = _star(spark, source_dir)
    rows = star.silver.pathogen_infection_coverage.where(F.col("pathogen").isNotNull())
    agg = rows.groupBy("pathogen").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("year").between(star.start, star.end), 1)).alias("window_rows"),
        F.sum("total_bcis").alias("total_bcis"),
    )
    members = star.dim_pathogen.select("pathogen")
    return agg.join(members, "pathogen", "left_anti").select("pathogen", "rows", "window_rows", "total_bcis")


# Country views ----------------------------------------------------------------


def ast_completeness_yoy_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's AST completeness against the previous calendar year."""
    star = _star(spark, source_dir)
    agg = M.coverage_aggregate(star, ["geography_id", "year"]).drop("testing_density")
    prior = agg.select(
        "geography_id",
        (F.col("year") + 1).alias("year"),
        F.col("ast_completeness").alias("prior_ast_completeness"),
    )
    roster = M.country_year_roster(star)
    joined = roster.join(agg, ["geography_id", "year"], "left").join(
        prior, ["geography_id", "year"], "left"
    )
    return joined.select(
        "geography_id",
        "country",
        "year",
        "ast_completeness",
        "prior_ast_completeness",
        (F.col("ast_completeness") - F.col("prior_ast_completeness")).alias("change"),
    )


def missing_country_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country, year and expected-specimen combinations with no coverage row at all."""
    star = _star(spark, source_dir)
    present = star.aggregate(
        "fact_country_coverage", ["geography_id", "infection_id", "year"], F.count(F.lit(1)).alias("rows")
    )
    specimens = star.spark.createDataFrame([(code,) for code in EXPECTED_SPECIMENS], "specimen string")
    # Four rows; a code missing from the dimension keeps a NULL key.
    specimen_keys = specimens.join(sized(star.infection), "specimen", "left")
    roster = (
        M.country_year_roster(star)
        .withColumn("specimen", F.explode(F.array(*[F.lit(code) for code in EXPECTED_SPECIMENS])))
        .join(F.broadcast(specimen_keys), "specimen", "left")
    )
    missing = roster.join(present, ["geography_id", "year", "infection_id"], "left_anti")
    return missing.select("geography_id", "country", "year", "specimen")


def country_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country reporting summary over the window."""
    star = _star(spark, source_dir)
    agg = star.aggregate(
        "fact_country_coverage",
        ["geography_id"],
        F.countDistinct("year").alias("years_reported"),
        F.countDistinct("infection_id").alias("specimens_reported"),
        F.sum("isolates").alias("isolates"),
        F.sum("isolates_with_ast").alias("isolates_with_ast"),
        F.avg("bcis_per_million").alias("testing_density"),
    )
    joined = star.dim_geography.join(agg, "geography_id", "left")
    return joined.select(
        "geography_id",
        "country",
        F.coalesce(F.col("years_reported"), F.lit(0)).cast("long").alias("years_reported"),
        F.coalesce(F.col("specimens_reported"), F.lit(0)).cast("long").alias("specimens_reported"),
        "isolates",
        "isolates_with_ast",
        safe_ratio(F.col("isolates_with_ast"), F.col("isolates")).alias("ast_completeness"),
        "testing_density",
    )


def density_quantiles_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of country testing density per year."""
    star = _star(spark, source_dir)
    agg = (
        star.fact("fact_country_coverage", ()).where(F.col("bcis_per_million").isNotNull())
        .groupBy("year")
        .agg(
            F.count("bcis_per_million").alias("n"),
            F.percentile_approx("bcis_per_million", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"),
        )
    )
    return agg.join(F.broadcast(star.dim_year), "year", "inner").select(
        "year",
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


def approx_reporting_countries_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct reporting countries per year and specimen."""
    star = _star(spark, source_dir)
    agg = star.aggregate(
        "fact_country_coverage",
        ["year", "infection_id"],
        F.approx_count_distinct("geography_id", DISTINCT_RSD).alias("countries"),
    )
    named = attach_value(agg.where("countries > 0"), star.infection)
    return named.select("year", "specimen", F.col("countries").cast("long").alias("countries"))


# Indicator and reporting-status views -----------------------------------------


def implementation_by_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of CTAs where each surveillance indicator is available."""
    star = _star(spark, source_dir)
    available = F.lower(F.col("status")) == "available"
    agg = star.fact_current_indicators.groupBy("indicator").agg(
        F.sum(F.when(available, F.col("cta_count"))).alias("available_ctas"),
        F.sum("cta_count").alias("all_ctas"),
    )
    return agg.select(
        "indicator",
        "available_ctas",
        "all_ctas",
        safe_ratio(F.col("available_ctas"), F.col("all_ctas")).alias("available_share"),
    )


def reporting_status_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly CTA reporting counts unpivoted to one row per year and measure."""
    star = _star(spark, source_dir)
    return star.silver.cta_reporting_status.unpivot(
        "year", list(FUNNEL_STAGES), "measure", "cta_count"
    ).select("year", "measure", F.col("cta_count").cast("long"))



# Further views -------------------------------------------------------------------


def resistance_trend_by_specimen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per specimen code and window year: resistance mean, a reliability score built from
    that specimen's own coverage, and the trend masked where that score is below 40."""
    star = _star(spark, source_dir)
    return M.measure_table(star, ("infection_id", "year")).select(
        "infection_id",
        "specimen",
        "year",
        "resistance_mean",
        "ast_completeness",
        "testing_density",
        "reliability_score",
        "strict_trend",
    )


def country_reporting_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: window years with coverage, the longest run of consecutive such years,
    and the last year reported (lapsed reporters have a last year before the window end)."""
    star = _star(spark, source_dir)
    rows = star.aggregate("fact_country_coverage", ["geography_id", "year"], F.count(F.lit(1)).alias("rows"))
    years = rows.where(F.col("geography_id").isNotNull()).select("geography_id", "year")
    # Consecutive years share year - rank (gaps and islands); at most one row per window year.
    rank = F.row_number().over(Window.partitionBy("geography_id").orderBy("year"))
    islands = years.withColumn("island", F.col("year") - rank)
    runs = islands.groupBy("geography_id", "island").agg(F.count(F.lit(1)).alias("run"))
    per_country = (
        years.groupBy("geography_id")
        .agg(F.count(F.lit(1)).alias("years_reported"), F.max("year").alias("last_year"))
        .join(runs.groupBy("geography_id").agg(F.max("run").alias("longest_streak")), "geography_id")
    )
    joined = star.dim_geography.join(per_country, "geography_id", "left")
    return joined.select(
        "geography_id",
        "country",
        F.coalesce(F.col("years_reported"), F.lit(0)).cast("long").alias("years_reported"),
        F.coalesce(F.col("longest_streak"), F.lit(0)).cast("long").alias("longest_streak"),
        F.col("last_year").cast("int").alias("last_year"),
    )


def report_funnel_by_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporting funnel per reporting-network folder and window year: which networks
    enrol CTAs but do not get them to report, with each stage's share of the previous."""
    rows = reporting_status_rows(read_lines(spark, source_dir, "system_lines"))
    rows = rows.where(F.col("year").between(WINDOW_START, WINDOW_END)).withColumn(
        "network", path_folder(F.col("file_path"), 3)
    )
    sums = rows.groupBy("network", "year").agg(*[F.sum(stage).alias(stage) for stage in FUNNEL_STAGES])
    stages = []
    for number, stage in enumerate(FUNNEL_STAGES, start=1):
        previous = F.lit(None) if number == 1 else safe_ratio(F.col(stage), F.col(FUNNEL_STAGES[number - 2]))
        stages.append(
            F.struct(
                F.lit(number).alias("stage_no"),
                F.lit(stage).alias("stage"),
                F.col(stage).cast("long").alias("cta_count"),
                previous.cast("double").alias("share_of_previous"),
            )
        )
    return sums.select("network", "year", F.inline(F.array(*stages)))
