"""Analyses across years and networks: concentration, emerging resistance, bias, past states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrlake.functions.blank import RELIABILITY_LIMIT, mask_below, reliability_score, safe_ratio
from amrlake.operators.keys import DEFAULT_ROWS_PER_TASK
from amrlake.operators.lookup import attach_value, lookup_key
from amrlake.operators.ranking import ranked_totals
from amrlake.plans.measures import attach_scalar, implementation_aggregate
from amrlake.plans.silver import silver_rows
from amrlake.plans.star import WINDOW_END, WINDOW_START, Star
from amrlake.sources.landing import LINE_TABLES, path_folder, read_arrivals, read_lines
from amrlake.sources.storage import new_run_root, overwrite_table


def written(df: DataFrame, name: str) -> DataFrame:
    """Grouped rows that several steps read, stored once."""
    path = f"{new_run_root(df.sparkSession, 'trends')}/{name}"
    overwrite_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def isolate_concentration(spark: SparkSession, source_dir: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Countries of each year by isolates, with the share that they and all larger ones hold."""
    star = Star.from_landing(spark, source_dir)
    isolates = F.sum("isolates").cast("long").alias("isolates")
    totals = star.aggregate("fact_country_coverage", ["year", "geography_id"], isolates)
    named = attach_value(totals.where("geography_id IS NOT NULL AND isolates IS NOT NULL"), star.geography)
    ranked = ranked_totals(named, "year", [F.col("isolates").desc(), F.col("country")], "isolates", rows_per_task)
    return ranked.select(
        "year",
        "rank",
        "geography_id",
        "country",
        "isolates",
        safe_ratio(F.col("isolates"), F.col("total")).alias("share"),
        safe_ratio(F.col("running"), F.col("total")).alias("cumulative_share"),
    )


def emerging_resistance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly change of resistance per pathogen and antibiotic, and the value expected after the window.

    A straight line is fitted through the yearly means; years without data are left out.
    """
    star = Star.from_landing(spark, source_dir)
    keys = ["pathogen_id", "antibiotic_id"]
    means = star.aggregate("fact_global_amr", [*keys, "year"], F.avg("rate_median").alias("mean"))
    means = means.where("pathogen_id IS NOT NULL AND antibiotic_id IS NOT NULL AND mean IS NOT NULL")
    elapsed = (F.col("year") - star.start).cast("double")
    fitted = (
        means.groupBy(*keys)
        .agg(
            F.count("*").alias("years"),
            F.regr_slope("mean", elapsed).alias("slope"),
            F.regr_intercept("mean", elapsed).alias("first"),
            F.max("year").alias("latest_year"),
            F.max_by("mean", "year").alias("latest"),
        )
        .where("years >= 2")
    )
    expected = F.col("first") + F.col("slope") * (star.end + 1 - star.start)
    return attach_value(attach_value(fitted, star.pathogen), star.antibiotic).select(
        "pathogen_id",
        "pathogen",
        "antibiotic_id",
        "antibiotic",
        "years",
        F.round("slope", 9).alias("slope"),
        expected.alias("expected_next"),
        "latest_year",
        "latest",
    )


def network_rows(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Silver rows with the reporting network whose folder they came in."""
    rows = silver_rows(spark, source_dir, table, lineage=True)
    return rows.withColumn("network", path_folder(F.col("file_path"), 3)).drop("file_path", "line_no")


def reconcile_isolate_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Isolate totals of three exports side by side, per network, year and specimen.

    Each export is summed on its own; the sums are then laid over each other by their keys,
    so a key that only one export has appears once.
    """
    sources = {
        "summary_bcis": ("infection_type_macro_coverage", "total_bcis"),
        "pathogen_bcis": ("pathogen_infection_coverage", "total_bcis"),
        "country_isolates": ("coverage_maps", "isolates"),
    }
    keys = ["network", "year", "specimen"]
    parts = None
    for name, (table, column) in sources.items():
        summed = network_rows(spark, source_dir, table).groupBy(*keys).agg(F.sum(column).alias(name))
        parts = summed if parts is None else parts.unionByName(summed, allowMissingColumns=True)
    sums = parts.groupBy(*keys).agg(*(F.max(name).cast("long").alias(name) for name in sources))
    return sums.select(
        *keys,
        *sources,
        (F.col("pathogen_bcis") - F.col("summary_bcis")).alias("pathogen_gap"),
        (F.col("country_isolates") - F.col("summary_bcis")).alias("country_gap"),
    )


def bias_adjusted_resistance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resistance per pathogen, antibiotic and year, with and without networks of weak surveillance.

    A network counts in a year if its own coverage gives a reliability score of at least 40.
    """
    star = Star.from_landing(spark, source_dir)
    rate, weight = F.col("rate_median"), F.col("total_bcis_ast")
    both = rate.isNotNull() & weight.isNotNull()
    sums = {
        "rates": F.sum(rate),
        "rated": F.count(rate),
        "weighted": F.sum(F.when(both, rate * weight)),
        "weights": F.sum(F.when(both, weight)),
        "rows": F.count("*"),
    }
    names = ["pathogen", "antibiotic"]
    rows = network_rows(spark, source_dir, "pathogen_antibiotic_coverage")
    # All years, as members of a dimension may occur outside the window only.
    grouped = rows.groupBy("network", "year", *names).agg(*(column.alias(name) for name, column in sums.items()))
    grouped = written(grouped, "resistance_by_network")
    for name in names:
        star.__dict__[name] = star._members(name, grouped)

    coverage = star.windowed(network_rows(spark, source_dir, "coverage_maps")).groupBy("network", "year").agg(
        safe_ratio(F.sum("isolates_with_ast"), F.sum("isolates")).alias("completeness"),
        F.avg("bcis_per_million").alias("density"),
    )
    coverage = coverage.withColumnsRenamed({"network": "_network", "year": "_year"})
    same = F.col("network").eqNullSafe(F.col("_network")) & (F.col("year") == F.col("_year"))
    scored = star.windowed(grouped).where("antibiotic <> ''").join(coverage, same, "left")
    scored = attach_scalar(scored, implementation_aggregate(star.fact_current_indicators))
    score = reliability_score(F.col("implementation_score"), F.col("completeness"), F.col("density"))
    reliable = F.coalesce(score, F.lit(0.0)) >= RELIABILITY_LIMIT
    kept = {name: F.sum(F.when(F.col("reliable"), F.col(name))) for name in sums}
    means = scored.withColumn("reliable", reliable).groupBy(*names, "year").agg(
        safe_ratio(F.sum("rates"), F.sum("rated")).alias("resistance_mean"),
        safe_ratio(kept["rates"], kept["rated"]).alias("reliable_mean"),
        safe_ratio(kept["weighted"], kept["weights"]).alias("weighted_mean"),
        F.sum("rows").alias("rows"),
        F.coalesce(kept["rows"], F.lit(0)).alias("reliable_rows"),
    )
    keyed = lookup_key(lookup_key(means, star.pathogen, "pathogen"), star.antibiotic, "antibiotic")
    return keyed.select(
        "pathogen_id", "pathogen", "antibiotic_id", "antibiotic", "year",
        "resistance_mean", "reliable_mean", "weighted_mean", "rows", "reliable_rows",
    )


def quarter_end(landed_at: Column) -> Column:
    """Last day of a moment's calendar quarter in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(landed_at) / F.lit(86400)).cast("int"))
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def trend_vintages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yearly resistance trend as it was known at the end of each quarter in which files landed.

    Every file counts from the quarter of its first landing on. The exports are summed once
    by that quarter; running sums over the quarters then give all past states.
    """
    landings = read_arrivals(spark, source_dir).select("file_path", quarter_end(F.col("landed_at")).alias("as_of"))
    first = written(landings.groupBy("file_path").agg(F.min("as_of").alias("as_of")), "first_landings")
    years = F.explode(F.sequence(F.lit(WINDOW_START), F.lit(WINDOW_END))).alias("year")

    def summed(table: str, where: str, *keys: str, **sums: Column) -> DataFrame:
        rows = silver_rows(spark, source_dir, table, lineage=True).where(where)
        per_file = rows.groupBy("file_path", *keys).agg(*(column.alias(name) for name, column in sums.items()))
        per_quarter = per_file.join(first, "file_path").groupBy("as_of", *keys)
        totals = per_quarter.agg(*(F.sum(name).alias(name) for name in sums))
        return totals if keys else totals.select("*", years)

    inside = f"year BETWEEN {WINDOW_START} AND {WINDOW_END}"
    available = F.when(F.lower("status") == "available", F.col("percentage"))
    present = None
    for table in LINE_TABLES:
        paths = read_lines(spark, source_dir, table).select("file_path").distinct()
        present = paths if present is None else present.union(paths)
    files = present.distinct().join(first, "file_path").groupBy("as_of").agg(F.count("*").alias("files"))
    parts = [
        summed(
            "pathogen_antibiotic_coverage", f"{inside} AND antibiotic <> ''", "year",
            rates=F.sum("rate_median"), rated=F.count("rate_median"),
        ),
        summed(
            "coverage_maps", inside, "year",
            tested=F.sum("isolates_with_ast"), isolates=F.sum("isolates"),
            densities=F.sum("bcis_per_million"), dense=F.count("bcis_per_million"),
        ),
        summed("system_indicators", "true", percentages=F.sum(available)),
        files.select("*", years),
        landings.select("as_of").distinct().select("*", years),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    values = [column for column in together.columns if column not in ("as_of", "year")]
    quarters = together.groupBy("as_of", "year").agg(*(F.sum(value).alias(value) for value in values))
    so_far = Window.partitionBy("year").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = quarters.select("as_of", "year", *(F.sum(value).over(so_far).alias(value) for value in values))
    score = reliability_score(
        F.col("percentages") / 100.0,
        safe_ratio(F.col("tested"), F.col("isolates")),
        safe_ratio(F.col("densities"), F.col("dense")),
    )
    mean = safe_ratio(F.col("rates"), F.col("rated"))
    return known.select(
        "as_of",
        "year",
        mean.alias("resistance_mean"),
        score.alias("reliability_score"),
        mask_below(mean, score).alias("strict_trend"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
    )
