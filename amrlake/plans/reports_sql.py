"""DuckDB SQL stating what the measure and report queries return.

Ratios use ``nullif(denominator, 0)``; sums are cast to BIGINT because DuckDB
sums integers as HUGEINT; a capped density is written as a CASE because
DuckDB's ``least`` skips NULLs.
"""

from __future__ import annotations

from amrlake.plans.layouts import REPORTING_STATUS
from amrlake.plans.silver_sql import data_rows_sql
from amrlake.plans.star_sql import with_star

MEASURE_CTES = """
, cov_year AS (
  SELECT year, sum(isolates_with_ast)::DOUBLE / nullif(sum(isolates), 0) AS ast_completeness,
         avg(bcis_per_million) AS testing_density
  FROM fact_country_coverage GROUP BY year)
, cap_year AS (
  SELECT year, sum(reporting_any_bci)::DOUBLE / nullif(sum(enrolled_ctas), 0) AS active_reporting
  FROM fact_system_capacity GROUP BY year)
, amr_year AS (SELECT year, avg(rate_median) AS resistance_mean FROM fact_global_amr GROUP BY year)
, impl AS (
  SELECT sum(CASE WHEN lower(status) = 'available' THEN percentage END) / 100.0 AS implementation_score,
         CASE WHEN count(DISTINCT indicator) > 0
         THEN sum(CASE WHEN lower(status) = 'available' THEN percentage END)
              / (100.0 * count(DISTINCT indicator)) END AS implementation_score_normalized
  FROM fact_current_indicators)
"""


def score(s: str, a: str, d: str) -> str:
    capped = f"(CASE WHEN {d} IS NULL THEN 0 ELSE least({d} / 500.0, 1.0) END)"
    return (
        f"(CASE WHEN coalesce({s}, {a}, {d}) IS NOT NULL THEN 100.0 * "
        f"(0.4 * coalesce({s}, 0) + 0.4 * coalesce({a}, 0) + 0.2 * {capped}) END)"
    )


def flagged(d: str, a: str) -> str:
    return f"(coalesce({d}, 0) < 50 AND coalesce({a}, 0) < 0.5)"


def _with(body: str) -> str:
    """A statement over the star schema plus the per-year measure CTEs."""
    star = with_star("SELECT 1")
    prefix = star[: star.rindex("SELECT 1")].rstrip()
    return f"{prefix}\n{MEASURE_CTES}\n{body}"


YEARLY = """
SELECT y.year, c.ast_completeness, c.testing_density, p.active_reporting, m.resistance_mean,
       prior.resistance_mean AS prior_mean, i.implementation_score,
       {score} AS reliability_score
FROM dim_year y
LEFT JOIN cov_year c ON c.year = y.year
LEFT JOIN cap_year p ON p.year = y.year
LEFT JOIN amr_year m ON m.year = y.year
LEFT JOIN amr_year prior ON prior.year = y.year - 1
CROSS JOIN impl i
""".format(score=score("i.implementation_score", "c.ast_completeness", "c.testing_density"))


def yearly(columns: str) -> str:
    return _with(f"SELECT {columns} FROM ({YEARLY}) ORDER BY year")


STRICT = "CASE WHEN coalesce(reliability_score, 0) >= 40 THEN resistance_mean END"

ACTIVE_REPORTING_BY_YEAR_SQL = yearly("year, active_reporting")
AST_COMPLETENESS_BY_YEAR_SQL = yearly("year, ast_completeness")
RESISTANCE_MEAN_BY_YEAR_SQL = yearly("year, resistance_mean")
RELIABILITY_SCORE_BY_YEAR_SQL = yearly("year, reliability_score")
STRICT_TREND_BY_YEAR_SQL = yearly(f"year, {STRICT} AS strict_trend")
RESISTANCE_YOY_BY_YEAR_SQL = yearly(
    "year, CASE WHEN coalesce(resistance_mean, prior_mean) IS NOT NULL "
    "THEN coalesce(resistance_mean, 0) - coalesce(prior_mean, 0) END AS resistance_yoy, "
    "resistance_mean - prior_mean AS resistance_yoy_strict"
)
REPORT_OVERVIEW_SQL = yearly("year, testing_density, active_reporting")
REPORT_DUAL_TREND_SQL = yearly(f"year, resistance_mean, reliability_score, {STRICT} AS strict_trend")

IMPLEMENTATION_SCORE_SQL = _with("SELECT implementation_score, implementation_score_normalized FROM impl")

MEASURE_GRAND_TOTAL_SQL = _with(
    """
SELECT p.active_reporting, c.ast_completeness, c.testing_density, i.implementation_score,
       {score} AS reliability_score, m.resistance_mean,
       CASE WHEN coalesce({score}, 0) >= 40 THEN m.resistance_mean END AS strict_trend,
       CASE WHEN coalesce(m.resistance_mean, prior.resistance_mean) IS NOT NULL
            THEN coalesce(m.resistance_mean, 0) - coalesce(prior.resistance_mean, 0) END AS resistance_yoy,
       {flag} AS flagged
FROM (SELECT sum(isolates_with_ast)::DOUBLE / nullif(sum(isolates), 0) AS ast_completeness,
             avg(bcis_per_million) AS testing_density FROM fact_country_coverage) c
CROSS JOIN (SELECT sum(reporting_any_bci)::DOUBLE / nullif(sum(enrolled_ctas), 0) AS active_reporting
            FROM fact_system_capacity) p
CROSS JOIN (SELECT avg(rate_median) AS resistance_mean FROM fact_global_amr) m
CROSS JOIN (SELECT avg(rate_median) AS resistance_mean FROM fact_global_amr WHERE year = 2022) prior
CROSS JOIN impl i
""".format(
        score=score("i.implementation_score", "c.ast_completeness", "c.testing_density"),
        flag=flagged("c.testing_density", "c.ast_completeness"),
    )
)

COUNTRY_YEAR = """
SELECT g.geography_id, g.country, y.year,
       sum(f.isolates_with_ast)::DOUBLE / nullif(sum(f.isolates), 0) AS ast_completeness,
       avg(f.bcis_per_million) AS testing_density
FROM dim_geography g CROSS JOIN dim_year y
LEFT JOIN fact_country_coverage f ON f.geography_id = g.geography_id AND f.year = y.year
GROUP BY g.geography_id, g.country, y.year
"""

MEASURE_TABLE_COUNTRY_YEAR_SQL = _with(
    """
SELECT cy.geography_id, cy.country, cy.year, p.active_reporting, cy.ast_completeness, cy.testing_density,
       {score} AS reliability_score, m.resistance_mean,
       CASE WHEN coalesce({score}, 0) >= 40 THEN m.resistance_mean END AS strict_trend,
       {flag} AS flagged
FROM ({cy}) cy
LEFT JOIN cap_year p ON p.year = cy.year
LEFT JOIN amr_year m ON m.year = cy.year
CROSS JOIN impl i
""".format(
        cy=COUNTRY_YEAR,
        score=score("i.implementation_score", "cy.ast_completeness", "cy.testing_density"),
        flag=flagged("cy.testing_density", "cy.ast_completeness"),
    )
)

TESTING_DENSITY_BY_COUNTRY_YEAR_SQL = _with(
    f"SELECT geography_id, country, year, testing_density FROM ({COUNTRY_YEAR})"
)

REPORT_BLIND_SPOTS_SQL = _with(
    f"SELECT geography_id, country, year, ast_completeness FROM ({COUNTRY_YEAR}) "
    "WHERE ast_completeness IS NULL OR ast_completeness < 0.8"
)

AST_COMPLETENESS_YOY_BY_COUNTRY_SQL = _with(
    f"""
SELECT cur.geography_id, cur.country, cur.year, cur.ast_completeness,
       prev.ast_completeness AS prior_ast_completeness,
       cur.ast_completeness - prev.ast_completeness AS change
FROM ({COUNTRY_YEAR}) cur
LEFT JOIN ({COUNTRY_YEAR}) prev ON prev.geography_id = cur.geography_id AND prev.year = cur.year - 1
"""
)

COUNTRY = """
SELECT g.geography_id, g.country,
       sum(f.isolates_with_ast)::DOUBLE / nullif(sum(f.isolates), 0) AS ast_completeness,
       avg(f.bcis_per_million) AS testing_density
FROM dim_geography g LEFT JOIN fact_country_coverage f ON f.geography_id = g.geography_id
GROUP BY g.geography_id, g.country
"""

SURVEILLANCE_GAP_BY_COUNTRY_SQL = _with(
    """
SELECT geography_id, country, testing_density, ast_completeness, {flag} AS flagged,
       CASE WHEN {flag} THEN '#D32F2F' ELSE '#E0E0E0' END AS colour
FROM ({country})
""".format(country=COUNTRY, flag=flagged("testing_density", "ast_completeness"))
)

REPORT_GAP_MAP_SQL = _with(
    """
SELECT c.geography_id, c.country, c.testing_density, c.ast_completeness, {score} AS reliability_score,
       {flag} AS flagged, CASE WHEN {flag} THEN '#D32F2F' ELSE '#E0E0E0' END AS colour
FROM ({country}) c CROSS JOIN impl i
""".format(
        country=COUNTRY,
        score=score("i.implementation_score", "c.ast_completeness", "c.testing_density"),
        flag=flagged("c.testing_density", "c.ast_completeness"),
    )
)

AST_CHECK_BY_SPECIMEN_YEAR_SQL = _with(
    """
SELECT d.infection_id, d.specimen, y.year,
       sum(f.isolates_with_ast)::DOUBLE / nullif(sum(f.isolates), 0) AS ast_check
FROM dim_infection d CROSS JOIN dim_year y
LEFT JOIN fact_country_coverage f ON f.infection_id = d.infection_id AND f.year = y.year
GROUP BY d.infection_id, d.specimen, y.year
"""
)

COVERAGE_BY_SPECIMEN_YEAR_SQL = _with(
    """
SELECT d.infection_id, d.specimen,
       CASE d.specimen WHEN 'BLOOD' THEN 'Bloodstream' WHEN 'STOOL' THEN 'Gastrointestinal'
         WHEN 'URINE' THEN 'Urinary tract' WHEN 'UROGENITAL' THEN 'Gonorrhoea' ELSE 'Unknown' END
         AS infection_type,
       y.year,
       sum(f.isolates_with_ast)::DOUBLE / nullif(sum(f.isolates), 0) AS ast_completeness,
       avg(f.bcis_per_million) AS testing_density,
       count(DISTINCT f.geography_id) AS countries
FROM dim_infection d CROSS JOIN dim_year y
LEFT JOIN fact_country_coverage f ON f.infection_id = d.infection_id AND f.year = y.year
GROUP BY d.infection_id, d.specimen, y.year
"""
)

MEASURES_FOR_SPECIMEN_SQL = _with(
    """
, sliced_cov AS (
  SELECT year, sum(isolates_with_ast)::DOUBLE / nullif(sum(isolates), 0) AS ast_completeness,
         avg(bcis_per_million) AS testing_density
  FROM fact_country_coverage
  WHERE infection_id IN (SELECT infection_id FROM dim_infection WHERE specimen = 'BLOOD')
  GROUP BY year)
, sliced_amr AS (
  SELECT year, avg(rate_median) AS resistance_mean FROM fact_global_amr
  WHERE infection_id IN (SELECT infection_id FROM dim_infection WHERE specimen = 'BLOOD')
  GROUP BY year)
SELECT y.year, c.ast_completeness, c.testing_density, m.resistance_mean, p.active_reporting,
       {score} AS reliability_score,
       CASE WHEN coalesce({score}, 0) >= 40 THEN m.resistance_mean END AS strict_trend
FROM dim_year y
LEFT JOIN sliced_cov c ON c.year = y.year
LEFT JOIN sliced_amr m ON m.year = y.year
LEFT JOIN cap_year p ON p.year = y.year
CROSS JOIN impl i
""".format(score=score("i.implementation_score", "c.ast_completeness", "c.testing_density"))
)

REPORT_FUNNEL_SQL = _with(
    """
, sums AS (
  SELECT y.year, sum(f.total_ctas)::BIGINT AS s1, sum(f.enrolled_ctas)::BIGINT AS s2,
         sum(f.reporting_any_bci)::BIGINT AS s3, sum(f.reporting_80_ast)::BIGINT AS s4
  FROM dim_year y LEFT JOIN fact_system_capacity f ON f.year = y.year GROUP BY y.year)
SELECT year, 1 AS stage_no, 'total_ctas' AS stage, s1 AS cta_count, NULL::DOUBLE AS share_of_previous FROM sums
UNION ALL SELECT year, 2, 'enrolled_ctas', s2, s2::DOUBLE / nullif(s1, 0) FROM sums
UNION ALL SELECT year, 3, 'reporting_any_bci', s3, s3::DOUBLE / nullif(s2, 0) FROM sums
UNION ALL SELECT year, 4, 'reporting_80_ast', s4, s4::DOUBLE / nullif(s3, 0) FROM sums
"""
)

REPORT_PATHOGEN_RANKING_SQL = _with(
    """
SELECT row_number() OVER (ORDER BY total_bcis DESC NULLS LAST, pathogen)::INTEGER AS rank,
       pathogen_id, pathogen, total_bcis
FROM (SELECT f.pathogen_id, p.pathogen, sum(f.total_bcis)::BIGINT AS total_bcis
      FROM fact_global_pathogen f JOIN dim_pathogen p ON p.pathogen_id = f.pathogen_id
      GROUP BY f.pathogen_id, p.pathogen)
ORDER BY rank LIMIT 10
"""
)

TOP_ANTIBIOTICS_BY_RESISTANCE_SQL = _with(
    """
SELECT row_number() OVER (ORDER BY resistance_mean DESC, antibiotic)::INTEGER AS rank,
       antibiotic_id, antibiotic, resistance_mean, rows
FROM (SELECT f.antibiotic_id, a.antibiotic, avg(f.rate_median) AS resistance_mean, count(*) AS rows
      FROM fact_global_amr f JOIN dim_antibiotic a ON a.antibiotic_id = f.antibiotic_id
      GROUP BY f.antibiotic_id, a.antibiotic)
WHERE resistance_mean IS NOT NULL
ORDER BY rank LIMIT 10
"""
)

PATHOGEN_ANTIBIOTIC_RESISTANCE_SQL = _with(
    """
SELECT f.pathogen_id, p.pathogen, f.antibiotic_id, a.antibiotic, avg(f.rate_median) AS resistance_mean,
       count(*) AS rows
FROM fact_global_amr f
LEFT JOIN dim_pathogen p ON p.pathogen_id = f.pathogen_id
LEFT JOIN dim_antibiotic a ON a.antibiotic_id = f.antibiotic_id
GROUP BY f.pathogen_id, p.pathogen, f.antibiotic_id, a.antibiotic
"""
)


def member_trend(dim: str, key: str, value: str) -> str:
    return _with(
        f"""
, trend AS (
  SELECT d.{key}, d.{value}, y.year, avg(f.rate_median) AS resistance_mean
  FROM {dim} d CROSS JOIN dim_year y
  LEFT JOIN fact_global_amr f ON f.{key} = d.{key} AND f.year = y.year
  GROUP BY d.{key}, d.{value}, y.year)
SELECT t.{key}, t.{value}, t.year, t.resistance_mean, s.reliability_score,
       CASE WHEN coalesce(s.reliability_score, 0) >= 40 THEN t.resistance_mean END AS strict_trend
FROM trend t LEFT JOIN ({YEARLY}) s ON s.year = t.year
"""
    )


ANTIBIOTIC_STRICT_TREND_SQL = member_trend("dim_antibiotic", "antibiotic_id", "antibiotic")
PATHOGEN_STRICT_TREND_SQL = member_trend("dim_pathogen", "pathogen_id", "pathogen")

PATHOGEN_SPECIMEN_VOLUME_SQL = _with(
    """
SELECT f.pathogen_id, p.pathogen, f.infection_id, i.specimen,
       sum(f.total_bcis)::BIGINT AS total_bcis, sum(f.total_bcis_ast)::BIGINT AS total_bcis_ast,
       sum(f.ctas_reported_bcis)::BIGINT AS ctas_reported_bcis,
       sum(f.total_bcis_ast)::DOUBLE / nullif(sum(f.total_bcis), 0) AS ast_share
FROM fact_global_pathogen f
LEFT JOIN dim_pathogen p ON p.pathogen_id = f.pathogen_id
LEFT JOIN dim_infection i ON i.infection_id = f.infection_id
GROUP BY f.pathogen_id, p.pathogen, f.infection_id, i.specimen
"""
)

MISSING_COUNTRY_YEARS_SQL = _with(
    """
SELECT g.geography_id, g.country, y.year, s.specimen
FROM dim_geography g CROSS JOIN dim_year y
CROSS JOIN (VALUES ('BLOOD'), ('STOOL'), ('URINE'), ('UROGENITAL')) s(specimen)
LEFT JOIN dim_infection i ON i.specimen = s.specimen
WHERE NOT EXISTS (
  SELECT 1 FROM fact_country_coverage f
  WHERE f.geography_id = g.geography_id AND f.year = y.year AND f.infection_id = i.infection_id)
"""
)

IMPLEMENTATION_BY_INDICATOR_SQL = _with(
    """
SELECT indicator, sum(CASE WHEN lower(status) = 'available' THEN cta_count END)::BIGINT AS available_ctas,
       sum(cta_count)::BIGINT AS all_ctas,
       sum(CASE WHEN lower(status) = 'available' THEN cta_count END)::DOUBLE / nullif(sum(cta_count), 0)
         AS available_share
FROM fact_current_indicators GROUP BY indicator
"""
)

COUNTRY_PROFILE_SQL = _with(
    """
SELECT g.geography_id, g.country, count(DISTINCT f.year) AS years_reported,
       count(DISTINCT f.infection_id) AS specimens_reported,
       sum(f.isolates)::BIGINT AS isolates, sum(f.isolates_with_ast)::BIGINT AS isolates_with_ast,
       sum(f.isolates_with_ast)::DOUBLE / nullif(sum(f.isolates), 0) AS ast_completeness,
       avg(f.bcis_per_million) AS testing_density
FROM dim_geography g LEFT JOIN fact_country_coverage f ON f.geography_id = g.geography_id
GROUP BY g.geography_id, g.country
"""
)

UNMATCHED_PATHOGENS_SQL = _with(
    """
SELECT pathogen, count(*) AS rows, count(*) FILTER (WHERE year BETWEEN 2019 AND 2023) AS window_rows,
       sum(total_bcis)::BIGINT AS total_bcis
FROM pathogen_infection_coverage
WHERE pathogen IS NOT NULL AND pathogen NOT IN (SELECT pathogen FROM dim_pathogen)
GROUP BY pathogen
"""
)

REPORTING_STATUS_LONG_SQL = _with(
    """
SELECT year, 'total_ctas' AS measure, total_ctas AS cta_count FROM cta_reporting_status
UNION ALL SELECT year, 'enrolled_ctas', enrolled_ctas FROM cta_reporting_status
UNION ALL SELECT year, 'reporting_any_bci', reporting_any_bci FROM cta_reporting_status
UNION ALL SELECT year, 'reporting_80_ast', reporting_80_ast FROM cta_reporting_status
"""
)

RESISTANCE_TREND_BY_SPECIMEN_SQL = _with(
    """
, cov AS (
  SELECT infection_id, year, sum(isolates_with_ast)::DOUBLE / nullif(sum(isolates), 0) AS ast_completeness,
         avg(bcis_per_million) AS testing_density
  FROM fact_country_coverage WHERE infection_id IS NOT NULL GROUP BY infection_id, year)
, amr AS (
  SELECT infection_id, year, avg(rate_median) AS resistance_mean
  FROM fact_global_amr WHERE infection_id IS NOT NULL GROUP BY infection_id, year)
SELECT d.infection_id, d.specimen, y.year, a.resistance_mean, c.ast_completeness, c.testing_density,
       {score} AS reliability_score,
       CASE WHEN coalesce({score}, 0) >= 40 THEN a.resistance_mean END AS strict_trend
FROM dim_infection d CROSS JOIN dim_year y
LEFT JOIN cov c ON c.infection_id = d.infection_id AND c.year = y.year
LEFT JOIN amr a ON a.infection_id = d.infection_id AND a.year = y.year
CROSS JOIN impl i
""".format(score=score("i.implementation_score", "c.ast_completeness", "c.testing_density"))
)

COUNTRY_REPORTING_STREAKS_SQL = _with(
    """
, yrs AS (SELECT DISTINCT geography_id, year FROM fact_country_coverage WHERE geography_id IS NOT NULL)
, isl AS (SELECT geography_id, year, year - row_number() OVER (PARTITION BY geography_id ORDER BY year) AS island
          FROM yrs)
, runs AS (SELECT geography_id, max(n) AS longest_streak
           FROM (SELECT geography_id, island, count(*) AS n FROM isl GROUP BY geography_id, island)
           GROUP BY geography_id)
, per AS (SELECT geography_id, count(*) AS years_reported, max(year) AS last_year FROM yrs GROUP BY geography_id)
SELECT g.geography_id, g.country, coalesce(p.years_reported, 0) AS years_reported,
       coalesce(r.longest_streak, 0) AS longest_streak, p.last_year
FROM dim_geography g
LEFT JOIN per p ON p.geography_id = g.geography_id
LEFT JOIN runs r ON r.geography_id = g.geography_id
"""
)

REPORT_FUNNEL_BY_NETWORK_SQL = f"""
WITH rows AS (
  SELECT nullif(split_part(file_path, '/', 3), '') AS network, year,
         total_ctas, enrolled_ctas, reporting_any_bci, reporting_80_ast
  FROM ({data_rows_sql(REPORTING_STATUS)}) WHERE year BETWEEN 2019 AND 2023),
sums AS (
  SELECT network, year, sum(total_ctas)::BIGINT AS s1, sum(enrolled_ctas)::BIGINT AS s2,
         sum(reporting_any_bci)::BIGINT AS s3, sum(reporting_80_ast)::BIGINT AS s4
  FROM rows GROUP BY network, year)
SELECT network, year, 1 AS stage_no, 'total_ctas' AS stage, s1 AS cta_count, NULL::DOUBLE AS share_of_previous FROM sums
UNION ALL SELECT network, year, 2, 'enrolled_ctas', s2, s2::DOUBLE / nullif(s1, 0) FROM sums
UNION ALL SELECT network, year, 3, 'reporting_any_bci', s3, s3::DOUBLE / nullif(s2, 0) FROM sums
UNION ALL SELECT network, year, 4, 'reporting_80_ast', s4, s4::DOUBLE / nullif(s3, 0) FROM sums
"""

REPORTS_SQL = {
    "report_funnel_by_network": REPORT_FUNNEL_BY_NETWORK_SQL,
    "resistance_trend_by_specimen": RESISTANCE_TREND_BY_SPECIMEN_SQL,
    "country_reporting_streaks": COUNTRY_REPORTING_STREAKS_SQL,
    "active_reporting_by_year": ACTIVE_REPORTING_BY_YEAR_SQL,
    "ast_completeness_by_year": AST_COMPLETENESS_BY_YEAR_SQL,
    "resistance_mean_by_year": RESISTANCE_MEAN_BY_YEAR_SQL,
    "reliability_score_by_year": RELIABILITY_SCORE_BY_YEAR_SQL,
    "strict_trend_by_year": STRICT_TREND_BY_YEAR_SQL,
    "resistance_yoy_by_year": RESISTANCE_YOY_BY_YEAR_SQL,
    "report_overview": REPORT_OVERVIEW_SQL,
    "report_dual_trend": REPORT_DUAL_TREND_SQL,
    "implementation_score": IMPLEMENTATION_SCORE_SQL,
    "measure_grand_total": MEASURE_GRAND_TOTAL_SQL,
    "measure_table_country_year": MEASURE_TABLE_COUNTRY_YEAR_SQL,
    "testing_density_by_country_year": TESTING_DENSITY_BY_COUNTRY_YEAR_SQL,
    "report_blind_spots": REPORT_BLIND_SPOTS_SQL,
    "ast_completeness_yoy_by_country": AST_COMPLETENESS_YOY_BY_COUNTRY_SQL,
    "surveillance_gap_by_country": SURVEILLANCE_GAP_BY_COUNTRY_SQL,
    "report_gap_map": REPORT_GAP_MAP_SQL,
    "ast_check_by_specimen_year": AST_CHECK_BY_SPECIMEN_YEAR_SQL,
    "coverage_by_specimen_year": COVERAGE_BY_SPECIMEN_YEAR_SQL,
    "measures_for_specimen": MEASURES_FOR_SPECIMEN_SQL,
    "report_funnel": REPORT_FUNNEL_SQL,
    "report_pathogen_ranking": REPORT_PATHOGEN_RANKING_SQL,
    "top_antibiotics_by_resistance": TOP_ANTIBIOTICS_BY_RESISTANCE_SQL,
    "pathogen_antibiotic_resistance": PATHOGEN_ANTIBIOTIC_RESISTANCE_SQL,
    "antibiotic_strict_trend": ANTIBIOTIC_STRICT_TREND_SQL,
    "pathogen_strict_trend": PATHOGEN_STRICT_TREND_SQL,
    "pathogen_specimen_volume": PATHOGEN_SPECIMEN_VOLUME_SQL,
    "missing_country_years": MISSING_COUNTRY_YEARS_SQL,
    "implementation_by_indicator": IMPLEMENTATION_BY_INDICATOR_SQL,
    "country_profile": COUNTRY_PROFILE_SQL,
    "unmatched_pathogens": UNMATCHED_PATHOGENS_SQL,
    "reporting_status_long": REPORTING_STATUS_LONG_SQL,
}
