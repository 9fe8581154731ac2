"""DuckDB SQL stating the Gold star schema, used to test the Spark jobs.

Builds on the Silver statements of :mod:`amrlake.plans.silver_sql`; the
dimension and fact statements below are common table expressions that the
measure and report statements reuse.
"""

from __future__ import annotations

from amrlake.plans.silver_sql import SILVER_SQL

WINDOW = "year BETWEEN 2019 AND 2023"

STAR_CTES = {
    "dim_year": "SELECT range::INTEGER AS year FROM range(2019, 2024)",
    "dim_geography": """
SELECT row_number() OVER (ORDER BY country)::BIGINT AS geography_id, country
FROM (SELECT DISTINCT country FROM coverage_maps WHERE country IS NOT NULL)""",
    "dim_infection": """
SELECT row_number() OVER (ORDER BY specimen)::BIGINT AS infection_id, specimen
FROM (SELECT DISTINCT specimen FROM coverage_maps WHERE specimen IS NOT NULL)""",
    "dim_pathogen": """
SELECT row_number() OVER (ORDER BY pathogen)::BIGINT AS pathogen_id, pathogen
FROM (SELECT DISTINCT pathogen FROM pathogen_antibiotic_coverage WHERE pathogen IS NOT NULL)""",
    "dim_antibiotic": """
SELECT row_number() OVER (ORDER BY antibiotic)::BIGINT AS antibiotic_id, antibiotic
FROM (SELECT DISTINCT antibiotic FROM pathogen_antibiotic_coverage
      WHERE antibiotic IS NOT NULL AND antibiotic <> '')""",
    "fact_country_coverage": f"""
SELECT c.year, g.geography_id, i.infection_id, c.bcis_per_million, c.isolates,
       c.isolates_per_million, c.isolates_with_ast, c.ast_result
FROM coverage_maps c
LEFT JOIN dim_geography g ON c.country = g.country
LEFT JOIN dim_infection i ON c.specimen = i.specimen
WHERE c.{WINDOW}""",
    "fact_global_pathogen": f"""
SELECT s.year, i.infection_id, p.pathogen_id, s.ctas_reported_bcis, s.ctas_reported_bcis_ast_80,
       s.total_bcis, s.total_bcis_ast, s.rate_median
FROM pathogen_infection_coverage s
LEFT JOIN dim_infection i ON s.specimen = i.specimen
LEFT JOIN dim_pathogen p ON s.pathogen = p.pathogen
WHERE s.{WINDOW}""",
    "fact_global_amr": f"""
SELECT s.year, i.infection_id, p.pathogen_id, a.antibiotic_id, s.total_bcis, s.total_bcis_ast,
       s.rate_min, s.rate_q1, s.rate_median, s.rate_q3, s.rate_max
FROM pathogen_antibiotic_coverage s
JOIN dim_antibiotic a ON s.antibiotic = a.antibiotic
LEFT JOIN dim_infection i ON s.specimen = i.specimen
LEFT JOIN dim_pathogen p ON s.pathogen = p.pathogen
WHERE s.{WINDOW}""",
    "fact_system_capacity": f"""
SELECT year, total_ctas, enrolled_ctas, reporting_any_bci, reporting_80_ast
FROM cta_reporting_status WHERE {WINDOW}""",
    "fact_current_indicators": "SELECT indicator, status, cta_count, percentage FROM system_indicators",
}


def with_star(body: str) -> str:
    """Prefix a statement with the Silver, dimension and fact tables as CTEs."""
    parts = {**SILVER_SQL, **STAR_CTES}
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in parts.items())
    return f"WITH {ctes}\n{body}"


STAR_SQL = {name: with_star(f"SELECT * FROM {name}") for name in STAR_CTES}
