"""Every DuckDB statement that states a query's result, keyed by query name."""

from __future__ import annotations

from amrlake.plans.analysis_sql import ANALYSIS_SQL
from amrlake.plans.audit_sql import AUDIT_SQL
from amrlake.plans.distributions_sql import DISTRIBUTIONS_SQL
from amrlake.plans.reports_sql import REPORTS_SQL
from amrlake.plans.silver_sql import SILVER_SQL
from amrlake.plans.star_sql import STAR_SQL
from amrlake.plans.stewardship_sql import STEWARDSHIP_SQL

CLEANING_QUERIES = {
    "clean_country_coverage": "coverage_maps",
    "clean_specimen_coverage": "infection_type_macro_coverage",
    "clean_pathogen_antibiotic": "pathogen_antibiotic_coverage",
    "clean_pathogen_infection": "pathogen_infection_coverage",
    "clean_indicators": "system_indicators",
    "clean_reporting_status": "cta_reporting_status",
}

ORACLE_SQL = {
    **{query: SILVER_SQL[table] for query, table in CLEANING_QUERIES.items()},
    **STAR_SQL,
    **REPORTS_SQL,
    **AUDIT_SQL,
    **ANALYSIS_SQL,
    **STEWARDSHIP_SQL,
    **DISTRIBUTIONS_SQL,
}
