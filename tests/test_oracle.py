"""Each query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from amrlake.plans import corrections, distributions, landing_log, quality, refresh, reports, seal, silver, star, stewardship, trends
from amrlake.plans.oracle_sql import ORACLE_SQL
from amrlake.streaming import completeness, file_merge, ingest
from compare import assert_same_rows

MODULES = (reports, corrections, distributions, trends, stewardship, seal, quality, landing_log, refresh, completeness, file_merge, ingest)

QUERIES = {
    "clean_country_coverage": silver.clean_country_coverage,
    "clean_specimen_coverage": silver.clean_specimen_coverage,
    "clean_pathogen_antibiotic": silver.clean_pathogen_antibiotic,
    "clean_pathogen_infection": silver.clean_pathogen_infection,
    "clean_indicators": silver.clean_indicators,
    "clean_reporting_status": silver.clean_reporting_status,
    "dim_year": star.dim_year,
    "dim_geography": star.dim_geography,
    "dim_infection": star.dim_infection,
    "dim_pathogen": star.dim_pathogen,
    "dim_antibiotic": star.dim_antibiotic,
    "fact_country_coverage": star.fact_country_coverage,
    "fact_global_pathogen": star.fact_global_pathogen,
    "fact_global_amr": star.fact_global_amr,
    "fact_system_capacity": star.fact_system_capacity,
    "fact_current_indicators": star.fact_current_indicators,
    **{
        name: getattr(module, name)
        for module in MODULES
        for name in ORACLE_SQL
        if hasattr(module, name) and callable(getattr(module, name))
    },
}


def test_every_statement_has_a_query():
    assert set(ORACLE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_statement(spark, small_dir, name):
    assert_same_rows(QUERIES[name](spark, small_dir), small_dir, ORACLE_SQL[name])


ODD_CASES = [
    "clean_country_coverage",
    "clean_pathogen_antibiotic",
    "clean_indicators",
    "dim_geography",
    "fact_global_amr",
    "measure_table_country_year",
    "report_dual_trend",
    "measure_grand_total",
    "quarantine_bad_lines",
    "file_inventory",
    "overlapping_exports",
    "arrivals_by_day",
    "pooled_resistance_distribution",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_statement_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    assert_same_rows(QUERIES[name](spark, odd), odd, ORACLE_SQL[name])
