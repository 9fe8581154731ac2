"""Measure formulas and blank handling on a small hand-made star schema.

All values are made up for the tests. They reach every branch of the blank
rules: an empty year, a zero denominator, a NULL numerator, the density cap,
a density of exactly 50 and a reliability score of exactly 40.
"""

from __future__ import annotations

import pytest

from amrlake.plans import measures as M
from amrlake.plans.silver import SILVER_COLUMNS, SilverTables
from amrlake.plans.star import Star

SCHEMAS = {
    "coverage_maps": "year int, specimen string, infection_type string, country string, bcis_per_million double, "
    "isolates bigint, isolates_per_million double, isolates_with_ast bigint, ast_result double",
    "infection_type_macro_coverage": "year int, infection_type string, specimen string, ctas_reported_bcis bigint, "
    "ctas_reported_bcis_ast_80 bigint, total_bcis bigint, total_bcis_ast bigint, rate_min double, rate_q1 double, "
    "rate_median double, rate_q3 double, rate_max double",
    "pathogen_antibiotic_coverage": "year int, specimen string, pathogen string, antibiotic string, "
    "ctas_reported_bcis bigint, ctas_reported_bcis_ast_80 bigint, total_bcis bigint, total_bcis_ast bigint, "
    "rate_min double, rate_q1 double, rate_median double, rate_q3 double, rate_max double",
    "pathogen_infection_coverage": "year int, specimen string, pathogen string, ctas_reported_bcis bigint, "
    "ctas_reported_bcis_ast_80 bigint, total_bcis bigint, total_bcis_ast bigint, rate_min double, "
    "rate_q1 double, rate_median double, rate_q3 double, rate_max double",
    "system_indicators": "indicator string, status string, cta_count bigint, percentage double",
    "cta_reporting_status": "year int, total_ctas bigint, enrolled_ctas bigint, reporting_any_bci bigint, "
    "reporting_80_ast bigint",
}

COVERAGE = [
    (2019, "Aland", 100.0, 200, 100),
    (2019, "Borvia", 20.0, 100, 20),
    (2020, "Aland", 800.0, 400, 380),
    (2020, "Borvia", None, 0, 0),
    (2022, "Aland", 50.0, 100, 40),
    (2022, "Borvia", 10.0, 100, None),
    (2023, "Aland", 250.0, 100, 25),
]
MEDIANS = [(2019, 10.0), (2019, 20.0), (2020, 30.0), (2020, None), (2022, 40.0), (2023, 25.0), (2023, 45.0)]
CAPACITY = [(2019, 80, 60), (2020, 100, 70), (2022, 0, 0)]
INDICATORS = [
    ("Reference lab", "Available", 30, 30.0),
    ("Reference lab", "Not available", 70, 70.0),
    ("Quality checks", "available", 20, 20.0),
    ("Quality checks", "Not available", 80, None),
]


def make_star(spark, indicators=INDICATORS) -> Star:
    tables = {
        "coverage_maps": [
            (y, "BLOOD", "Bloodstream", c, d, i, None, a, None) for y, c, d, i, a in COVERAGE
        ],
        "pathogen_antibiotic_coverage": [
            (y, "BLOOD", "E. coli", f"Drug {n}", 1, 1, 10, 8, None, None, m, None, None)
            for n, (y, m) in enumerate(MEDIANS)
        ],
        "system_indicators": list(indicators),
        "cta_reporting_status": [(y, 200, e, r, 0) for y, e, r in CAPACITY],
    }
    frames = {
        name: spark.createDataFrame(tables.get(name, []), SCHEMAS[name]).select(*SILVER_COLUMNS[name])
        for name in SILVER_COLUMNS
    }
    return Star(SilverTables(**frames))


def rounded(value, digits=4):
    return None if value is None else round(value, digits)


EXPECTED_BY_YEAR = {
    # year: active_reporting, ast_completeness, testing_density, reliability, mean, strict, yoy, yoy strict
    2019: (0.75, 0.4, 60.0, 38.4, 15.0, None, 15.0, None),
    2020: (0.7, 0.95, 800.0, 78.0, 30.0, 30.0, 15.0, 15.0),
    2021: (None, None, None, 20.0, None, None, -30.0, None),
    2022: (None, 0.2, 30.0, 29.2, 40.0, None, 40.0, None),
    2023: (None, 0.25, 250.0, 40.0, 35.0, 35.0, -5.0, -5.0),
}


def test_yearly_measures(spark):
    rows = M.yearly_measures(make_star(spark)).collect()
    got = {
        r["year"]: tuple(
            rounded(r[c])
            for c in (
                "active_reporting",
                "ast_completeness",
                "testing_density",
                "reliability_score",
                "resistance_mean",
                "strict_trend",
                "resistance_yoy",
                "resistance_yoy_strict",
            )
        )
        for r in rows
    }
    assert got == EXPECTED_BY_YEAR


def test_grand_total(spark):
    row = M.grand_total(make_star(spark)).collect()[0]
    assert rounded(row["active_reporting"]) == 0.7222
    assert rounded(row["ast_completeness"]) == 0.565
    assert rounded(row["testing_density"]) == 205.0
    assert rounded(row["reliability_score"]) == 50.8
    assert rounded(row["resistance_mean"]) == 28.3333
    assert rounded(row["strict_trend"]) == 28.3333
    assert rounded(row["resistance_yoy"]) == -11.6667
    assert row["flagged"] is False


def test_country_year_scores_and_gap_flags(spark):
    rows = M.country_year_measures(make_star(spark)).collect()
    got = {(r["country"], r["year"]): (rounded(r["reliability_score"]), r["flagged"]) for r in rows}
    assert got[("Aland", 2019)] == (44.0, False)
    assert got[("Borvia", 2019)] == (28.8, True)
    assert got[("Aland", 2020)] == (78.0, False)
    assert got[("Borvia", 2020)] == (20.0, True)
    assert got[("Aland", 2022)] == (38.0, False)
    assert got[("Borvia", 2022)] == (20.4, True)
    assert got[("Aland", 2023)] == (40.0, False)
    # A country-year with no data still gets the implementation share and is flagged.
    assert got[("Aland", 2021)] == (20.0, True)
    assert len(rows) == 2 * 5


def test_summed_implementation_can_disable_the_mask(spark):
    indicators = INDICATORS + [("Lab system", "Available", 90, 90.0)]
    star = make_star(spark, indicators)
    scores = M.implementation_aggregate(star.fact_current_indicators).collect()[0]
    assert rounded(scores["implementation_score"]) == 1.4
    assert rounded(scores["implementation_score_normalized"]) == 0.4667
    rows = M.yearly_measures(star).collect()
    assert all(r["reliability_score"] >= 40 for r in rows)
    normalized = {r["year"]: r["reliability_score"] for r in M.yearly_measures(star, normalize=True).collect()}
    assert rounded(normalized[2021]) == pytest.approx(18.6667, abs=1e-4)


def test_specimen_slice_leaves_other_facts_whole(spark):
    star = make_star(spark)
    blood = {r["year"]: r for r in M.measure_table(star, ("year",), {"infection_id": "BLOOD"}).collect()}
    assert rounded(blood[2019]["ast_completeness"]) == 0.4
    unknown = {r["year"]: r for r in M.measure_table(star, ("year",), {"infection_id": "SWAB"}).collect()}
    assert all(r["ast_completeness"] is None and r["resistance_mean"] is None for r in unknown.values())
    assert rounded(unknown[2019]["active_reporting"]) == 0.75


def test_country_slice_reaches_coverage_only(spark):
    star = make_star(spark)
    rows = {r["year"]: r for r in M.measure_table(star, ("year",), {"geography_id": "Aland"}).collect()}
    assert rounded(rows[2019]["ast_completeness"]) == 0.5
    assert rounded(rows[2019]["testing_density"]) == 100.0
    assert rounded(rows[2019]["resistance_mean"]) == 15.0
    assert rounded(rows[2022]["resistance_mean"]) == 40.0
    (total,) = M.measure_table(star, (), {"geography_id": "Borvia"}).collect()
    assert rounded(total["ast_completeness"]) == 0.1
    assert rounded(total["resistance_mean"]) == 28.3333


def test_pathogen_and_antibiotic_grains(spark):
    star = make_star(spark)
    (row,) = M.measure_table(star, ("pathogen_id",)).collect()
    assert (row["pathogen"], rounded(row["resistance_mean"])) == ("E. coli", 28.3333)
    assert rounded(row["ast_completeness"]) == 0.565
    rows = {r["antibiotic"]: r for r in M.measure_table(star, ("antibiotic_id",)).collect()}
    assert len(rows) == len(MEDIANS)
    assert (rows["Drug 0"]["resistance_mean"], rows["Drug 3"]["resistance_mean"]) == (10.0, None)
    rows = M.measure_table(star, ("pathogen_id", "year"), {"antibiotic_id": "Drug 1"}).collect()
    assert {r["year"]: r["resistance_mean"] for r in rows} == {2019: 20.0, 2020: None, 2021: None, 2022: None, 2023: None}


def test_unknown_grain_is_refused(spark):
    with pytest.raises(ValueError, match="no measures by"):
        M.measure_table(make_star(spark), ("country",))
