"""Approximate summaries stay within their stated error of exact answers."""

from __future__ import annotations

from collections import defaultdict

from amrlake.plans import reports
from amrlake.plans.star import Star


def exact_rank_ok(values, got, fraction, slack):
    ordered = sorted(values)
    n = len(ordered)
    target = fraction * n
    lows = [i for i, v in enumerate(ordered) if v == got]
    assert lows, f"{got} is not an input value"
    # Any position of the returned value may be the one meant.
    return min(abs((i + 1) - target) for i in lows) <= max(slack * n, 1) + 1


def test_density_quartiles_are_input_values_within_one_percent(spark, mid_dir):
    star = Star.from_landing(spark, mid_dir)
    values = defaultdict(list)
    for row in star.fact("fact_country_coverage", ()).collect():
        if row["bcis_per_million"] is not None:
            values[row["year"]].append(row["bcis_per_million"])
    result = reports.density_quantiles_by_year(spark, mid_dir).collect()
    assert {r["year"] for r in result} == set(values)
    for row in result:
        vals = values[row["year"]]
        assert row["n"] == len(vals)
        for fraction, column in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert exact_rank_ok(vals, row[column], fraction, 0.01)


def test_resistance_quartiles_per_pathogen(spark, small_dir):
    star = Star.from_landing(spark, small_dir)
    values = defaultdict(list)
    for row in star.fact("fact_global_amr", ("pathogen_id",)).collect():
        if row["rate_median"] is not None:
            values[(row["pathogen_id"], row["year"])].append(row["rate_median"])
    result = reports.resistance_quartiles_by_pathogen(spark, small_dir).collect()
    assert {(r["pathogen_id"], r["year"]) for r in result} == set(values)
    for row in result:
        vals = values[(row["pathogen_id"], row["year"])]
        assert row["n"] == len(vals)
        for fraction, column in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert exact_rank_ok(vals, row[column], fraction, 0.01)


def test_reporting_countries_within_five_percent(spark, mid_dir):
    star = Star.from_landing(spark, mid_dir)
    exact = defaultdict(set)
    codes = {r["infection_id"]: r["specimen"] for r in star.dim_infection.collect()}
    for row in star.fact("fact_country_coverage", ("geography_id", "infection_id")).collect():
        if row["geography_id"] is not None:
            exact[(row["year"], codes.get(row["infection_id"]))].add(row["geography_id"])
    result = reports.approx_reporting_countries_by_year(spark, mid_dir).collect()
    assert {(r["year"], r["specimen"]) for r in result} == set(exact)
    for row in result:
        true = len(exact[(row["year"], row["specimen"])])
        assert abs(row["countries"] - true) <= 0.05 * true


def test_heatmap_matches_the_long_form(spark, small_dir):
    wide = reports.report_heatmap(spark, small_dir).collect()
    long = reports.pathogen_antibiotic_resistance(spark, small_dir).collect()
    expected = {(r["pathogen_id"], r["antibiotic"]): r["resistance_mean"] for r in long}
    got = {}
    for row in wide:
        for antibiotic, value in row["resistance"].items():
            got[(row["pathogen_id"], antibiotic)] = value
    expected = {k: v for k, v in expected.items() if v is not None and k[1] is not None}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
