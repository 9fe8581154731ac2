"""Cleaning rules on small hand-made exports.

Every line below is made up for the tests; names and numbers are invented.
"""

from __future__ import annotations

import pytest

from amrlake.plans.layouts import COUNTRY_COVERAGE
from amrlake.plans.quality import bad_lines, quarantine_bad_lines
from amrlake.plans.silver import (
    country_coverage_rows,
    indicator_rows,
    pathogen_antibiotic_rows,
    reporting_status_rows,
    specimen_coverage_rows,
)

COVERAGE_FILE = "Bronze_Landing/Coverage_Layer/N0000009/Global maps of testing coverage by infection type_2021-BLOOD.csv"


def lines_frame(spark, path, lines):
    rows = [(path, index + 1, text) for index, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no long, value string")


def collect(df, columns):
    return sorted((tuple(row[c] for c in columns) for row in df.collect()), key=repr)


def test_country_coverage_rules(spark):
    lines = lines_frame(
        spark,
        COVERAGE_FILE,
        [
            "Filters",
            "Region filter: All",
            "",
            '"CountryTerritoryArea","a","b","c","d","e"',
            '"Aland",120.5,300,40.25,270,90',
            '"Borvia",NA,-,,NA,NA',
            '"Corva, Republic of",10,12.7,1.5, 6 ,50',
            '"C<U+00F4>te d<U+2019>Ivoire",5,8,0.5,4,50',
            '"Dorne",7',
            '"Esta","1e+05","1e+05",NaN,"12",Inf,extra',
            "Source: made-up export",
        ],
    )
    got = collect(
        country_coverage_rows(lines),
        ["year", "specimen", "infection_type", "country", "bcis_per_million", "isolates",
         "isolates_per_million", "isolates_with_ast", "ast_result"],
    )
    head = (2021, "BLOOD", "Bloodstream")
    assert got == sorted(
        [
            head + ("Aland", 120.5, 300, 40.25, 270, 90.0),
            head + ("Borvia", None, None, None, None, None),
            head + ("Corva, Republic of", 10.0, 12, 1.5, 6, 50.0),
            head + ("Côte d’Ivoire", 5.0, 8, 0.5, 4, 50.0),
            head + ("Dorne", 7.0, None, None, None, None),
            head + ("Esta", 100000.0, None, None, 12, None),
        ],
        key=repr,
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("Global maps of testing coverage by infection type_2021-SWAB.csv", (2021, "SWAB", "Unknown")),
        ("Global maps of testing coverage by infection type_latest.csv", (None, None, "Unknown")),
        ("Global maps of testing coverage by infection type_2020-URINE.csv", (2020, "URINE", "Urinary tract")),
    ],
)
def test_year_and_specimen_come_from_the_file_name(spark, name, expected):
    lines = lines_frame(spark, f"Bronze_Landing/Coverage_Layer/N0000009/{name}", ['"Aland",1,2,3,4,5'])
    row = country_coverage_rows(lines).collect()[0]
    assert (row["year"], row["specimen"], row["infection_type"]) == expected


def test_indicator_sections(spark):
    path = "Bronze_Landing/System_Layer/Surveillance implementation indicators_All.csv"
    lines = lines_frame(
        spark,
        path,
        [
            "Filters",
            '"Orphan",1,2',
            "Reference lab",
            '"Names","n","pct"',
            '"Available",30,30',
            '"Not available",70,70',
            "",
            '"Quality checks, external"',
            '"Names","n","pct"',
            '"Available","20","20"',
            '"Not available",80,NA',
        ],
    )
    copy = lines_frame(spark, path.replace("_All.csv", "_All (1).csv"), ['"Ignored",1,1'])
    got = collect(indicator_rows(lines.unionByName(copy)), ["indicator", "status", "cta_count", "percentage"])
    assert got == sorted(
        [
            (None, "Orphan", 1, 2.0),
            ("Reference lab", "Available", 30, 30.0),
            ("Reference lab", "Not available", 70, 70.0),
            ("Quality checks, external", "Available", 20, 20.0),
            ("Quality checks, external", "Not available", 80, None),
        ],
        key=repr,
    )


def test_sections_never_cross_files_and_tiny_blocks_agree(spark):
    first = "Bronze_Landing/System_Layer/A/Surveillance implementation indicators_All.csv"
    second = "Bronze_Landing/System_Layer/B/Surveillance implementation indicators_All.csv"
    lines = lines_frame(spark, first, ["Title one", '"Available",1,1', '"Unknown",2,2', "Title two", '"Available",3,3'])
    lines = lines.unionByName(lines_frame(spark, second, ['"Available",4,4', "Title three", '"Unknown",5,5']))
    columns = ["file_path", "line_no", "indicator", "status"]
    wide = collect(indicator_rows(lines), columns)
    narrow = collect(indicator_rows(lines, block_size=2), columns)
    assert wide == narrow
    assert [(r[2], r[3]) for r in sorted(wide, key=lambda r: (r[0], r[1]))] == [
        ("Title one", "Available"),
        ("Title one", "Unknown"),
        ("Title two", "Available"),
        (None, "Available"),
        ("Title three", "Unknown"),
    ]


def test_signal_and_status_lines(spark):
    antibiotic_file = "Bronze_Landing/AMR_Signal_Layer/N0000009/Testing coverage by bacterial pathogen and antibiotic_2020.csv"
    lines = lines_frame(
        spark,
        antibiotic_file,
        [
            '"Year","Specimen","PathogenName","AntibioticName","a","b","c","d","e","f","g","h","i"',
            '2020,"BLOOD","E. coli","Drug A",5,4,100,80,1,10,20,30,90',
            '2020,"BLOOD","E. coli","",5,4,100,80,1,10,20,30,90',
            '2020,"BLOOD","E. coli","NA",5,4,100,80,NA,NA,NA,NA,NA',
            '2020,"BLOOD","E. coli","Yearomycin",5,4,100,80,1,10,20,30,90',
        ],
    )
    got = collect(pathogen_antibiotic_rows(lines), ["antibiotic", "rate_median"])
    assert got == sorted([("Drug A", 20.0), (None, 20.0), ("NA", None), ("Yearomycin", 20.0)], key=repr)

    status_file = "Bronze_Landing/System_Layer/N0000009/Numbers of CTAs reporting data to the surveillance system_All.csv"
    status = lines_frame(
        spark, status_file, ['"Year","Total","Enrolled","Any","AST"', '"2021","278","196","151","87"', "2024,194,130,100,60"]
    )
    got = collect(reporting_status_rows(status), ["year", "total_ctas", "reporting_80_ast"])
    assert got == [(2021, 278, 87), (2024, 194, 60)]


def test_specimen_summary_passes_unknown_codes(spark):
    path = "Bronze_Landing/Coverage_Layer/N0000009/Testing coverage by infection type_All.csv"
    lines = lines_frame(spark, path, ['2020,"SWAB",5,4,100,80,NA,NA,NA,NA,NA', '2020,"STOOL",5,4,100,80,1,2,3,4,5'])
    got = collect(specimen_coverage_rows(lines), ["infection_type", "specimen", "rate_median"])
    assert got == sorted([("SWAB", "SWAB", None), ("Gastrointestinal", "STOOL", 3.0)], key=repr)


def test_quarantine_reasons(spark):
    lines = lines_frame(
        spark,
        COVERAGE_FILE,
        [
            '"CountryTerritoryArea","a","b","c","d","e"',
            '"Aland",120.5,300,40.25,270,90',
            '"Borvia",NA,-,,NA,NA',
            '"Corva",10,12.7,1.5,6,50',
            '"Dorne",7',
            '"Esta",NaN,1,1,1,1',
            '"Fira",1,1e+05,1,1,1',
            '"Gale",1e+05,1,1,1,1',
            '"Hove","2","3","4","5","6",extra',
        ],
    )
    got = sorted((r["line_no"], r["reason"]) for r in bad_lines(lines, COUNTRY_COVERAGE).collect())
    assert got == [(4, "bad_number"), (5, "field_count"), (6, "bad_number"), (7, "bad_number"), (9, "field_count")]


def test_a_file_stored_twice_is_quarantined_once(spark, scratch):
    lines = lines_frame(spark, COVERAGE_FILE, ['"Dorne",7', '"Esta",1,1,1,1,1'])
    for table in ("coverage_lines", "signal_lines", "system_lines", "indicator_lines"):
        stored = lines.unionAll(lines) if table == "coverage_lines" else lines.limit(0)
        stored.write.parquet(f"{scratch}/{table}.parquet")
    assert [(r["line_no"], r["reason"]) for r in quarantine_bad_lines(spark, scratch).collect()] == [(1, "field_count")]
