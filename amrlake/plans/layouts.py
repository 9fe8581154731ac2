"""Export layouts: which files a cleaning job reads and what their fields are.

Each export kind is read from one line table, recognised by its file name, and
has a header line carrying a known token. Fields are positional.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column

# The nine summary columns shared by the specimen, pathogen and antibiotic exports:
# four whole-number counts, then the five-number summary of the resistance rate.
STATS_FIELDS = (
    ("ctas_reported_bcis", "bigint"),
    ("ctas_reported_bcis_ast_80", "bigint"),
    ("total_bcis", "bigint"),
    ("total_bcis_ast", "bigint"),
    ("rate_min", "double"),
    ("rate_q1", "double"),
    ("rate_median", "double"),
    ("rate_q3", "double"),
    ("rate_max", "double"),
)


@dataclass(frozen=True)
class Layout:
    export: str  # short name of the export kind
    table: str  # line table holding its files
    silver_table: str  # name of the Silver table it is cleaned into
    name_test: Callable[[Column], Column]  # file name -> is this export
    header_token: str
    fields: tuple[tuple[str, str], ...]  # (column, type) in file order

    @property
    def field_count(self) -> int:
        return len(self.fields)


COUNTRY_COVERAGE = Layout(
    export="country_coverage",
    table="coverage_lines",
    silver_table="coverage_maps",
    name_test=lambda name: name.startswith("Global maps "),
    header_token="CountryTerritoryArea",
    fields=(
        ("country", "text"),
        ("bcis_per_million", "double"),
        ("isolates", "bigint"),
        ("isolates_per_million", "double"),
        ("isolates_with_ast", "bigint"),
        ("ast_result", "double"),
    ),
)

SPECIMEN_COVERAGE = Layout(
    export="specimen_coverage",
    table="coverage_lines",
    silver_table="infection_type_macro_coverage",
    name_test=lambda name: name == "Testing coverage by infection type_All.csv",
    header_token="Year",
    fields=(("year", "int"), ("specimen", "text")) + STATS_FIELDS,
)

PATHOGEN_ANTIBIOTIC = Layout(
    export="pathogen_antibiotic",
    table="signal_lines",
    silver_table="pathogen_antibiotic_coverage",
    name_test=lambda name: name.startswith("Testing coverage by bacterial "),
    header_token="Year",
    fields=(("year", "int"), ("specimen", "text"), ("pathogen", "text"), ("antibiotic", "text"))
    + STATS_FIELDS,
)

PATHOGEN_INFECTION = Layout(
    export="pathogen_infection",
    table="signal_lines",
    silver_table="pathogen_infection_coverage",
    name_test=lambda name: name.startswith(
        "Testing coverage by infection type and bacterial pathogen"
    ),
    header_token="Year",
    fields=(("year", "int"), ("specimen", "text"), ("pathogen", "text")) + STATS_FIELDS,
)

INDICATORS = Layout(
    export="indicators",
    table="indicator_lines",
    silver_table="system_indicators",
    name_test=lambda name: name.endswith("implementation indicators_All.csv"),
    header_token="Names",
    fields=(("status", "text"), ("cta_count", "bigint"), ("percentage", "double")),
)

REPORTING_STATUS = Layout(
    export="reporting_status",
    table="system_lines",
    silver_table="cta_reporting_status",
    name_test=lambda name: name.startswith("Numbers of CTAs reporting data to "),
    header_token="Year",
    fields=(
        ("year", "int"),
        ("total_ctas", "bigint"),
        ("enrolled_ctas", "bigint"),
        ("reporting_any_bci", "bigint"),
        ("reporting_80_ast", "bigint"),
    ),
)

LAYOUTS = (
    COUNTRY_COVERAGE,
    SPECIMEN_COVERAGE,
    PATHOGEN_ANTIBIOTIC,
    PATHOGEN_INFECTION,
    INDICATORS,
    REPORTING_STATUS,
)
