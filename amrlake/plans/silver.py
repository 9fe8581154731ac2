"""Cleaning jobs: landed export lines into the six typed Silver tables.

All six jobs share one routine driven by a :class:`~amrlake.plans.layouts.Layout`:
select the export's files by name, drop preamble noise and header lines, split
each remaining line at commas outside quotes, and type the fields by position.
The indicator export additionally carries section titles down to their rows.

Every step is a narrow, per-line transformation except the indicator title
fill, so the jobs scale with the number of executors and never move lines
between tasks unless a section title must be carried.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.functions.parsing import (
    field_text,
    has_header_field,
    infection_type,
    noise_line,
    repair_unicode_escapes,
    split_fields,
    typed_frame,
    unquote,
)
from amrlake.operators.fill import forward_fill
from amrlake.plans.layouts import (
    COUNTRY_COVERAGE,
    INDICATORS,
    PATHOGEN_ANTIBIOTIC,
    PATHOGEN_INFECTION,
    REPORTING_STATUS,
    SPECIMEN_COVERAGE,
    STATS_FIELDS,
    Layout,
)
from amrlake.sources.landing import file_name, name_specimen, name_year_between, read_lines
from amrlake.sources.storage import write_and_publish

STATS_COLUMNS = [name for name, _ in STATS_FIELDS]

# Output columns of each Silver table, in order.
SILVER_COLUMNS = {
    "coverage_maps": [
        "year",
        "specimen",
        "infection_type",
        "country",
        "bcis_per_million",
        "isolates",
        "isolates_per_million",
        "isolates_with_ast",
        "ast_result",
    ],
    "infection_type_macro_coverage": ["year", "infection_type", "specimen"] + STATS_COLUMNS,
    "pathogen_antibiotic_coverage": ["year", "specimen", "pathogen", "antibiotic"] + STATS_COLUMNS,
    "pathogen_infection_coverage": ["year", "specimen", "pathogen"] + STATS_COLUMNS,
    "system_indicators": ["indicator", "status", "cta_count", "percentage"],
    "cta_reporting_status": [
        "year",
        "total_ctas",
        "enrolled_ctas",
        "reporting_any_bci",
        "reporting_80_ast",
    ],
}

LINEAGE = ["file_path", "line_no"]


def export_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Lines of the layout's files, with their raw fields split out.

    The split is produced by a generator over a one-element array, so it is
    computed once per line: later filters on the fields cannot be pushed below
    it, which would otherwise repeat the split inside every predicate.
    """
    named = spread(lines.where(layout.name_test(file_name(F.col("file_path")))))
    return named.select("*", F.explode(F.array(split_fields(F.col("value")))).alias("fields"))


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over all cores when the scan yields fewer tasks than cores.

    Parsing is CPU-bound while a Parquet file is split only at row groups, so a
    few large files can leave most cores idle. Lines are hashed on their key,
    which is deterministic and spreads even a single huge file evenly. With
    enough scan tasks (the usual case on a cluster) nothing is shuffled. A
    micro-batch of a stream holds few files, so stream lines are always spread.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if not lines.isStreaming and lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores, "file_path", "line_no")


def kept_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Lines that survive noise and header removal (titles included for indicators)."""
    parsed = export_lines(lines.where(~noise_line(F.col("value"))), layout)
    token = layout.header_token
    is_header = F.col("value").contains(token) & has_header_field(F.col("fields"), token)
    return parsed.where(~is_header)


def data_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Lines that become rows: kept lines with a comma outside quotes."""
    return kept_lines(lines, layout).where(F.size("fields") > 1)


def typed_rows(df: DataFrame, layout: Layout, keep: list[str] | None = None) -> DataFrame:
    """The layout's typed columns (plus ``keep``) from lines carrying ``fields``."""
    return typed_frame(df, "fields", layout.fields, list(LINEAGE if keep is None else keep))


def country_coverage_rows(lines: DataFrame) -> DataFrame:
    """Silver coverage rows plus their source ``file_path`` and ``line_no``."""
    rows = typed_rows(data_lines(lines, COUNTRY_COVERAGE), COUNTRY_COVERAGE)
    name = file_name(F.col("file_path"))
    return rows.select(
        *LINEAGE,
        name_year_between(name).alias("year"),
        name_specimen(name).alias("specimen"),
        infection_type(name_specimen(name)).alias("infection_type"),
        repair_unicode_escapes(F.col("country")).alias("country"),
        "bcis_per_million",
        "isolates",
        "isolates_per_million",
        "isolates_with_ast",
        "ast_result",
    )


def specimen_coverage_rows(lines: DataFrame) -> DataFrame:
    rows = typed_rows(data_lines(lines, SPECIMEN_COVERAGE), SPECIMEN_COVERAGE)
    return rows.select(
        *LINEAGE,
        "year",
        infection_type(F.col("specimen"), unknown_passes=True).alias("infection_type"),
        "specimen",
        *STATS_COLUMNS,
    )


def pathogen_antibiotic_rows(lines: DataFrame) -> DataFrame:
    return typed_rows(data_lines(lines, PATHOGEN_ANTIBIOTIC), PATHOGEN_ANTIBIOTIC)


def pathogen_infection_rows(lines: DataFrame) -> DataFrame:
    return typed_rows(data_lines(lines, PATHOGEN_INFECTION), PATHOGEN_INFECTION)


def reporting_status_rows(lines: DataFrame) -> DataFrame:
    return typed_rows(data_lines(lines, REPORTING_STATUS), REPORTING_STATUS)


def indicator_rows(lines: DataFrame, block_size: int | None = None) -> DataFrame:
    """Unstack sectioned indicator exports: each row takes the title above it.

    Titles are lines without a comma outside quotes; sections never cross files.
    """
    kept = kept_lines(lines, INDICATORS)
    is_title = F.size("fields") <= 1
    title_text = field_text(F.get(F.col("fields"), 0))
    kwargs = {} if block_size is None else {"block_size": block_size}
    filled = forward_fill(kept, "file_path", "line_no", is_title, title_text, "indicator", **kwargs)
    rows = filled.where(F.size("fields") > 1)
    return typed_rows(rows, INDICATORS, LINEAGE + ["indicator"])


ROW_BUILDERS = {
    "coverage_maps": ("coverage_lines", country_coverage_rows),
    "infection_type_macro_coverage": ("coverage_lines", specimen_coverage_rows),
    "pathogen_antibiotic_coverage": ("signal_lines", pathogen_antibiotic_rows),
    "pathogen_infection_coverage": ("signal_lines", pathogen_infection_rows),
    "system_indicators": ("indicator_lines", indicator_rows),
    "cta_reporting_status": ("system_lines", reporting_status_rows),
}


def silver_rows(spark: SparkSession, source_dir: str, table: str, lineage: bool = False) -> DataFrame:
    """One Silver table computed from the landing zone, optionally with lineage columns."""
    line_table, builder = ROW_BUILDERS[table]
    rows = builder(read_lines(spark, source_dir, line_table))
    columns = (LINEAGE if lineage else []) + SILVER_COLUMNS[table]
    return rows.select(*columns)


@dataclass
class SilverTables:
    """The six Silver tables as DataFrames (computed lazily or read from storage)."""

    coverage_maps: DataFrame
    infection_type_macro_coverage: DataFrame
    pathogen_antibiotic_coverage: DataFrame
    pathogen_infection_coverage: DataFrame
    system_indicators: DataFrame
    cta_reporting_status: DataFrame

    @classmethod
    def from_landing(cls, spark: SparkSession, source_dir: str) -> "SilverTables":
        return cls(**{name: silver_rows(spark, source_dir, name) for name in SILVER_COLUMNS})

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "SilverTables":
        return cls(**{name: spark.read.parquet(f"{root}/{name}") for name in SILVER_COLUMNS})

    def items(self):
        return [(name, getattr(self, name)) for name in SILVER_COLUMNS]


def raw_country(lines: DataFrame) -> DataFrame:
    """The unquoted country field of each coverage data line, before escape repair."""
    return data_lines(lines, COUNTRY_COVERAGE).select(
        *LINEAGE, F.nullif(unquote(F.get(F.col("fields"), 0)), F.lit("")).alias("raw_country")
    )


# Jobs: each cleans one export kind from the landing zone and writes its Silver table.


def _clean(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return write_and_publish(spark, silver_rows(spark, source_dir, table), "silver", table)


def clean_country_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-year, per-specimen country coverage exports -> Silver ``coverage_maps``."""
    return _clean(spark, source_dir, "coverage_maps")


def clean_specimen_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Specimen-level coverage summaries -> Silver ``infection_type_macro_coverage``."""
    return _clean(spark, source_dir, "infection_type_macro_coverage")


def clean_pathogen_antibiotic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pathogen-by-antibiotic resistance exports -> Silver ``pathogen_antibiotic_coverage``."""
    return _clean(spark, source_dir, "pathogen_antibiotic_coverage")


def clean_pathogen_infection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infection-type-by-pathogen exports -> Silver ``pathogen_infection_coverage``."""
    return _clean(spark, source_dir, "pathogen_infection_coverage")


def clean_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sectioned implementation-indicator exports -> long Silver ``system_indicators``."""
    return _clean(spark, source_dir, "system_indicators")


def clean_reporting_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly CTA enrolment and reporting counts -> Silver ``cta_reporting_status``."""
    return _clean(spark, source_dir, "cta_reporting_status")
