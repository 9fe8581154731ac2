"""Data-quality audits of the landing zone and the Silver and Gold tables.

Each audit is a distributed scan with at most one aggregation; none changes
what the cleaning jobs produce.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amrlake.functions.parsing import (
    has_unicode_escape,
    is_bad_number,
    number_text,
    repair_unicode_escapes,
    unquote,
)
from amrlake.plans.layouts import LAYOUTS, Layout
from amrlake.plans.silver import (
    SILVER_COLUMNS,
    STATS_COLUMNS,
    data_lines,
    export_lines,
    pathogen_antibiotic_rows,
    pathogen_infection_rows,
    raw_country,
    silver_rows,
)
from amrlake.plans.star import Star
from amrlake.sources.landing import LINE_TABLES, file_name, name_year_after_last_underscore, read_lines
from amrlake.sources.storage import write_and_publish

RATE_COLUMNS = ["rate_min", "rate_q1", "rate_median", "rate_q3", "rate_max"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def late_year_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per resistance export file, the rows whose year differs from the year in the file name."""
    lines = read_lines(spark, source_dir, "signal_lines")
    rows = _union(
        [
            pathogen_antibiotic_rows(lines).select("file_path", "year"),
            pathogen_infection_rows(lines).select("file_path", "year"),
        ]
    )
    named = rows.withColumn("name_year", name_year_after_last_underscore(file_name(F.col("file_path"))))
    named = named.where(F.col("name_year").isNotNull())
    other = F.col("year").isNull() | (F.col("year") != F.col("name_year"))
    per_file = named.groupBy("file_path", "name_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(other, 1)).alias("other_year_rows"),
        F.min(F.when(other, F.col("year"))).alias("min_year"),
        F.max(F.when(other, F.col("year"))).alias("max_year"),
    )
    return per_file.where(F.col("other_year_rows") > 0).select(
        "file_path", "name_year", "rows", "other_year_rows", "min_year", "max_year"
    )


def bad_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Data lines of one export whose field count or numbers do not fit its layout."""
    data = data_lines(lines, layout)
    wrong_count = F.size("fields") != F.lit(layout.field_count)
    numeric = [
        is_bad_number(F.get(F.col("fields"), index), kind)
        for index, (_, kind) in enumerate(layout.fields)
        if kind != "text"
    ]
    bad_number = reduce(lambda a, b: a | b, numeric)
    reason = F.when(wrong_count, F.lit("field_count")).when(bad_number, F.lit("bad_number"))
    return data.select("file_path", "line_no", reason.alias("reason"), "value").where(
        F.col("reason").isNotNull()
    )


def quarantine_bad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines that do not fit their export layout, written to a quarantine table.

    A line of a file that was stored twice is listed once. The Silver tables are
    computed independently and keep every row.
    """
    frames = [bad_lines(read_lines(spark, source_dir, layout.table), layout) for layout in LAYOUTS]
    listed = _union(frames).dropDuplicates(["file_path", "line_no"])
    return write_and_publish(spark, listed, "silver", "quarantine_lines")


def first_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Per file of one export, ``header``: the number and fields of its first header line, or NULL."""
    token = layout.header_token
    # Only lines that hold the header's word are split into fields.
    candidates = lines.withColumn("value", F.when(F.col("value").contains(token), F.col("value")))
    is_header = F.exists("fields", lambda f: number_text(f) == F.lit(token))
    return export_lines(candidates, layout).groupBy("file_path").agg(
        F.min(F.when(is_header, F.struct("line_no", "fields"))).alias("header")
    )


def header_checks(lines: DataFrame, layout: Layout) -> DataFrame:
    """First header line of every file of one export, with its field count."""
    header_fields = F.when(F.col("header").isNotNull(), F.size("header.fields"))
    return first_headers(lines, layout).select(
        "file_path",
        F.lit(layout.export).alias("export"),
        F.col("header.line_no").alias("header_line_no"),
        header_fields.cast("int").alias("header_fields"),
        F.lit(layout.field_count).alias("expected_fields"),
        F.coalesce(header_fields == F.lit(layout.field_count), F.lit(False)).alias("valid"),
    )


def check_file_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag export files whose header line is missing or has the wrong field count."""
    frames = [header_checks(read_lines(spark, source_dir, layout.table), layout) for layout in LAYOUTS]
    return _union(frames)


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean column names from each export's header: ASCII letters and digits only."""
    frames = []
    for layout in LAYOUTS:
        headers = first_headers(read_lines(spark, source_dir, layout.table), layout)
        frames.append(
            headers.select(
                "file_path", F.posexplode("header.fields").alias("position", "raw")
            ).select(
                "file_path",
                (F.col("position") + 1).cast("int").alias("position"),
                unquote(F.col("raw")).alias("raw_name"),
            )
        )
    names = _union(frames).withColumn(
        "column_name", F.regexp_replace("raw_name", "[^A-Za-z0-9]", "")
    )
    same_name = Window.partitionBy("file_path", "column_name")
    return names.withColumn("collision", F.count(F.lit(1)).over(same_name) > 1).select(
        "file_path", "position", "raw_name", "column_name", "collision"
    )


def silver_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts per column of each Silver table."""
    frames = []
    for table, columns in SILVER_COLUMNS.items():
        rows = silver_rows(spark, source_dir, table)
        counts = rows.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns],
        )
        long = counts.unpivot("row_count", columns, "column_name", "null_count")
        frames.append(
            long.select(
                F.lit(table).alias("table_name"),
                "column_name",
                "row_count",
                F.col("null_count").cast("long").alias("null_count"),
            )
        )
    return _union(frames)


def _out_of_order(rates: list[str]) -> Column:
    present = F.filter(F.array(*[F.col(c) for c in rates]), lambda x: x.isNotNull())
    unordered = F.array_sort(present) != present
    out_of_range = F.exists(present, lambda x: (x < 0) | (x > 100))
    return unordered | out_of_range


def stats_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resistance summaries whose five numbers are out of order or outside 0-100."""
    lines = read_lines(spark, source_dir, "signal_lines")
    antibiotic = pathogen_antibiotic_rows(lines).select(
        F.lit("pathogen_antibiotic").alias("source"), "year", "specimen", "pathogen", "antibiotic", *RATE_COLUMNS
    )
    infection = pathogen_infection_rows(lines).select(
        F.lit("pathogen_infection").alias("source"),
        "year",
        "specimen",
        "pathogen",
        F.lit(None).cast("string").alias("antibiotic"),
        *RATE_COLUMNS,
    )
    return antibiotic.unionByName(infection).where(_out_of_order(RATE_COLUMNS))


def coverage_count_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage rows reporting more isolates with AST than isolates."""
    rows = silver_rows(spark, source_dir, "coverage_maps")
    bad = rows.where(F.col("isolates_with_ast") > F.col("isolates"))
    return bad.select(
        "year",
        "specimen",
        "country",
        "isolates",
        "isolates_with_ast",
        (F.col("isolates_with_ast") - F.col("isolates")).alias("excess"),
    )


def overlapping_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resistance grains reported by more than one row, across lines and files."""
    rows = pathogen_antibiotic_rows(read_lines(spark, source_dir, "signal_lines"))
    grain = ["year", "specimen", "pathogen", "antibiotic"]
    metrics = F.struct(*[F.col(c) for c in STATS_COLUMNS])
    per_grain = rows.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("file_path").alias("files"),
        F.min(metrics).alias("least"),
        F.max(metrics).alias("most"),
    )
    return per_grain.where(F.col("copies") > 1).select(
        *grain, "copies", "files", F.col("least").eqNullSafe(F.col("most")).alias("identical")
    )


def unmatched_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose dimension lookup found no member, per fact and key."""
    star = Star.from_landing(spark, source_dir)
    checks = {
        "fact_country_coverage": ["geography_id", "infection_id"],
        "fact_global_pathogen": ["infection_id", "pathogen_id"],
        "fact_global_amr": ["infection_id", "pathogen_id"],
    }
    frames = []
    for fact, keys in checks.items():
        counts = star.aggregate(fact, keys, F.count(F.lit(1)).alias("rows")).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
            *[F.coalesce(F.sum(F.when(F.col(k).isNull(), F.col("rows"))), F.lit(0)).alias(k) for k in keys],
        )
        long = counts.unpivot("rows", keys, "key_column", "null_key_rows")
        frames.append(
            long.select(
                F.lit(fact).alias("fact"),
                "key_column",
                "rows",
                F.col("null_key_rows").cast("long").alias("null_key_rows"),
            )
        )
    return _union(frames)


def repaired_country_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country names exported with <U+XXXX> escapes, with their repaired text."""
    raw = raw_country(read_lines(spark, source_dir, "coverage_lines"))
    escaped = raw.where(has_unicode_escape(F.col("raw_country")))
    return escaped.groupBy("raw_country").agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_country", repair_unicode_escapes(F.col("raw_country")).alias("country"), "rows"
    )



def duplicate_files_by_content(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files whose lines are exactly those of another file under a different path.

    Each file gets a fingerprint from its line count and two 64-bit hashes of its
    numbered lines, summed exactly; files are grouped by fingerprint, never by
    comparing pairs. A line stored twice counts once.
    """
    frames = []
    for table in LINE_TABLES:
        lines = read_lines(spark, source_dir, table).dropDuplicates(["file_path", "line_no"])
        frames.append(
            lines.groupBy("file_path").agg(
                F.count(F.lit(1)).alias("lines"),
                F.sum(F.xxhash64("line_no", "value").cast("decimal(38,0)")).alias("_h1"),
                F.sum(F.xxhash64(F.lit(1), "value", "line_no").cast("decimal(38,0)")).alias("_h2"),
            )
        )
    files = _union(frames)
    group = Window.partitionBy("lines", "_h1", "_h2")
    grouped = files.select(
        "file_path",
        "lines",
        F.count(F.lit(1)).over(group).alias("copies"),
        F.min("file_path").over(group).alias("first_path"),
    )
    return grouped.where(F.col("copies") > 1)
