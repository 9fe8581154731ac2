"""DuckDB SQL stating what the audit, landing-log, refresh and incremental queries return."""

from __future__ import annotations

from amrlake.functions.parsing import DOUBLE_PATTERN, STRICT_WHOLE_PATTERN
from amrlake.plans.layouts import (
    COUNTRY_COVERAGE,
    LAYOUTS,
    PATHOGEN_ANTIBIOTIC,
    PATHOGEN_INFECTION,
)
from amrlake.plans.silver import SILVER_COLUMNS
from amrlake.plans.silver_sql import (
    FILE_NAME,
    NAME_TESTS,
    SILVER_SQL,
    _q,
    data_rows_sql,
    kept_lines_sql,
    sql_number_text,
    sql_repair,
    sql_unquote,
    with_silver,
)
from amrlake.plans.star_sql import STAR_CTES, with_star

NAME_YEAR = f"TRY_CAST(nullif(regexp_extract({FILE_NAME}, '_([0-9]{{4}})[^_]*$', 1), '') AS INTEGER)"
NAME_SPECIMEN = f"nullif(regexp_extract({FILE_NAME}, '-([A-Z]+)\\.csv', 1), '')"
RATES = ["rate_min", "rate_q1", "rate_median", "rate_q3", "rate_max"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


LATE_YEAR_LINES_SQL = f"""
WITH rows AS (
  SELECT file_path, year FROM ({data_rows_sql(PATHOGEN_ANTIBIOTIC)})
  UNION ALL SELECT file_path, year FROM ({data_rows_sql(PATHOGEN_INFECTION)})
), named AS (SELECT file_path, year, {NAME_YEAR} AS name_year FROM rows)
SELECT file_path, name_year, count(*) AS rows,
       count(*) FILTER (WHERE year IS NULL OR year <> name_year) AS other_year_rows,
       min(year) FILTER (WHERE year IS NULL OR year <> name_year) AS min_year,
       max(year) FILTER (WHERE year IS NULL OR year <> name_year) AS max_year
FROM named WHERE name_year IS NOT NULL
GROUP BY file_path, name_year
HAVING count(*) FILTER (WHERE year IS NULL OR year <> name_year) > 0
"""


def _bad_number(field: str, kind: str) -> str:
    t = sql_number_text(field)
    pattern = DOUBLE_PATTERN if kind == "double" else STRICT_WHOLE_PATTERN
    return f"(NOT {t} IN ('', 'NA', '-') AND NOT regexp_matches({t}, {_q(pattern)}))"


def _quarantine(layout) -> str:
    numeric = [
        _bad_number(f"fields[{i + 1}]", kind) for i, (_, kind) in enumerate(layout.fields) if kind != "text"
    ]
    bad = " OR ".join(numeric)
    return f"""
SELECT file_path, line_no,
       CASE WHEN len(fields) <> {layout.field_count} THEN 'field_count'
            WHEN {bad} THEN 'bad_number' END AS reason, value
FROM ({kept_lines_sql(layout)}) WHERE len(fields) > 1"""


QUARANTINE_BAD_LINES_SQL = (
    "SELECT DISTINCT * FROM ("
    + _union([_quarantine(layout) for layout in LAYOUTS])
    + ") WHERE reason IS NOT NULL"
)


def _headers(layout) -> str:
    token = _q(layout.header_token)
    is_header = f"list_bool_or(list_transform(fields, lambda f: {sql_number_text('f')} = {token}))"
    return f"""
SELECT file_path, '{layout.export}' AS export,
       min(line_no) FILTER (WHERE {is_header}) AS header_line_no,
       arg_min(len(fields), line_no) FILTER (WHERE {is_header})::INTEGER AS header_fields,
       {layout.field_count} AS expected_fields
FROM (SELECT file_path, line_no, regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
      FROM {layout.table} WHERE {NAME_TESTS[layout.export]})
GROUP BY file_path"""


HEADER_CHECKS = _union([_headers(layout) for layout in LAYOUTS])

CHECK_FILE_HEADERS_SQL = f"""
SELECT file_path, export, header_line_no, header_fields, expected_fields,
       coalesce(header_fields = expected_fields, false) AS valid
FROM ({HEADER_CHECKS})
"""


def _header_fields(layout) -> str:
    return f"""
SELECT DISTINCT h.file_path, l.line_no,
       regexp_extract_all(',' || l.value, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
FROM ({_headers(layout)}) h JOIN {layout.table} l
  ON l.file_path = h.file_path AND l.line_no = h.header_line_no"""


NORMALIZE_HEADERS_SQL = f"""
WITH heads AS ({_union([_header_fields(layout) for layout in LAYOUTS])}),
names AS (
  SELECT file_path, (i)::INTEGER AS position, {sql_unquote('fields[i]')} AS raw_name
  FROM (SELECT file_path, fields, generate_subscripts(fields, 1) AS i FROM heads)
),
clean AS (SELECT *, regexp_replace(raw_name, '[^A-Za-z0-9]', '', 'g') AS column_name FROM names)
SELECT file_path, position, raw_name, column_name,
       count(*) OVER (PARTITION BY file_path, column_name) > 1 AS collision
FROM clean
"""


def _null_profile() -> str:
    parts = []
    for table, columns in SILVER_COLUMNS.items():
        for column in columns:
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({column}) AS null_count FROM {table}"
            )
    return with_silver(_union(parts))


SILVER_NULL_PROFILE_SQL = _null_profile()

_RATE_LIST = "[" + ", ".join(RATES) + "]"
_PRESENT = f"list_filter({_RATE_LIST}, lambda x: x IS NOT NULL)"

STATS_ORDER_VIOLATIONS_SQL = with_silver(
    f"""
SELECT * FROM (
  SELECT 'pathogen_antibiotic' AS source, year, specimen, pathogen, antibiotic, {", ".join(RATES)}
  FROM pathogen_antibiotic_coverage
  UNION ALL
  SELECT 'pathogen_infection', year, specimen, pathogen, NULL, {", ".join(RATES)}
  FROM pathogen_infection_coverage
) WHERE {_PRESENT} <> list_sort({_PRESENT})
     OR coalesce(list_bool_or(list_transform({_PRESENT}, lambda x: x < 0 OR x > 100)), false)
"""
)

COVERAGE_COUNT_VIOLATIONS_SQL = with_silver(
    """
SELECT year, specimen, country, isolates, isolates_with_ast, isolates_with_ast - isolates AS excess
FROM coverage_maps WHERE isolates_with_ast > isolates
"""
)

OVERLAPPING_EXPORTS_SQL = f"""
SELECT year, specimen, pathogen, antibiotic, count(*) AS copies, count(DISTINCT file_path) AS files,
       count(DISTINCT row(ctas_reported_bcis, ctas_reported_bcis_ast_80, total_bcis, total_bcis_ast,
                          rate_min, rate_q1, rate_median, rate_q3, rate_max)) = 1 AS identical
FROM ({data_rows_sql(PATHOGEN_ANTIBIOTIC)})
GROUP BY year, specimen, pathogen, antibiotic
HAVING count(*) > 1
"""

UNMATCHED_FACT_KEYS_SQL = with_star(
    _union(
        [
            f"SELECT '{fact}' AS fact, '{key}' AS key_column, count(*) AS rows, "
            f"count(*) - count({key}) AS null_key_rows FROM {fact}"
            for fact, keys in (
                ("fact_country_coverage", ("geography_id", "infection_id")),
                ("fact_global_pathogen", ("infection_id", "pathogen_id")),
                ("fact_global_amr", ("infection_id", "pathogen_id")),
            )
            for key in keys
        ]
    )
)

REPAIRED_COUNTRY_NAMES_SQL = f"""
SELECT raw_country, {sql_repair('raw_country')} AS country, count(*) AS rows
FROM (SELECT nullif({sql_unquote('fields[1]')}, '') AS raw_country
      FROM ({kept_lines_sql(COUNTRY_COVERAGE)}) WHERE len(fields) > 1)
WHERE regexp_matches(raw_country, '<U\\+[0-9A-Fa-f]{{4}}>')
GROUP BY raw_country
"""

# Landing log ---------------------------------------------------------------------

LINE_TABLES = ("coverage_lines", "signal_lines", "system_lines", "indicator_lines")


def _export_case(table: str) -> str:
    whens = [f"WHEN {NAME_TESTS[l.export]} THEN '{l.export}'" for l in LAYOUTS if l.table == table]
    return "CASE " + " ".join(whens) + " END"


_PRODUCED = _union(
    [f"SELECT file_path FROM ({data_rows_sql(l)})" for l in LAYOUTS if l.export != "indicators"]
    + [
        f"SELECT file_path FROM ({kept_lines_sql(l)}) WHERE len(fields) > 1"
        for l in LAYOUTS
        if l.export == "indicators"
    ]
)

FILE_INVENTORY_SQL = f"""
WITH files AS (
  {_union([f"SELECT file_path, count(DISTINCT line_no) AS line_count, {_export_case(t)} AS export FROM {t} GROUP BY file_path" for t in LINE_TABLES])}
), produced AS (SELECT file_path, count(*) AS rows FROM ({_PRODUCED}) GROUP BY file_path)
SELECT f.file_path,
       CASE WHEN len(string_split(f.file_path, '/')) > 2 THEN split_part(f.file_path, '/', 2) END AS layer,
       CASE WHEN len(string_split(f.file_path, '/')) > 3 THEN split_part(f.file_path, '/', 3) END AS network,
       split_part(f.file_path, '/', -1) AS file_name,
       f.export,
       {NAME_YEAR.replace("file_path", "f.file_path")} AS name_year,
       {NAME_SPECIMEN.replace("file_path", "f.file_path")} AS name_specimen,
       f.line_count,
       CASE WHEN f.export IS NOT NULL THEN coalesce(p.rows, 0) END AS output_rows
FROM files f LEFT JOIN produced p ON p.file_path = f.file_path
"""

DELIVERIES = "(SELECT DISTINCT ON (arrival_id) * FROM file_arrivals)"

LANDED_FILES_SQL = f"""
SELECT file_path, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT arrival_id) AS deliveries, count(DISTINCT arrival_id) > 1 AS resent
FROM {DELIVERIES} GROUP BY file_path
"""

_PRESENT_PATHS = _union([f"SELECT file_path FROM {t}" for t in LINE_TABLES])

RECONCILE_LANDING_SQL = f"""
SELECT DISTINCT file_path, 'logged_not_landed' AS status FROM file_arrivals
WHERE file_path NOT IN ({_PRESENT_PATHS})
UNION ALL
SELECT DISTINCT file_path, 'landed_not_logged' FROM ({_PRESENT_PATHS})
WHERE file_path NOT IN (SELECT file_path FROM file_arrivals)
"""

FRESHNESS_BY_YEAR_SQL = f"""
WITH inv AS ({FILE_INVENTORY_SQL}),
landed AS (SELECT file_path, min(landed_at) AS first, max(landed_at) AS last FROM file_arrivals GROUP BY file_path)
SELECT i.export, i.name_year, count(*) AS files, count(l.first) AS landed,
       min(l.first) AS first_landed_at, max(l.last) AS last_landed_at
FROM inv i LEFT JOIN landed l ON l.file_path = i.file_path
WHERE i.export IS NOT NULL
GROUP BY i.export, i.name_year
"""

_COVERAGE_WITH_PATH = SILVER_SQL["coverage_maps"].replace(
    "SELECT\n  TRY_CAST", "SELECT file_path AS source_path,\n  TRY_CAST", 1
)
_COVERAGE_COLUMNS = ", ".join(SILVER_COLUMNS["coverage_maps"])

COVERAGE_AS_OF_SQL = f"""
SELECT {_COVERAGE_COLUMNS} FROM ({_COVERAGE_WITH_PATH})
WHERE source_path IN (SELECT file_path FROM file_arrivals WHERE landed_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00')
"""

UPSERT_SILVER_BY_FILE_SQL = f"""
SELECT {_COVERAGE_COLUMNS} FROM ({_COVERAGE_WITH_PATH})
WHERE source_path IN (SELECT file_path FROM file_arrivals)
"""

ARRIVALS_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date,
       count(*) AS deliveries, count(DISTINCT file_path) AS files,
       count(*) FILTER (WHERE channel = 'resend') AS resends
FROM {DELIVERIES} GROUP BY 1
"""

# Refresh row counts ---------------------------------------------------------------

BRONZE_TO_SILVER_SQL = with_silver(
    _union([f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SILVER_COLUMNS])
)

_GOLD_NAMES = list(STAR_CTES)

BUILD_STAR_SCHEMA_SQL = with_star(
    _union([f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _GOLD_NAMES])
)

REBUILD_ALL_SQL = with_star(
    _union(
        [f"SELECT 'silver' AS layer, '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SILVER_COLUMNS]
        + [f"SELECT 'gold', '{t}', count(*) FROM {t}" for t in _GOLD_NAMES]
    )
)

DUPLICATE_FILES_BY_CONTENT_SQL = f"""
WITH files AS (
  SELECT file_path, count(*) AS lines,
         string_agg(line_no::VARCHAR || chr(31) || value, chr(30) ORDER BY line_no, value) AS content
  FROM ({_union([f"SELECT DISTINCT file_path, line_no, value FROM {t}" for t in LINE_TABLES])})
  GROUP BY file_path)
SELECT file_path, lines, count(*) OVER (PARTITION BY lines, content) AS copies,
       min(file_path) OVER (PARTITION BY lines, content) AS first_path
FROM files QUALIFY count(*) OVER (PARTITION BY lines, content) > 1
"""

AUDIT_SQL = {
    "duplicate_files_by_content": DUPLICATE_FILES_BY_CONTENT_SQL,
    "late_year_lines": LATE_YEAR_LINES_SQL,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
    "check_file_headers": CHECK_FILE_HEADERS_SQL,
    "normalize_headers": NORMALIZE_HEADERS_SQL,
    "silver_null_profile": SILVER_NULL_PROFILE_SQL,
    "stats_order_violations": STATS_ORDER_VIOLATIONS_SQL,
    "coverage_count_violations": COVERAGE_COUNT_VIOLATIONS_SQL,
    "overlapping_exports": OVERLAPPING_EXPORTS_SQL,
    "unmatched_fact_keys": UNMATCHED_FACT_KEYS_SQL,
    "repaired_country_names": REPAIRED_COUNTRY_NAMES_SQL,
    "file_inventory": FILE_INVENTORY_SQL,
    "landed_files": LANDED_FILES_SQL,
    "reconcile_landing": RECONCILE_LANDING_SQL,
    "freshness_by_year": FRESHNESS_BY_YEAR_SQL,
    "coverage_as_of": COVERAGE_AS_OF_SQL,
    "upsert_silver_by_file": UPSERT_SILVER_BY_FILE_SQL,
    "ingest_new_coverage_files": SILVER_SQL["coverage_maps"],
    "ingest_new_signal_files": SILVER_SQL["pathogen_antibiotic_coverage"],
    "ingest_new_system_files": SILVER_SQL["system_indicators"],
    "arrivals_by_day": ARRIVALS_BY_DAY_SQL,
    "bronze_to_silver": BRONZE_TO_SILVER_SQL,
    "build_star_schema": BUILD_STAR_SCHEMA_SQL,
    "rebuild_all": REBUILD_ALL_SQL,
}

