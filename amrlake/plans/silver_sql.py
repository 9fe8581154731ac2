"""DuckDB SQL stating what each cleaning job returns, used to test the Spark jobs.

The statements read the line tables as views named ``coverage_lines``,
``signal_lines``, ``system_lines`` and ``indicator_lines``. They spell out the
same parse rules as :mod:`amrlake.functions.parsing` in plain SQL.
"""

from __future__ import annotations

from amrlake.functions.parsing import (
    DOUBLE_PATTERN,
    WHOLE_DECIMAL_PATTERN,
)
from amrlake.plans.layouts import (
    COUNTRY_COVERAGE,
    INDICATORS,
    PATHOGEN_ANTIBIOTIC,
    PATHOGEN_INFECTION,
    REPORTING_STATUS,
    SPECIMEN_COVERAGE,
    Layout,
)

# Fields and character escapes, spelled out here so that a wrong pattern of the jobs shows.
FIELD_PATTERN = r',((?:[^",]|"(?:[^"]|"")*"|")*)'
UNICODE_ESCAPE_PATTERN = r"<U\+([0-9A-Fa-f]{4})>"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def sql_unquote(f: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({f}, '^\".*\"$') "
        f"THEN replace(regexp_extract({f}, '^\"(.*)\"$', 1), '\"\"', '\"') ELSE {f} END)"
    )


def sql_number_text(f: str) -> str:
    return f"trim({sql_unquote(f'trim({f})')})"


def sql_typed(f: str, kind: str) -> str:
    if kind == "text":
        return f"nullif({sql_unquote(f)}, '')"
    t = sql_number_text(f)
    if kind == "double":
        v = f"(CASE WHEN regexp_matches({t}, {_q(DOUBLE_PATTERN)}) THEN TRY_CAST({t} AS DOUBLE) END)"
        return f"(CASE WHEN abs({v}) < 'inf'::DOUBLE THEN {v} END)"
    sql_type = "INTEGER" if kind == "int" else "BIGINT"
    return (
        f"(CASE WHEN regexp_matches({t}, {_q(WHOLE_DECIMAL_PATTERN)}) "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS {sql_type}) END)"
    )


def sql_repair(s: str) -> str:
    return (
        f"list_reduce(regexp_extract_all({s}, {_q(UNICODE_ESCAPE_PATTERN)}, 1), "
        f"lambda acc, h: replace(acc, '<U+' || h || '>', chr(('0x' || h)::INTEGER)), {s})"
    )


FILE_NAME = "split_part(file_path, '/', -1)"

NAME_TESTS = {
    "country_coverage": f"starts_with({FILE_NAME}, 'Global maps ')",
    "specimen_coverage": f"{FILE_NAME} = 'Testing coverage by infection type_All.csv'",
    "pathogen_antibiotic": f"starts_with({FILE_NAME}, 'Testing coverage by bacterial ')",
    "pathogen_infection": (
        f"starts_with({FILE_NAME}, 'Testing coverage by infection type and bacterial pathogen')"
    ),
    "indicators": f"ends_with({FILE_NAME}, 'implementation indicators_All.csv')",
    "reporting_status": f"starts_with({FILE_NAME}, 'Numbers of CTAs reporting data to ')",
}

INFECTION_CASE = (
    "CASE {c} WHEN 'BLOOD' THEN 'Bloodstream' WHEN 'STOOL' THEN 'Gastrointestinal' "
    "WHEN 'URINE' THEN 'Urinary tract' WHEN 'UROGENITAL' THEN 'Gonorrhoea' ELSE {other} END"
)


def kept_lines_sql(layout: Layout) -> str:
    """Lines of a layout's files after noise and header removal, with raw fields."""
    token = _q(layout.header_token)
    header = f"list_bool_or(list_transform(fields, lambda f: {sql_number_text('f')} = {token}))"
    return f"""
SELECT file_path, line_no, value, fields FROM (
  SELECT file_path, line_no, value,
         regexp_extract_all(',' || value, {_q(FIELD_PATTERN)}, 1) AS fields
  FROM {layout.table}
  WHERE {NAME_TESTS[layout.export]}
) WHERE NOT (trim(value) = '' OR contains(value, 'Filters') OR contains(value, 'filter:'))
    AND NOT coalesce({header}, false)
"""


def typed_sql(layout: Layout) -> str:
    return ", ".join(
        f"{sql_typed(f'fields[{i + 1}]', kind)} AS {name}" for i, (name, kind) in enumerate(layout.fields)
    )


def data_rows_sql(layout: Layout) -> str:
    return f"""
SELECT file_path, line_no, {typed_sql(layout)}
FROM ({kept_lines_sql(layout)}) WHERE len(fields) > 1
"""


STATS_LIST = (
    "ctas_reported_bcis, ctas_reported_bcis_ast_80, total_bcis, total_bcis_ast, "
    "rate_min, rate_q1, rate_median, rate_q3, rate_max"
)

COVERAGE_MAPS_SQL = f"""
SELECT
  TRY_CAST(nullif(regexp_extract({FILE_NAME}, '_([0-9]{{4}})-', 1), '') AS INTEGER) AS year,
  nullif(regexp_extract({FILE_NAME}, '-([A-Z]+)\\.csv', 1), '') AS specimen,
  {INFECTION_CASE.format(c="nullif(regexp_extract(" + FILE_NAME + ", '-([A-Z]+)\\.csv', 1), '')", other="'Unknown'")}
    AS infection_type,
  {sql_repair('country')} AS country,
  bcis_per_million, isolates, isolates_per_million, isolates_with_ast, ast_result
FROM ({data_rows_sql(COUNTRY_COVERAGE)})
"""

INFECTION_TYPE_MACRO_COVERAGE_SQL = f"""
SELECT year, {INFECTION_CASE.format(c="specimen", other="specimen")} AS infection_type, specimen,
  {STATS_LIST}
FROM ({data_rows_sql(SPECIMEN_COVERAGE)})
"""

PATHOGEN_ANTIBIOTIC_COVERAGE_SQL = f"""
SELECT year, specimen, pathogen, antibiotic, {STATS_LIST}
FROM ({data_rows_sql(PATHOGEN_ANTIBIOTIC)})
"""

PATHOGEN_INFECTION_COVERAGE_SQL = f"""
SELECT year, specimen, pathogen, {STATS_LIST}
FROM ({data_rows_sql(PATHOGEN_INFECTION)})
"""

CTA_REPORTING_STATUS_SQL = f"""
SELECT year, total_ctas, enrolled_ctas, reporting_any_bci, reporting_80_ast
FROM ({data_rows_sql(REPORTING_STATUS)})
"""

SYSTEM_INDICATORS_SQL = f"""
WITH kept AS ({kept_lines_sql(INDICATORS)}),
marked AS (
  SELECT *, len(fields) <= 1 AS is_title,
         max(CASE WHEN len(fields) <= 1 THEN line_no END) OVER (
           PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
         ) AS title_no
  FROM kept
),
titles AS (
  SELECT file_path, line_no AS title_no, {sql_typed('fields[1]', 'text')} AS indicator
  FROM marked WHERE is_title
)
SELECT t.indicator, {typed_sql(INDICATORS)}
FROM marked m LEFT JOIN titles t ON m.file_path = t.file_path AND m.title_no = t.title_no
WHERE NOT m.is_title
"""

SILVER_SQL = {
    "coverage_maps": COVERAGE_MAPS_SQL,
    "infection_type_macro_coverage": INFECTION_TYPE_MACRO_COVERAGE_SQL,
    "pathogen_antibiotic_coverage": PATHOGEN_ANTIBIOTIC_COVERAGE_SQL,
    "pathogen_infection_coverage": PATHOGEN_INFECTION_COVERAGE_SQL,
    "system_indicators": SYSTEM_INDICATORS_SQL,
    "cta_reporting_status": CTA_REPORTING_STATUS_SQL,
}


def with_silver(body: str) -> str:
    """Prefix a query with all six Silver tables as common table expressions."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in SILVER_SQL.items())
    return f"WITH {ctes}\n{body}"
