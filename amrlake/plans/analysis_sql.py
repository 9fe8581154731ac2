"""DuckDB SQL stating what the analyses across years and networks return."""

from __future__ import annotations

from amrlake.plans.layouts import COUNTRY_COVERAGE, PATHOGEN_ANTIBIOTIC, PATHOGEN_INFECTION, SPECIMEN_COVERAGE
from amrlake.plans.silver_sql import FILE_NAME, STATS_LIST, data_rows_sql
from amrlake.plans.star_sql import WINDOW, with_star

NETWORK = "CASE WHEN len(string_split(file_path, '/')) > 3 THEN split_part(file_path, '/', 3) END"
NAME_YEAR = f"TRY_CAST(nullif(regexp_extract({FILE_NAME}, '_([0-9]{{4}})[^_]*$', 1), '') AS INTEGER)"
NAME_YEAR_BETWEEN = f"TRY_CAST(nullif(regexp_extract({FILE_NAME}, '_([0-9]{{4}})-', 1), '') AS INTEGER)"
NAME_SPECIMEN = f"nullif(regexp_extract({FILE_NAME}, '-([A-Z]+)\\.csv', 1), '')"

ISOLATE_CONCENTRATION_SQL = with_star("""
, totals AS (
  SELECT year, geography_id, country, sum(isolates)::BIGINT AS isolates
  FROM fact_country_coverage JOIN dim_geography USING (geography_id)
  GROUP BY ALL HAVING count(isolates) > 0)
SELECT year, row_number() OVER best AS rank, geography_id, country, isolates,
       isolates::DOUBLE / nullif(sum(isolates) OVER (PARTITION BY year), 0) AS share,
       (sum(isolates) OVER best)::DOUBLE / nullif(sum(isolates) OVER (PARTITION BY year), 0) AS cumulative_share
FROM totals WINDOW best AS (PARTITION BY year ORDER BY isolates DESC, country ROWS UNBOUNDED PRECEDING)
""")

EMERGING_RESISTANCE_SQL = with_star("""
, means AS (
  SELECT pathogen_id, antibiotic_id, year, avg(rate_median) AS mean
  FROM fact_global_amr WHERE pathogen_id IS NOT NULL GROUP BY ALL HAVING count(rate_median) > 0)
, centred AS (
  SELECT *, avg(year) OVER pair AS mid, avg(mean) OVER pair AS level, max(year) OVER pair AS last
  FROM means WINDOW pair AS (PARTITION BY pathogen_id, antibiotic_id))
, fitted AS (
  SELECT pathogen_id, antibiotic_id, count(*) AS years, any_value(mid) AS mid, any_value(level) AS level,
         sum((year - mid) * (mean - level)) / sum((year - mid) * (year - mid)) AS slope,
         max(year) AS latest_year, max(CASE WHEN year = last THEN mean END) AS latest
  FROM centred GROUP BY ALL HAVING count(*) > 1)
SELECT pathogen_id, pathogen, antibiotic_id, antibiotic, years, round(slope, 9) AS slope,
       level + slope * (2024 - mid) AS expected_next, latest_year, latest
FROM fitted JOIN dim_pathogen USING (pathogen_id) JOIN dim_antibiotic USING (antibiotic_id)
""")

RECONCILE_ISOLATE_TOTALS_SQL = f"""
WITH rows AS (
  SELECT {NETWORK} AS network, year, specimen, total_bcis AS s, NULL AS p, NULL AS c FROM ({data_rows_sql(SPECIMEN_COVERAGE)})
  UNION ALL
  SELECT {NETWORK}, year, specimen, NULL, total_bcis, NULL FROM ({data_rows_sql(PATHOGEN_INFECTION)})
  UNION ALL
  SELECT {NETWORK}, {NAME_YEAR_BETWEEN}, {NAME_SPECIMEN}, NULL, NULL, isolates FROM ({data_rows_sql(COUNTRY_COVERAGE)}))
SELECT network, year, specimen, sum(s)::BIGINT AS summary_bcis, sum(p)::BIGINT AS pathogen_bcis,
       sum(c)::BIGINT AS country_isolates, (sum(p) - sum(s))::BIGINT AS pathogen_gap, (sum(c) - sum(s))::BIGINT AS country_gap
FROM rows GROUP BY ALL
"""

APPLY_LATE_CORRECTIONS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT ON (file_path, line_no) {NETWORK} AS network, {NAME_YEAR} AS name_year, *
  FROM ({data_rows_sql(PATHOGEN_ANTIBIOTIC)}))
, ranked AS (
  SELECT *, row_number() OVER (grain ORDER BY name_year DESC NULLS LAST, file_path DESC, line_no DESC) AS nth,
         count(*) OVER grain - 1 AS superseded
  FROM rows WINDOW grain AS (PARTITION BY network, year, specimen, pathogen, antibiotic))
SELECT network, year, specimen, pathogen, antibiotic, {STATS_LIST}, file_path, line_no, superseded
FROM ranked WHERE nth = 1
"""

UNIFY_COUNTRY_NAMES_SQL = with_star("""
, counted AS (
  SELECT geography_id, country, count(*) AS rows, lower(trim(country)) AS name
  FROM coverage_maps JOIN dim_geography USING (country) GROUP BY ALL)
SELECT geography_id, country, first_value(geography_id) OVER best AS unified_id,
       first_value(country) OVER best AS unified_country, rows, count(*) OVER (PARTITION BY name) AS variants
FROM counted WINDOW best AS (PARTITION BY name ORDER BY rows DESC, country)
""")

BIAS_ADJUSTED_RESISTANCE_SQL = with_star(f"""
, cover AS (
  SELECT {NETWORK} AS network, {NAME_YEAR_BETWEEN} AS year, sum(isolates_with_ast)::DOUBLE / nullif(sum(isolates), 0) AS a,
         avg(bcis_per_million) AS d
  FROM ({data_rows_sql(COUNTRY_COVERAGE)}) GROUP BY ALL)
, impl AS (SELECT sum(percentage) / 100 AS s FROM system_indicators WHERE lower(status) = 'available')
, rows AS (
  SELECT r.*, coalesce(40 * coalesce(s, 0) + 40 * coalesce(a, 0) + 20 * CASE WHEN d > 500 THEN 1 ELSE coalesce(d, 0) / 500 END >= 40,
         false) AS reliable
  FROM (SELECT {NETWORK} AS network, * FROM ({data_rows_sql(PATHOGEN_ANTIBIOTIC)})) r
  LEFT JOIN cover c ON r.network IS NOT DISTINCT FROM c.network AND r.year = c.year CROSS JOIN impl
  WHERE r.{WINDOW} AND antibiotic <> '')
SELECT p.pathogen_id, r.pathogen, a.antibiotic_id, r.antibiotic, year, avg(rate_median) AS resistance_mean,
       avg(rate_median) FILTER (reliable) AS reliable_mean,
       sum(rate_median * total_bcis_ast) FILTER (reliable)
         / nullif(sum(total_bcis_ast) FILTER (reliable AND rate_median IS NOT NULL), 0) AS weighted_mean,
       count(*) AS rows, count(*) FILTER (reliable) AS reliable_rows
FROM rows r LEFT JOIN dim_pathogen p ON r.pathogen = p.pathogen JOIN dim_antibiotic a ON r.antibiotic = a.antibiotic
GROUP BY ALL
""")

ANALYSIS_SQL = {
    "isolate_concentration": ISOLATE_CONCENTRATION_SQL,
    "emerging_resistance": EMERGING_RESISTANCE_SQL,
    "reconcile_isolate_totals": RECONCILE_ISOLATE_TOTALS_SQL,
    "apply_late_corrections": APPLY_LATE_CORRECTIONS_SQL,
    "unify_country_names": UNIFY_COUNTRY_NAMES_SQL,
    "bias_adjusted_resistance": BIAS_ADJUSTED_RESISTANCE_SQL,
}
