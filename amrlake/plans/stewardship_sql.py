"""DuckDB SQL stating what the stewardship analyses, the history, the manifest and the announcements return."""

from __future__ import annotations

from amrlake.plans.analysis_sql import NAME_SPECIMEN, NAME_YEAR, NETWORK
from amrlake.plans.layouts import PATHOGEN_ANTIBIOTIC
from amrlake.plans.silver import STATS_COLUMNS
from amrlake.plans.silver_sql import FILE_NAME, STATS_LIST, data_rows_sql
from amrlake.plans.star_sql import WINDOW, with_star

RATES = f"""
, rates AS (
  SELECT {NETWORK} AS network, year, infection_id, pathogen_id, p.pathogen, antibiotic_id, a.antibiotic, rate_median
  FROM ({data_rows_sql(PATHOGEN_ANTIBIOTIC)}) r LEFT JOIN dim_infection i ON r.specimen = i.specimen
  JOIN dim_pathogen p ON r.pathogen = p.pathogen JOIN dim_antibiotic a ON r.antibiotic = a.antibiotic
  WHERE {WINDOW} AND r.antibiotic <> '' AND rate_median IS NOT NULL)
"""

CROSS_RESISTANCE_SQL = with_star(RATES + """
, settings AS (
  SELECT network, year, infection_id, pathogen_id, pathogen, antibiotic_id, antibiotic, round(avg(rate_median), 12) AS rate
  FROM rates GROUP BY ALL)
SELECT x.pathogen_id, x.pathogen, x.antibiotic_id AS first_id, x.antibiotic AS first_antibiotic,
       y.antibiotic_id AS second_id, y.antibiotic AS second_antibiotic, count(*) AS settings,
       CASE WHEN min(x.rate) < max(x.rate) AND min(y.rate) < max(y.rate) THEN round(corr(x.rate, y.rate), 9) END AS correlation,
       avg(x.rate) AS first_mean, avg(y.rate) AS second_mean
FROM settings x JOIN settings y ON x.pathogen_id = y.pathogen_id AND x.year = y.year AND x.antibiotic_id < y.antibiotic_id
 AND x.network IS NOT DISTINCT FROM y.network AND x.infection_id IS NOT DISTINCT FROM y.infection_id
GROUP BY ALL HAVING count(*) >= 3
""")

DECOMPOSE_RESISTANCE_CHANGE_SQL = with_star(RATES + """
, yearly AS (
  SELECT pathogen_id, pathogen, antibiotic_id, antibiotic, year, avg(rate_median) AS mean FROM rates GROUP BY ALL)
, own AS (
  SELECT pathogen_id, antibiotic_id, network, infection_id, year, avg(rate_median) AS mean FROM rates GROUP BY ALL)
, steps AS (
  SELECT coalesce(n.pathogen_id, b.pathogen_id) AS pathogen_id, coalesce(n.antibiotic_id, b.antibiotic_id) AS antibiotic_id,
         coalesce(n.year, b.year + 1) AS year, avg(n.mean - b.mean) AS like_for_like, count(n.mean - b.mean) AS steady,
         count(*) FILTER (b.year IS NULL) AS joined, count(*) FILTER (n.year IS NULL) AS lost
  FROM own n FULL JOIN own b ON n.pathogen_id = b.pathogen_id AND n.antibiotic_id = b.antibiotic_id AND n.year = b.year + 1
   AND coalesce(n.network, '-') = coalesce(b.network, '-') AND coalesce(n.infection_id, -1) = coalesce(b.infection_id, -1)
  GROUP BY ALL)
SELECT n.pathogen_id, n.pathogen, n.antibiotic_id, n.antibiotic, n.year, round(n.mean - b.mean, 9) AS change,
       round(like_for_like, 9) AS like_for_like, round(n.mean - b.mean - like_for_like, 9) AS reporting_effect, steady, joined, lost
FROM yearly n JOIN yearly b ON n.pathogen_id = b.pathogen_id AND n.antibiotic_id = b.antibiotic_id AND n.year = b.year + 1
JOIN steps s ON s.pathogen_id = n.pathogen_id AND s.antibiotic_id = n.antibiotic_id AND s.year = n.year
""")

EMPIRIC_TREATMENT_COVERAGE_SQL = with_star("""
, volumes AS (
  SELECT year, infection_id, pathogen_id, sum(total_bcis) AS v FROM fact_global_pathogen GROUP BY ALL HAVING sum(total_bcis) > 0)
, known AS (
  SELECT year, infection_id, pathogen_id, antibiotic_id, avg(rate_median) AS r
  FROM fact_global_amr GROUP BY ALL HAVING count(rate_median) > 0)
SELECT year, infection_id, specimen, antibiotic_id, antibiotic, sum(v * (1 - r / 100)) / sum(v) AS expected_coverage,
       sum(v) / any_value(total) AS known_share, count(*) AS pathogens
FROM known JOIN (SELECT year, infection_id, sum(v) AS total FROM volumes GROUP BY ALL) USING (year, infection_id)
JOIN volumes USING (year, infection_id, pathogen_id) JOIN dim_infection USING (infection_id)
JOIN dim_antibiotic USING (antibiotic_id) GROUP BY ALL
""")

TRACK_RESISTANCE_REVISIONS_SQL = f"""
WITH first AS (SELECT file_path, min(landed_at) AS landed FROM file_arrivals GROUP BY ALL)
, rows AS (
  SELECT {NETWORK} AS network, {NAME_YEAR} AS name_year, row({STATS_LIST}) AS stats, r.*, landed
  FROM ({data_rows_sql(PATHOGEN_ANTIBIOTIC)}) r JOIN first USING (file_path))
, numbered AS (SELECT dense_rank() OVER (ORDER BY network, year, specimen, pathogen, antibiotic) AS grain, * FROM rows)
, moments AS (SELECT DISTINCT grain, landed AS moment FROM numbered)
, states AS (
  SELECT DISTINCT ON (grain, moment) * FROM moments JOIN numbered USING (grain) WHERE landed <= moment
  ORDER BY grain, moment, name_year DESC NULLS LAST, file_path DESC, line_no DESC)
, begun AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY grain ORDER BY moment)
  QUALIFY row_number() OVER w = 1 OR stats IS DISTINCT FROM lag(stats) OVER w)
SELECT network, year, specimen, pathogen, antibiotic, row_number() OVER w AS version, {", ".join(STATS_COLUMNS)}, file_path,
       moment AS valid_from, lead(moment) OVER w AS valid_to
FROM begun WINDOW w AS (PARTITION BY grain ORDER BY moment)
"""

SEAL_LANDING_ZONE_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS source_table, file_path, count(*) AS line_count, strlen(string_agg(value || chr(10), '' ORDER BY line_no)) AS byte_count,
       sha256(string_agg(value || chr(10), '' ORDER BY line_no)) AS digest
FROM (SELECT DISTINCT file_path, line_no, value FROM {table}) GROUP BY file_path
"""
    for table in ("coverage_lines", "signal_lines", "system_lines", "indicator_lines")
)

ANNOUNCE_COMPLETE_YEARS_SQL = f"""
WITH wanted(part, place) AS (
  VALUES ('BLOOD', 1), ('STOOL', 2), ('URINE', 3), ('UROGENITAL', 4), ('pathogen_antibiotic', 5), ('pathogen_infection', 6))
, logged AS (
  SELECT {NETWORK} AS network, {NAME_YEAR} AS year, min(landed_at) AS landed_at,
         CASE WHEN {FILE_NAME} LIKE 'Global maps %' THEN {NAME_SPECIMEN}
              WHEN {FILE_NAME} LIKE 'Testing coverage by bacterial %' THEN 'pathogen_antibiotic'
              WHEN {FILE_NAME} LIKE 'Testing coverage by infection type and bacterial %' THEN 'pathogen_infection' END AS part
  FROM file_arrivals WHERE file_path LIKE '%.csv' GROUP BY ALL)
, years AS (SELECT DISTINCT network, year FROM logged JOIN wanted USING (part) WHERE network IS NOT NULL AND year IS NOT NULL)
SELECT network, year, count(landed_at) AS landed, CASE WHEN count(landed_at) = 6 THEN max(landed_at) END AS complete_at,
       coalesce(string_agg(part, ',' ORDER BY place) FILTER (landed_at IS NULL), '') AS missing
FROM years CROSS JOIN wanted LEFT JOIN logged USING (network, year, part) GROUP BY ALL
"""

STEWARDSHIP_SQL = {
    "cross_resistance": CROSS_RESISTANCE_SQL,
    "decompose_resistance_change": DECOMPOSE_RESISTANCE_CHANGE_SQL,
    "empiric_treatment_coverage": EMPIRIC_TREATMENT_COVERAGE_SQL,
    "track_resistance_revisions": TRACK_RESISTANCE_REVISIONS_SQL,
    "announce_complete_years": ANNOUNCE_COMPLETE_YEARS_SQL,
    "seal_landing_zone": SEAL_LANDING_ZONE_SQL,
}
