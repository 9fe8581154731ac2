"""DuckDB SQL stating what the pooled distributions return."""

from __future__ import annotations

from amrlake.plans.layouts import PATHOGEN_ANTIBIOTIC
from amrlake.plans.silver_sql import data_rows_sql
from amrlake.plans.star_sql import WINDOW


def _quartile(share: float) -> str:
    return f"""arg_min(CASE WHEN x0 IS NULL OR under <= {share} + 1e-9 THEN x ELSE x0 + ({share} - upto0) * (x - x0) / (under - upto0) END, x)
                 FILTER (upto >= {share} - 1e-9)"""


POOLED_RESISTANCE_DISTRIBUTION_SQL = f"""
WITH reports AS (
  SELECT year, specimen, pathogen, antibiotic, dense_rank() OVER (ORDER BY year, specimen, pathogen, antibiotic) AS grain,
         [rate_min, rate_q1, rate_median, rate_q3, rate_max] AS v, ctas_reported_bcis AS w,
         coalesce(rate_min <= rate_q1 AND rate_q1 <= rate_median AND rate_median <= rate_q3 AND rate_q3 <= rate_max AND w > 0, false) AS usable
  FROM ({data_rows_sql(PATHOGEN_ANTIBIOTIC)}) WHERE {WINDOW})
, quarters AS (SELECT grain, v[i] AS low, v[i + 1] AS high, w / 4 AS part FROM reports, range(1, 5) AS r(i) WHERE usable)
, points AS (SELECT DISTINCT grain, unnest(v) AS x FROM reports WHERE usable)
, shares AS (
  SELECT grain, x, sum(CASE WHEN x >= high THEN part WHEN x > low THEN part * (x - low) / (high - low) ELSE 0 END) / sum(part) AS upto,
         sum(CASE WHEN x > high THEN part WHEN x > low THEN part * (x - low) / (high - low) ELSE 0 END) / sum(part) AS under
  FROM points JOIN quarters USING (grain) GROUP BY ALL)
, line AS (SELECT *, lag(x) OVER g AS x0, lag(upto) OVER g AS upto0 FROM shares WINDOW g AS (PARTITION BY grain ORDER BY x))
, pooled AS (
  SELECT grain, min(x) AS pooled_min, {_quartile(0.25)} AS pooled_q1, {_quartile(0.5)} AS pooled_median,
         {_quartile(0.75)} AS pooled_q3, max(x) AS pooled_max
  FROM line GROUP BY ALL)
SELECT year, specimen, pathogen, antibiotic, pooled_min, pooled_q1, pooled_median, pooled_q3, pooled_max,
       (sum(w) FILTER (usable))::BIGINT AS ctas, count(*) FILTER (usable) AS reports, count(*) FILTER (NOT usable) AS unusable
FROM reports JOIN pooled USING (grain) GROUP BY ALL
"""

DISTRIBUTIONS_SQL = {"pooled_resistance_distribution": POOLED_RESISTANCE_DISTRIBUTION_SQL}
