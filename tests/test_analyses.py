"""Selections, past states and corrections against plain recomputations and hand-made rows."""

from __future__ import annotations

import math

import duckdb
import pytest

from amrlake.operators.ranking import ranked_totals
from amrlake.plans import reports, trends
from amrlake.plans.corrections import latest_corrections, unified_names
from amrlake.plans.cube import measure_cube
from amrlake.plans.dashboard import REPORTS, publish_dashboard
from amrlake.plans.reports_sql import REPORT_DUAL_TREND_SQL
from amrlake.plans.silver import STATS_COLUMNS
from amrlake.plans.star_sql import with_star
from amrlake.sources.storage import current_paths
from compare import TABLES, duckdb_frame
from pyspark.sql import functions as F


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def test_selections_agree_with_the_measures(spark, small_dir):
    cube = measure_cube(spark, small_dir).collect()
    keys = ("year", "specimen", "country", "pathogen", "antibiotic")
    by_key = {tuple(r[k] for k in keys): r for r in cube}
    sizes = duckdb_frame(small_dir, with_star(
        "SELECT (SELECT count(*) FROM dim_infection) AS i, (SELECT count(*) FROM dim_geography) AS g, "
        "(SELECT count(*) FROM dim_pathogen) AS p, (SELECT count(*) FROM dim_antibiotic) AS a"
    )).iloc[0]
    assert len(cube) == len(by_key) == 6 * (sizes.i + 1) * (sizes.g + (sizes.p + 1) * (sizes.a + 1))
    total = reports.measure_grand_total(spark, small_dir).first().asDict()
    found = by_key[None, None, None, None, None]
    assert all(same(found[name], value) or (name == "resistance_yoy" and abs(found[name] - value) < 1e-8) for name, value in total.items())
    for row in reports.measure_table_country_year(spark, small_dir).collect():
        found = by_key[row["year"], None, row["country"], None, None]
        assert all(same(found[c], row[c]) for c in ("ast_completeness", "testing_density", "reliability_score", "resistance_mean", "strict_trend", "flagged"))
    means = duckdb_frame(small_dir, with_star(
        "SELECT year, specimen, pathogen, antibiotic, avg(rate_median) AS mean FROM fact_global_amr "
        "JOIN dim_infection USING (infection_id) JOIN dim_pathogen USING (pathogen_id) JOIN dim_antibiotic USING (antibiotic_id) "
        "GROUP BY GROUPING SETS ((year, specimen, pathogen, antibiotic), (pathogen), (year, antibiotic)) HAVING count(rate_median) > 0"
    ))
    plain = lambda v: None if v is None or v != v else v
    for row in means.itertuples():
        if plain(row.pathogen) is None or plain(row.specimen) is not None:
            key = (plain(row.year), plain(row.specimen), None, plain(row.pathogen), plain(row.antibiotic))
            if key[1] is not None:
                assert same(by_key[key]["resistance_mean"], row.mean)


def test_past_states_equal_a_run_over_the_files_landed_by_then(spark, small_dir):
    rows = {(str(r["as_of"]), r["year"]): r for r in trends.trend_vintages(spark, small_dir).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE TABLE all_{table} AS SELECT * FROM read_parquet('{small_dir}/{table}.parquet')")
    quarters = con.execute(
        "SELECT DISTINCT (date_trunc('quarter', landed_at) + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE FROM all_file_arrivals ORDER BY 1"
    ).fetchall()
    assert len(rows) == 5 * len(quarters)
    for (quarter,) in quarters[:: max(1, len(quarters) // 3)] + quarters[-1:]:
        known = f"(SELECT file_path FROM all_file_arrivals WHERE landed_at::DATE <= DATE '{quarter}')"
        for table in TABLES:
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM all_{table} WHERE file_path IN {known}")
        lines = " UNION ".join(f"SELECT file_path FROM {t}" for t in TABLES if t != "file_arrivals")
        files = con.execute(f"SELECT count(*) FROM ({lines})").fetchone()[0]
        for year, mean, score, strict in con.execute(REPORT_DUAL_TREND_SQL).fetchall():
            found = rows[str(quarter), year]
            values = (found["resistance_mean"], found["reliability_score"], found["strict_trend"])
            assert all(same(a, b) for a, b in zip(values, (mean, score, strict), strict=True)), (quarter, year)
            assert found["files"] == files


@pytest.mark.parametrize("rows_per_task", [2, 1000])
def test_ranks_and_running_sums_in_small_ranges(spark, rows_per_task):
    rows = [(2020 + i % 2, f"c{i % 7}{i}", (i * 37) % 11) for i in range(40)]
    df = spark.createDataFrame(rows, "year int, country string, isolates long")
    found = {tuple(r) for r in ranked_totals(df, "year", [F.col("isolates").desc(), F.col("country")], "isolates", rows_per_task).collect()}
    expected = set()
    for year in (2020, 2021):
        ordered = sorted((r for r in rows if r[0] == year), key=lambda r: (-r[2], r[1]))
        total, running = sum(r[2] for r in ordered), 0
        for rank, row in enumerate(ordered, 1):
            running += row[2]
            expected.add((*row, rank, running, total))
    assert found == expected


def test_the_newest_line_of_a_grain_counts(spark):
    metrics = ", ".join(f"{c} {'double' if c.startswith('rate') else 'long'}" for c in STATS_COLUMNS)
    path = "Bronze_Landing/AMR_Signal_Layer/{}/Testing coverage_{}.csv"
    line = lambda net, name, no, value: (path.format(net, name), no, 2020, "BLOOD", "E", "A", *[value] * 4, *[None] * 5)
    rows = [
        line("N1", 2020, 9, 1),
        line("N1", 2021, 3, 2),
        line("N1", 2021, 5, None),
        line("N1", 2021, 5, None),
        line("N1", "latest", 7, 4),
        line("N2", 2019, 1, 5),
    ]
    schema = f"file_path string, line_no long, year int, specimen string, pathogen string, antibiotic string, {metrics}"
    found = latest_corrections(spark.createDataFrame(rows, schema)).collect()
    assert {(r["network"], r["line_no"], r["total_bcis"], r["superseded"]) for r in found} == {("N1", 5, None, 3), ("N2", 1, 5, 0)}


def test_countries_take_their_most_frequent_spelling(spark):
    names = ["Peru", "PERU", "PERU", "peru ", "Chad", "chad", "Côte", "Cote", None]
    members = [(i, n) for i, n in enumerate(sorted(set(names) - {None}), 1)]
    df = spark.createDataFrame(members, "geography_id long, country string")
    rows = spark.createDataFrame([(n,) for n in names], "country string")
    found = {r["country"]: (r["unified_country"], r["rows"], r["variants"]) for r in unified_names(df, rows).collect()}
    assert found == {
        "Peru": ("PERU", 1, 3), "PERU": ("PERU", 2, 3), "peru ": ("PERU", 1, 3),
        "Chad": ("Chad", 1, 2), "chad": ("Chad", 1, 2), "Côte": ("Côte", 1, 1), "Cote": ("Cote", 1, 1),
    }


def test_dashboard_tables_hold_the_reports(spark, small_dir):
    counts = {r["table_name"]: r["row_count"] for r in publish_dashboard(spark, small_dir).collect()}
    paths = current_paths(spark, "dashboard")
    assert counts.keys() == paths.keys() == REPORTS.keys()
    for name in ("report_overview", "report_pathogen_ranking", "report_blind_spots"):
        written = spark.read.parquet(paths[name])
        expected = REPORTS[name](spark, small_dir)
        assert written.columns == expected.columns and counts[name] == expected.count()
        found, wanted = (sorted(map(rounded, df.collect()), key=str) for df in (written, expected))
        assert found == wanted
