"""Physical plans stay JVM-side, push filters into the scan and avoid row-pair joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from amrlake.plans import quality, reports
from amrlake.plans.silver import silver_rows


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


PLANNED = {
    "report_dual_trend": reports.report_dual_trend,
    "measure_grand_total": reports.measure_grand_total,
    "measure_table_country_year": reports.measure_table_country_year,
    "report_gap_map": reports.report_gap_map,
    "pathogen_strict_trend": reports.pathogen_strict_trend,
    "missing_country_years": reports.missing_country_years,
    "overlapping_exports": quality.overlapping_exports,
}


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_rows_and_no_pair_joins(spark, small_dir, name):
    text = plan_text(PLANNED[name](spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_line_scans_prune_columns_and_push_noise_filters(spark, small_dir):
    text = plan_text(silver_rows(spark, small_dir, "pathogen_antibiotic_coverage"))
    assert "ReadSchema: struct<file_path:string,line_no:bigint,value:string>" in text
    assert "Not(StringContains(value,Filters))" in text


@pytest.mark.parametrize(
    "query",
    [
        reports.active_reporting_by_year,
        reports.ast_completeness_by_year,
        reports.report_overview,
        reports.reliability_score_by_year,
    ],
)
def test_measures_without_resistance_do_not_scan_signals(spark, small_dir, query):
    assert "signal_lines" not in plan_text(query(spark, small_dir))


def test_heatmap_has_room_for_any_number_of_antibiotics(spark, scratch):
    """1,200 antibiotics, made up for the test, in one export."""
    path = "Bronze_Landing/AMR_Signal_Layer/N1/Testing coverage by bacterial pathogen and antibiotic_2021.csv"
    lines = [(path, n + 1, f"2021,BLOOD,Made up,Drug {n},1,1,10,10,1,2,{n % 100},4,5") for n in range(1200)]
    frame = spark.createDataFrame(lines, "file_path string, line_no bigint, value string")
    frame.write.parquet(f"{scratch}/signal_lines.parquet")
    for table in ("coverage_lines", "system_lines", "indicator_lines"):
        frame.limit(0).write.parquet(f"{scratch}/{table}.parquet")
    (row,) = reports.report_heatmap(spark, scratch).collect()
    assert row["pathogen"] == "Made up"
    assert row["resistance"] == {f"Drug {n}": n % 100 for n in range(1200)}
