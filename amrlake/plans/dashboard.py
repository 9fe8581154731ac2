"""The tables behind the dashboard pages, refreshed together from one state of Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amrlake.plans import reports
from amrlake.plans.refresh import _writer, write_all, write_gold, write_silver
from amrlake.plans.star import WrittenStar
from amrlake.sources.storage import new_run_root, publish_tables

REPORTS = {
    "report_overview": reports.report_overview,
    "report_dual_trend": reports.report_dual_trend,
    "pathogen_antibiotic_resistance": reports.pathogen_antibiotic_resistance,
    "report_pathogen_ranking": reports.report_pathogen_ranking,
    "report_gap_map": reports.report_gap_map,
    "report_funnel": reports.report_funnel,
    "report_blind_spots": reports.report_blind_spots,
}


def write_reports(gold: WrittenStar, root: str) -> list[tuple[str, int]]:
    """Write all reports from the same Gold tables and publish them in one step; rows per table.

    If one of them fails, nothing is published and readers keep the previous reports.
    """
    spark = gold.spark
    jobs = [(name, _writer(spark, report(spark, gold), f"{root}/{name}")) for name, report in REPORTS.items()]
    counts = write_all(spark, jobs)
    publish_tables(spark, [("dashboard", name, f"{root}/{name}") for name, _ in counts])
    return counts


def publish_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build Gold from the landed exports and publish the seven dashboard tables from it."""
    root = new_run_root(spark, "dashboard")
    write_silver(spark, source_dir, f"{root}/silver")
    write_gold(spark, f"{root}/silver", f"{root}/gold")
    counts = write_reports(WrittenStar(spark, f"{root}/gold"), f"{root}/reports")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
