"""A full rebuild is repeatable and its row counts match the per-table queries."""

from __future__ import annotations

import pytest

from amrlake.plans import measures as M
from amrlake.plans import refresh
from amrlake.plans.refresh import rebuild_all, write_gold, write_silver
from amrlake.plans.silver import SILVER_COLUMNS, silver_rows
from amrlake.plans.star import DIMENSIONS, FACTS, TABLE_COLUMNS, Star, WrittenStar, dim_geography
from amrlake.sources.storage import current_path


def table_rows(spark, path, columns):
    return sorted((tuple(r) for r in spark.read.parquet(path).select(*columns).collect()), key=repr)


def test_two_rebuilds_give_identical_tables(spark, small_dir, scratch):
    roots = []
    for run in ("a", "b"):
        root = f"{scratch}/{run}"
        write_silver(spark, small_dir, f"{root}/silver")
        write_gold(spark, f"{root}/silver", f"{root}/gold")
        roots.append(root)
    for table, columns in SILVER_COLUMNS.items():
        first, second = (table_rows(spark, f"{r}/silver/{table}", columns) for r in roots)
        assert first == second, table
    for table in DIMENSIONS + FACTS:
        columns = TABLE_COLUMNS[table]
        first, second = (table_rows(spark, f"{r}/gold/{table}", columns) for r in roots)
        assert first == second, table


def test_rebuild_counts_and_publication(spark, small_dir):
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in rebuild_all(spark, small_dir).collect()}
    assert len(counts) == 16
    for table in SILVER_COLUMNS:
        assert counts[("silver", table)] == silver_rows(spark, small_dir, table).count()
    root = current_path(spark, "rebuild", "root")
    assert current_path(spark, "gold", "fact_global_amr") == f"{root}/gold/fact_global_amr"
    assert spark.read.parquet(f"{root}/gold/fact_global_amr").count() == counts[("gold", "fact_global_amr")]
    # A dimension written on its own leaves the current Gold as it is.
    assert dim_geography(spark, small_dir).count() == counts[("gold", "dim_geography")]
    assert current_path(spark, "gold", "dim_geography") == f"{root}/gold/dim_geography"


def test_failed_silver_write_publishes_nothing(spark, small_dir, monkeypatch):
    def failing_rows(session, source_dir, table):
        rows = silver_rows(session, source_dir, table)
        return rows.where("raise_error('broken export') IS NULL") if table == "coverage_maps" else rows

    layers = [("rebuild", "root"), ("silver", "cta_reporting_status"), ("gold", "dim_year")]
    before = [current_path(spark, *layer) for layer in layers]
    monkeypatch.setattr(refresh, "silver_rows", failing_rows)
    with pytest.raises(Exception, match="broken export"):
        rebuild_all(spark, small_dir)
    assert [current_path(spark, *layer) for layer in layers] == before


def test_measures_on_written_gold_equal_measures_from_landing(spark, small_dir, scratch):
    write_silver(spark, small_dir, f"{scratch}/silver")
    write_gold(spark, f"{scratch}/silver", f"{scratch}/gold")
    written = WrittenStar(spark, f"{scratch}/gold")
    landing = Star.from_landing(spark, small_dir)
    for build in (M.yearly_measures, M.country_year_measures, M.grand_total):
        first = sorted((tuple(r) for r in build(written).collect()), key=repr)
        second = sorted((tuple(r) for r in build(landing).collect()), key=repr)
        assert len(first) == len(second)
        for a, b in zip(first, second):
            assert all(
                (x is None and y is None) or (x == y) or (isinstance(x, float) and abs(x - y) < 1e-9)
                for x, y in zip(a, b)
            )
