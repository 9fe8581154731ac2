"""Refreshing in several runs gives the tables of a full rebuild."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from amrlake.plans.refresh import rebuild_all
from amrlake.plans.star import DIMENSIONS, FACTS
from amrlake.sources.landing import LINE_TABLES
from amrlake.sources.storage import current_paths
from amrlake.streaming.refresh import refresh_new_landings


def land(spark, small_dir, folder, part, parts=3):
    """Append one part of all lines to the line tables under ``folder``; files are cut anywhere."""
    for table in LINE_TABLES:
        lines = spark.read.parquet(f"{small_dir}/{table}.parquet")
        # The part of a file's lines that lands last holds the countries that sort first.
        early = F.col("value").rlike('^"?[A-C]') & (F.lit(table) == "coverage_lines")
        chosen = F.when(early, parts - 1).otherwise(F.pmod(F.xxhash64("file_path", "line_no"), F.lit(parts)))
        lines.where(chosen == part).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def rows_of(spark, layer):
    return {name: sorted(map(str, spark.read.parquet(path).select(*sorted(spark.read.parquet(path).columns)).collect()))
            for name, path in current_paths(spark, layer).items() if name in DIMENSIONS + FACTS or layer == "silver"}


def test_three_runs_equal_a_rebuild(spark, small_dir, scratch):
    spark.conf.set("spark.amrlake.root", os.path.join(scratch, "lake"))
    try:
        folder = os.path.join(scratch, "landing")
        for part in range(3):
            land(spark, small_dir, folder, part)
            counts = refresh_new_landings(spark, folder).collect()
        paths = current_paths(spark, "gold")
        refreshed = {layer: rows_of(spark, layer) for layer in ("silver", "gold")}
        again = refresh_new_landings(spark, folder).collect()
        assert sorted(again) == sorted(counts)
        assert current_paths(spark, "gold") == paths
        expected = rebuild_all(spark, folder).collect()
        assert sorted(map(tuple, counts)) == sorted(map(tuple, expected))
        rebuilt = {layer: rows_of(spark, layer) for layer in ("silver", "gold")}
        for layer, tables in rebuilt.items():
            for name, rows in tables.items():
                assert refreshed[layer][name] == rows, name
    finally:
        spark.conf.unset("spark.amrlake.root")
