"""Raw exports round-trip through text files; column helpers; write and publish."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from amrlake.functions.columns import clean_column_names, unpivot_years
from amrlake.plans import measures as M
from amrlake.plans.silver import country_coverage_rows
from amrlake.plans.star import Star
from amrlake.sources.landing import land_text_exports, read_lines
from amrlake.sources.storage import current_path, write_and_publish


def test_text_exports_round_trip_to_the_same_lines(spark, small_dir, scratch):
    lines = read_lines(spark, small_dir, "coverage_lines").collect()
    files = defaultdict(list)
    for row in lines:
        files[row["file_path"]].append((row["line_no"], row["value"]))
    raw = f"{scratch}/raw"
    for path, numbered in files.items():
        target = os.path.join(raw, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as handle:
            handle.write("\n".join(value for _, value in sorted(numbered)) + "\n")
    # Small splits make every file span several splits, which must not disturb line order.
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        landed = land_text_exports(spark, f"{raw}/*/*/*/*.csv", f"{scratch}/coverage_lines")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    relative = landed.withColumn("file_path", F.regexp_extract("file_path", r"(Bronze_Landing/.*)$", 1))
    got = sorted(tuple(r) for r in relative.collect())
    assert got == sorted((r["file_path"], r["line_no"], r["value"]) for r in lines)
    # The cleaned rows are the same whichever way the lines arrived.
    columns = ["year", "specimen", "country", "isolates"]
    again = sorted(tuple(r) for r in country_coverage_rows(relative).select(*columns).collect())
    direct = read_lines(spark, small_dir, "coverage_lines")
    assert again == sorted(tuple(r) for r in country_coverage_rows(direct).select(*columns).collect())


def test_clean_column_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`CTAs reporting BCIs` int, `AST >80%` int")
    assert clean_column_names(df).columns == ["CTAsreportingBCIs", "AST80"]
    clash = spark.createDataFrame([(1, 2)], "`A B` int, `AB` int")
    with pytest.raises(ValueError):
        clean_column_names(clash)


def test_unpivot_years(spark):
    df = spark.createDataFrame([("x", 1.0, 2.0)], "country string, `2019` double, `2020` double")
    got = sorted(tuple(r) for r in unpivot_years(df, ["country"]).collect())
    assert got == [("x", 2019, 1.0), ("x", 2020, 2.0)]


def test_written_tables_are_published_and_read_back(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    first = write_and_publish(spark, df, "test_layer", "names")
    assert [tuple(r) for r in first.collect()] == [(1, "a")]
    path_one = current_path(spark, "test_layer", "names")
    write_and_publish(spark, df.union(df), "test_layer", "names")
    path_two = current_path(spark, "test_layer", "names")
    assert path_one != path_two
    assert spark.read.parquet(path_one).count() == 1
    assert spark.read.parquet(path_two).count() == 2


def test_measure_table_dispatches_by_grain(spark, small_dir):
    star = Star.from_landing(spark, small_dir)
    assert M.measure_table(star, ()).count() == 1
    assert M.measure_table(star, ("year",)).count() == 5
    assert M.measure_table(star, ("year",), slices={"infection_id": "BLOOD"}).count() == 5
    countries = star.dim_geography.count()
    assert M.measure_table(star, ("year", "geography_id")).count() == 5 * countries
    pairs = M.measure_table(star, ("geography_id", "infection_id"))
    assert pairs.count() == countries * star.dim_infection.count()
    with pytest.raises(ValueError):
        M.measure_table(star, ("network",))
