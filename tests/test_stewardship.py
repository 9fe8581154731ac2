"""History, manifest, announcements, merges and copies on hand-made rows and over several runs."""

from __future__ import annotations

import datetime
import hashlib

from amrlake.plans.corrections import revisions, with_age
from amrlake.plans.seal import file_digests, manifest_changes
from amrlake.plans.quality import duplicate_files_by_content
from amrlake.plans.silver import STATS_COLUMNS, clean_country_coverage
from amrlake.sources.landing import ARRIVAL_SCHEMA, LINE_SCHEMA, LINE_TABLES
from amrlake.sources.storage import current_path
from amrlake.streaming.completeness import announce_complete_years, announcements, completeness_outputs
from amrlake.streaming.file_merge import upsert_silver_by_file
from pyspark.sql import functions as F


def day(n):
    return datetime.datetime(2024, 1, n)


def test_older_or_equal_exports_begin_no_version(spark):
    folder = "raw/System_Layer/Net/Testing coverage by bacterial "
    landed = [("a_2021.csv", 1), ("b_2020.csv", 2), ("c_2022.csv", 3), ("d_2023.csv", 4), ("e_2024.csv", 5), ("f_2024.csv", 5)]
    medians = {"a_2021.csv": 10.0, "b_2020.csv": 99.0, "c_2022.csv": 10.0, "d_2023.csv": None, "e_2024.csv": 1.0, "f_2024.csv": 2.0, "unlogged_2025.csv": 7.0}
    rows = spark.createDataFrame(
        [(folder + name, line, 2020, "BLOOD", None, "X", median + line if median else None) for name, median in medians.items() for line in (2, 3)],
        "file_path string, line_no long, year int, specimen string, pathogen string, antibiotic string, rate_median double",
    )
    for column in STATS_COLUMNS:
        if column != "rate_median":
            rows = rows.withColumn(column, F.lit(1))
    first = spark.createDataFrame([(folder + name, day(n)) for name, n in landed], "file_path string, first_landed_at timestamp_ntz")
    found = revisions(rows, first).orderBy("version").collect()
    assert [(r["version"], r["rate_median"], r["file_path"].removeprefix(folder)) for r in found] == [
        (1, 13.0, "a_2021.csv"), (2, None, "d_2023.csv"), (3, 5.0, "f_2024.csv")
    ]
    assert [(r["valid_from"], r["valid_to"]) for r in found] == [(day(1), day(4)), (day(4), day(5)), (day(5), None)]


def test_lines_of_one_large_file_are_dealt_to_several_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    lines = [("raw/System_Layer/Net/a_2021.csv", line) for line in range(20_000)]
    rows = spark.createDataFrame(lines, "file_path string, line_no long").coalesce(1)
    before = spark.conf.get(size)
    spark.conf.set(size, "1k")
    try:
        shares = [r["count"] for r in with_age(rows).select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()]
    finally:
        spark.conf.set(size, before)
    assert sum(shares) == 20_000
    assert max(shares) < 10_000


def test_digests_cover_every_line_in_order(spark):
    lines = [("t", "a", n, f"línea {n} ") for n in range(3000)] + [("t", "b", 1, ""), ("u", "a", 7, "x")]
    schema = "source_table string, file_path string, line_no long, value string"
    stored = spark.createDataFrame(lines[::-1] + lines[:5], schema).repartition(5)
    sealed = file_digests(stored)
    found = {tuple(r) for r in sealed.collect()}
    want = set()
    for key in {line[:2] for line in lines}:
        content = "".join(f"{value}\n" for *name, _, value in lines if tuple(name) == key).encode()
        want.add((*key, content.count(b"\n"), len(content), hashlib.sha256(content).hexdigest()))
    assert found == want

    altered = spark.createDataFrame([*lines[1:], ("u", "c", 1, "new")], schema).where("file_path <> 'b'")
    changes = {tuple(r)[:3] for r in manifest_changes(sealed, file_digests(altered)).collect()}
    assert changes == {("t", "a", "changed"), ("t", "b", "missing"), ("u", "c", "new")}
    assert manifest_changes(sealed, sealed).count() == 0
    assert file_digests(stored.limit(0)).count() == 0


def test_a_year_is_announced_once_by_the_run_that_completes_it(spark, scratch):
    names = [f"Global maps of testing coverage_2021-{code}.csv" for code in ("BLOOD", "STOOL", "URINE", "UROGENITAL")]
    names = [name.replace("_2021-", " 1_2021-") for name in names]
    names += ["Testing coverage by bacterial pathogen_2021.csv", "Testing coverage by infection type and bacterial pathogen_2021.csv"]

    def land(*entries):
        rows = [(i, f"raw/System_Layer/Net/{name}", day(n), None) for i, (name, n) in enumerate(entries)]
        spark.createDataFrame(rows, ARRIVAL_SCHEMA).write.mode("append").parquet(f"{scratch}/file_arrivals.parquet")
        return announce_complete_years(spark, scratch).collect()

    (state,) = land(*((name, 5) for name in names[:5]), (names[0], 9), ("notes_2021.csv", 1))
    assert (state["landed"], state["complete_at"], state["missing"]) == (5, None, "pathogen_infection")
    told = lambda: announcements(completeness_outputs(spark, scratch)).collect()
    assert told() == []
    (state,) = land((names[5], 7))
    assert (state["landed"], state["complete_at"], state["missing"]) == (6, day(7), "")
    assert len(told()) == 1
    # An entry that comes late but is dated earlier corrects the state; nothing is announced again.
    (state,) = land((names[5], 6), (names[1], 8))
    assert (state["complete_at"], len(told())) == (day(6), 1)
    assert announce_complete_years(spark, scratch).count() == 1


def test_a_copy_is_found_if_one_of_the_files_is_stored_twice(spark, scratch):
    lines = [("r/a", 1, "x"), ("r/a", 2, "y"), ("r/a", 2, "y"), ("r/b", 2, "y"), ("r/b", 1, "x"), ("r/c", 1, "y"), ("r/c", 2, "x")]
    for table in LINE_TABLES:
        rows = lines if table == "signal_lines" else []
        spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{scratch}/{table}.parquet")
    found = duplicate_files_by_content(spark, scratch).collect()
    assert sorted(map(tuple, found)) == [("r/a", 2, 2, "r/a"), ("r/b", 2, 2, "r/a")]


def test_lines_that_land_after_their_log_entry_are_merged(spark, small_dir, scratch):
    whole = spark.read.parquet(f"{small_dir}/coverage_lines.parquet")
    paths = [r[0] for r in whole.select("file_path").distinct().orderBy("file_path").take(2)]
    entries = [(i, path, day(1 + i), None) for i, path in enumerate(paths)]
    spark.createDataFrame(entries, ARRIVAL_SCHEMA).write.parquet(f"{scratch}/file_arrivals.parquet")
    for path in paths:
        whole.where(F.col("file_path") == path).write.mode("append").parquet(f"{scratch}/coverage_lines.parquet")
        merged = upsert_silver_by_file(spark, scratch)
        wanted = clean_country_coverage(spark, scratch)
        assert merged.count() == wanted.count() > 0 and merged.exceptAll(wanted).count() == 0
    assert spark.read.parquet(current_path(spark, "silver", "coverage_maps")).count() == wanted.count()
