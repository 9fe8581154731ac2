"""Incremental jobs give the batch result however input is split and restarted."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from amrlake.plans.landing_log import coverage_as_of
from amrlake.plans.silver import SILVER_COLUMNS, country_coverage_rows, indicator_rows
from amrlake.sources.landing import ARRIVAL_SCHEMA, LINE_SCHEMA, read_lines
from amrlake.sources.storage import current_path
from amrlake.streaming.batches import BatchOutputs
from amrlake.streaming.file_merge import current_coverage, merge_batch_writer, upsert_silver_by_file
from amrlake.streaming.ingest import (
    arrivals_batch_writer,
    current_indicators,
    daily_counts,
    indicator_batch_writer,
    ingest_new_coverage_files,
    start_line_ingest,
)


def as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def run_foreach(stream, writer, checkpoint):
    query = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def test_coverage_ingest_resumes_without_loss_or_duplicates(spark, small_dir, scratch):
    lines = read_lines(spark, small_dir, "coverage_lines")
    paths = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    landing, output, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    columns = SILVER_COLUMNS["coverage_maps"]
    half = paths[: len(paths) // 2]
    lines.where(F.col("file_path").isin(half)).write.parquet(f"{landing}/part=1")
    for attempt in range(2):
        if attempt == 1:
            # The rest lands later, while the job is stopped.
            lines.where(~F.col("file_path").isin(half)).write.parquet(f"{landing}/part=2")
        stream = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        start_line_ingest(stream, country_coverage_rows, columns, output, checkpoint).awaitTermination()
    got = spark.read.parquet(output).select(*columns)
    assert as_rows(got) == as_rows(country_coverage_rows(lines).select(*columns))


def test_ingest_job_goes_on_with_new_lines_until_it_is_rebuilt(spark, small_dir, scratch):
    lines = read_lines(spark, small_dir, "coverage_lines")
    expected = country_coverage_rows(lines).select(*SILVER_COLUMNS["coverage_maps"])
    early = F.col("line_no") % 2 == 0
    tables = []
    for part in (early, ~early):
        lines.where(part).write.mode("append").parquet(f"{scratch}/coverage_lines.parquet")
        got = ingest_new_coverage_files(spark, scratch)
        tables.append(current_path(spark, "silver", "coverage_maps"))
    assert as_rows(got) == as_rows(expected)
    assert tables[0] == tables[1]
    assert as_rows(ingest_new_coverage_files(spark, scratch, rebuild=True)) == as_rows(expected)
    assert current_path(spark, "silver", "coverage_maps") != tables[0]


def brute_daily(arrivals):
    seen = {}
    for row in arrivals.collect():
        seen.setdefault(row["arrival_id"], row)
    days = {}
    for row in seen.values():
        ts = row["landed_at"].replace(tzinfo=timezone.utc) if row["landed_at"].tzinfo is None else row["landed_at"]
        day = datetime.fromtimestamp(ts.timestamp(), tz=timezone.utc).date()
        entry = days.setdefault(day, [0, set(), 0])
        entry[0] += 1
        entry[1].add(row["file_path"])
        entry[2] += row["channel"] == "resend"
    return sorted((d, n, len(f), r) for d, (n, f, r) in days.items())


def test_arrival_counts_survive_restarts_and_repeated_entries(spark, small_dir, scratch):
    arrivals = spark.read.parquet(f"{small_dir}/file_arrivals.parquet")
    landing = f"{scratch}/arrivals"
    outputs = BatchOutputs(spark, f"{scratch}/state")
    ordered = arrivals.orderBy("arrival_id").collect()
    first, second = ordered[: len(ordered) // 2], ordered[len(ordered) // 2 - 3 :]
    for part, rows in enumerate((first, second)):
        # The second part repeats three entries of the first, as a re-logged delivery would.
        spark.createDataFrame(rows, arrivals.schema).write.parquet(f"{landing}/part={part}")
        stream = spark.readStream.schema(ARRIVAL_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        run_foreach(stream, arrivals_batch_writer(outputs), f"{scratch}/cp")
    got = sorted(tuple(r) for r in daily_counts(outputs).collect())
    assert got == brute_daily(arrivals)


def test_redelivered_files_replace_their_rows(spark, small_dir, scratch):
    arrivals = spark.read.parquet(f"{small_dir}/file_arrivals.parquet")
    lines = read_lines(spark, small_dir, "coverage_lines")
    landing = f"{scratch}/arrivals"
    outputs = BatchOutputs(spark, f"{scratch}/state")
    rows = arrivals.orderBy("landed_at").collect()
    resend = [r.asDict() | {"arrival_id": r["arrival_id"] + 10_000_000, "channel": "resend"} for r in rows[:5]]
    # The last part repeats log entries that earlier batches have applied.
    for part, chunk in enumerate((rows, resend, [*rows[-20:], *resend])):
        spark.createDataFrame(chunk, arrivals.schema).write.parquet(f"{landing}/part={part}")
        stream = spark.readStream.schema(ARRIVAL_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        run_foreach(stream, merge_batch_writer(outputs, lines), f"{scratch}/cp")
    far_future = datetime(2100, 1, 1, tzinfo=timezone.utc)
    assert as_rows(current_coverage(outputs)) == as_rows(coverage_as_of(spark, small_dir, far_future))


def test_upsert_entry_point_equals_logged_files(spark, small_dir):
    far_future = datetime(2100, 1, 1, tzinfo=timezone.utc)
    assert as_rows(upsert_silver_by_file(spark, small_dir)) == as_rows(coverage_as_of(spark, small_dir, far_future))


def test_indicator_files_split_across_batches_are_cleaned_whole(spark, small_dir, scratch):
    lines = read_lines(spark, small_dir, "indicator_lines")
    landing = f"{scratch}/indicators"
    outputs = BatchOutputs(spark, f"{scratch}/state")
    # The first part holds only the top of each file: its later sections arrive later.
    parts = (F.col("line_no") <= 20, F.col("line_no") > 20)
    for number, part in enumerate(parts):
        lines.where(part).write.parquet(f"{landing}/part={number}")
        stream = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        run_foreach(stream, indicator_batch_writer(outputs), f"{scratch}/cp")
    columns = SILVER_COLUMNS["system_indicators"]
    assert as_rows(current_indicators(outputs)) == as_rows(indicator_rows(lines).select(*columns))
