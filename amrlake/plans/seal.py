"""A manifest of the landing zone that shows whether raw exports were altered."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amrlake.sources.landing import LINE_TABLES, read_lines
from amrlake.sources.storage import current_path, new_run_root, overwrite_table, publish_tables

MANIFEST_SCHEMA = "source_table string, file_path string, line_count bigint, byte_count bigint, digest string"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each file from its lines, which come file by file and in order."""
    file, last, lines, size, digest = None, None, 0, 0, hashlib.sha256()

    def sealed(rows: list[tuple]) -> pa.RecordBatch:
        names = ["source_table", "file_path", "line_count", "byte_count", "digest"]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        done = []
        rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        for key, group in groupby(rows, key=lambda row: row[:2]):
            if key != file:
                if file is not None:
                    done.append((*file, lines, size, digest.hexdigest()))
                file, last, lines, size, digest = key, None, 0, 0, hashlib.sha256()
            for _, _, number, value in group:
                if number != last:
                    content = f"{value}\n".encode()
                    digest.update(content)
                    last, lines, size = number, lines + 1, size + len(content)
        if done:
            yield sealed(done)
    if file is not None:
        yield sealed([(*file, lines, size, digest.hexdigest())])


def file_digests(lines: DataFrame) -> DataFrame:
    """Lines, bytes and SHA-256 of each file's content: its lines in order, each ended by a line feed.

    ``lines`` has source_table, file_path, line_no and value, in any order; a line stored
    twice counts once. The digest of a file depends on its lines one after the other, so one
    task reads each file, as a stream of which it holds one batch at a time.
    """
    ordered = lines.select("source_table", "file_path", "line_no", "value").repartition("source_table", "file_path")
    return ordered.sortWithinPartitions("source_table", "file_path", "line_no").mapInArrow(_digests, MANIFEST_SCHEMA)


def manifest_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Files of two manifests that are ``new``, ``changed`` (another digest) or ``missing``."""
    key = ["source_table", "file_path"]
    old, new = (m.select(*key, F.col("digest").alias(name)) for m, name in ((before, "old_digest"), (after, "new_digest")))
    change = F.when(F.col("old_digest").isNull(), "new").when(F.col("new_digest").isNull(), "missing").otherwise("changed")
    differing = old.join(new, key, "full").where("NOT old_digest <=> new_digest")
    return differing.select(*key, change.alias("change"), "old_digest", "new_digest")


def seal_landing_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a digest of every landed file, and list what changed since the last manifest.

    Both tables are published together, under names that hold ``source_dir``; earlier
    manifests stay where they are. Returns the new manifest.
    """
    lines = [read_lines(spark, source_dir, table).withColumn("source_table", F.lit(table)) for table in LINE_TABLES]
    root = new_run_root(spark, "seal")
    manifest, changes = f"landing_manifest {source_dir.rstrip('/')}", f"landing_changes {source_dir.rstrip('/')}"
    previous = current_path(spark, "audit", manifest)
    overwrite_table(file_digests(reduce(DataFrame.unionByName, lines)), f"{root}/manifest")
    after = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest")
    before = spark.read.schema(MANIFEST_SCHEMA).parquet(previous) if previous else after.limit(0)
    overwrite_table(manifest_changes(before, after), f"{root}/changes")
    publish_tables(spark, [("audit", manifest, f"{root}/manifest"), ("audit", changes, f"{root}/changes")])
    return after
