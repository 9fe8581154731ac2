"""Full refresh: landing zone -> Silver -> Gold, written as Parquet tables.

Every run writes under a new root folder and publishes it in the table catalog
only once all of its tables are written, so readers never see a half-built
layer and no earlier run's files are touched. Gold is built from the Silver
tables written by the same run, dimensions first; facts take their keys from
the dimension tables as written, so a rebuild of the same input gives the same
keys.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from amrlake.operators.keys import Dimension
from amrlake.plans.silver import SILVER_COLUMNS, SilverTables, silver_rows
from amrlake.plans.star import (
    DIMENSIONS,
    FACTS,
    PARTITIONED_BY_YEAR,
    TABLE_COLUMNS,
    WINDOW_END,
    WINDOW_START,
    Star,
)
from amrlake.sources.storage import new_run_root, overwrite_table, publish_tables, written_rows

DIMENSION_ATTRIBUTES = {
    "dim_geography": ("geography", "geography_id", "country"),
    "dim_infection": ("infection", "infection_id", "specimen"),
    "dim_pathogen": ("pathogen", "pathogen_id", "pathogen"),
    "dim_antibiotic": ("antibiotic", "antibiotic_id", "antibiotic"),
}


def write_all(spark: SparkSession, jobs: list[tuple[str, Callable[[], int]]]) -> list[tuple[str, int]]:
    """Run independent table writes as concurrent Spark jobs; rows written per table, in order.

    Each write is its own job; submitting them together lets small tables
    share the cluster instead of waiting for each other. The first failure is
    raised after all writes have settled.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [(name, pool.submit(job)) for name, job in jobs]
        return [(name, future.result()) for name, future in futures]


def _writer(spark: SparkSession, df, path: str, partition_by: list[str] | None = None):
    """A write job; ``df`` may be a DataFrame or a function building one inside the job."""

    def run() -> int:
        frame = df() if callable(df) else df
        overwrite_table(frame, path, partition_by)
        return written_rows(spark, path)

    return run


def _table_builder(star: Star, name: str):
    # Building a dimension runs its own jobs (distinct members, count), so it
    # happens inside the write job and the dimensions are built concurrently.
    return lambda: star.table(name).select(*TABLE_COLUMNS[name])


def write_silver(spark: SparkSession, source_dir: str, root: str) -> list[tuple[str, int]]:
    """Clean the landing zone into the six Silver tables under ``root``; rows written per table."""
    jobs = [
        (table, _writer(spark, silver_rows(spark, source_dir, table), f"{root}/{table}"))
        for table in SILVER_COLUMNS
    ]
    return write_all(spark, jobs)


def write_gold(spark: SparkSession, silver_root: str, root: str, start: int = WINDOW_START, end: int = WINDOW_END) -> list[tuple[str, int]]:
    """Build the ten Gold tables from written Silver tables; rows written per table.

    Dimensions are written first; facts then take their keys from the
    dimension tables exactly as written.
    """
    star = Star(SilverTables.from_root(spark, silver_root), start, end, silver_is_computed=False)
    dims = write_all(
        spark,
        [
            (name, _writer(spark, _table_builder(star, name), f"{root}/{name}"))
            for name in DIMENSIONS
        ],
    )
    for name, (attribute, key, value) in DIMENSION_ATTRIBUTES.items():
        star.__dict__[attribute] = Dimension.of(spark.read.parquet(f"{root}/{name}"), key, value)
    facts = write_all(
        spark,
        [
            (
                name,
                _writer(
                    spark,
                    star.table(name).select(*TABLE_COLUMNS[name]),
                    f"{root}/{name}",
                    ["year"] if name in PARTITIONED_BY_YEAR else None,
                ),
            )
            for name in FACTS
        ],
    )
    return dims + facts


def _entries(layer: str, root: str, counts: list[tuple[str, int]]) -> list[tuple[str, str, str]]:
    """Catalog entries of the tables written under ``root``."""
    return [(layer, name, f"{root}/{name}") for name, _ in counts]


def bronze_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the six cleaning jobs and write the Silver tables; rows written per table."""
    root = new_run_root(spark, "silver")
    counts = write_silver(spark, source_dir, root)
    publish_tables(spark, _entries("silver", root, counts))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build_star_schema(spark: SparkSession, source_dir: str, start: int = WINDOW_START, end: int = WINDOW_END) -> DataFrame:
    """Clean the landing zone, then build and write the ten Gold tables; rows per table."""
    root = new_run_root(spark, "star")
    write_silver(spark, source_dir, f"{root}/silver")
    counts = write_gold(spark, f"{root}/silver", f"{root}/gold", start, end)
    publish_tables(spark, _entries("gold", f"{root}/gold", counts))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def rebuild_all(spark: SparkSession, source_dir: str, start: int = WINDOW_START, end: int = WINDOW_END) -> DataFrame:
    """Replay the landing zone into Silver, then Gold, under a new root published when complete.

    If any Silver table fails to be written, the error propagates before Gold
    is started and nothing is published.
    """
    root = new_run_root(spark, "rebuild")
    silver_counts = write_silver(spark, source_dir, f"{root}/silver")
    gold_counts = write_gold(spark, f"{root}/silver", f"{root}/gold", start, end)
    tables = _entries("silver", f"{root}/silver", silver_counts) + _entries("gold", f"{root}/gold", gold_counts)
    publish_tables(spark, [*tables, ("rebuild", "root", root)])
    rows = [("silver", name, count) for name, count in silver_counts] + [
        ("gold", name, count) for name, count in gold_counts
    ]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
