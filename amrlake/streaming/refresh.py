"""Bring Silver and Gold up to date with what has landed since the last refresh.

New lines are cleaned once: each Silver table is a stream from its line table, which
appends typed rows and remembers in its checkpoint what it has read. Indicator exports
have sections, so a file that gets new lines is cleaned again from all of them.

Gold follows when all streams have ended. It is derived from the typed Silver rows, never
from raw lines, and only where something changed: a dimension if its Silver table grew
and brought new members, a fact if its Silver table grew or one of its dimensions changed,
as a new member moves the keys of those behind it. All other tables stay as they are. The
sixteen tables are published in one step, so their keys always fit.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from amrlake.operators.keys import Dimension
from amrlake.plans.refresh import DIMENSION_ATTRIBUTES, _table_builder, _writer, write_all
from amrlake.plans.silver import ROW_BUILDERS, SILVER_COLUMNS, SilverTables
from amrlake.plans.star import DIMENSIONS, FACTS, PARTITIONED_BY_YEAR, TABLE_COLUMNS, WINDOW_END, WINDOW_START, Star
from amrlake.sources.landing import LINE_SCHEMA, stream_table
from amrlake.sources.storage import current_paths, job_root, new_run_root, overwrite_table, publish_tables, written_rows
from amrlake.streaming.batches import BatchOutputs
from amrlake.streaming.ingest import current_indicators, indicator_batch_writer, rows_schema, start_line_ingest

INDICATOR_TABLE = "system_indicators"
FACT_SILVER = {
    **Star.FACT_SOURCES,
    "fact_system_capacity": "cta_reporting_status",
    "fact_current_indicators": INDICATOR_TABLE,
}


def ingest_lines(spark: SparkSession, source_dir: str, root: str) -> BatchOutputs:
    """Clean all lines that earlier runs have not read; returns the indicator files' outputs."""
    cores = spark.sparkContext.defaultParallelism
    streams = [
        start_line_ingest(
            stream_table(spark, source_dir, lines, LINE_SCHEMA, max_files_per_trigger=cores),
            builder,
            SILVER_COLUMNS[table],
            f"{root}/silver/{table}",
            f"{root}/_checkpoints/{table}",
        )
        for table, (lines, builder) in ROW_BUILDERS.items()
        if table != INDICATOR_TABLE
    ]
    indicators = BatchOutputs(spark, f"{root}/indicators")
    streams.append(
        stream_table(spark, source_dir, ROW_BUILDERS[INDICATOR_TABLE][0], LINE_SCHEMA)
        .writeStream.foreachBatch(indicator_batch_writer(indicators))
        .option("checkpointLocation", f"{root}/_checkpoints/{INDICATOR_TABLE}")
        .trigger(availableNow=True)
        .start()
    )
    for stream in streams:
        stream.awaitTermination()
    return indicators


def silver_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows that a stream has appended so far; none if nothing has landed yet."""
    schema = rows_schema(spark, ROW_BUILDERS[table][1], SILVER_COLUMNS[table])
    try:
        return spark.read.schema(schema).parquet(f"{root}/silver/{table}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def refresh_gold(spark: SparkSession, silver: SilverTables, current: dict[str, str], changed: set[str]) -> dict[str, str]:
    """Paths of the ten Gold tables after the Silver tables in ``changed`` have grown.

    ``current`` holds the paths of the last refresh; it is empty at first.
    """
    root = new_run_root(spark, "refresh")
    star = Star(silver, WINDOW_START, WINDOW_END, silver_is_computed=False)
    sources = {name: Star.DIMENSION_SOURCES[attribute][0] for name, (attribute, _, _) in DIMENSION_ATTRIBUTES.items()}
    grown = [name for name in DIMENSIONS if name not in current or sources.get(name) in changed]
    built = dict(write_all(spark, [(n, _writer(spark, _table_builder(star, n), f"{root}/{n}")) for n in grown]))
    # Silver only grows, so a dimension with as many members as before has the same ones.
    moved = {n for n, rows in built.items() if n not in current or written_rows(spark, current[n]) != rows}
    paths = {name: f"{root}/{name}" if name in moved else current[name] for name in DIMENSIONS}
    for name, (attribute, key, value) in DIMENSION_ATTRIBUTES.items():
        star.__dict__[attribute] = Dimension.of(spark.read.parquet(paths[name]), key, value)

    def outdated(fact: str) -> bool:
        used = {f"dim_{attribute}" for attribute in Star.FACT_DIMENSIONS.get(fact, ())}
        return fact not in current or FACT_SILVER[fact] in changed or bool(used & moved)

    facts = [name for name in FACTS if outdated(name)]
    parts = {name: ["year"] if name in PARTITIONED_BY_YEAR else None for name in facts}
    write_all(
        spark,
        [(n, _writer(spark, star.table(n).select(*TABLE_COLUMNS[n]), f"{root}/{n}", parts[n])) for n in facts],
    )
    return paths | {name: f"{root}/{name}" if name in facts else current[name] for name in FACTS}


def refresh_new_landings(spark: SparkSession, source_dir: str, rebuild: bool = False) -> DataFrame:
    """Process the lines landed since the last call and update all tables; rows per table.

    The result is that of a full rebuild, in however many runs and in whatever order the
    lines came. A run that stopped half-way is completed by the next one. Without new lines
    no table changes. ``rebuild=True`` starts over.
    """
    root = job_root(spark, "refresh", source_dir, rebuild)
    indicators = ingest_lines(spark, source_dir, root)
    silver = {table: silver_table(spark, root, table) for table in SILVER_COLUMNS if table != INDICATOR_TABLE}
    cleaned = indicators.committed().count()
    # What the last published Gold was built from, and where its tables are.
    state = current_paths(spark, f"refresh {root}")
    versions = {table: str(rows.count()) for table, rows in silver.items()} | {INDICATOR_TABLE: str(cleaned)}
    changed = {table for table, version in versions.items() if state.get(f"version {table}") != version}

    indicator_path = state.get(INDICATOR_TABLE)
    if INDICATOR_TABLE in changed:
        indicator_path = f"{new_run_root(spark, 'refresh')}/{INDICATOR_TABLE}"
        overwrite_table(current_indicators(indicators), indicator_path)
    tables = SilverTables(**silver, system_indicators=spark.read.parquet(indicator_path))
    gold = {name: state[name] for name in DIMENSIONS + FACTS if name in state}
    if changed:
        gold = refresh_gold(spark, tables, gold, changed)
        silver_paths = {table: f"{root}/silver/{table}" for table in silver} | {INDICATOR_TABLE: indicator_path}
        published = [("silver", *entry) for entry in silver_paths.items()] + [("gold", *entry) for entry in gold.items()]
        known = gold | {INDICATOR_TABLE: indicator_path} | {f"version {t}": version for t, version in versions.items()}
        publish_tables(spark, published + [(f"refresh {root}", *entry) for entry in known.items()])
    counts = [("silver", name, rows.count()) for name, rows in tables.items()]
    counts += [("gold", name, written_rows(spark, gold[name])) for name in DIMENSIONS + FACTS]
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")
