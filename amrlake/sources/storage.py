"""Where tables and checkpoints are written.

Tables are written as Parquet under a root folder. The default root is a
folder inside the session's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster is storage shared by all executors. A folder of our own is
only chosen when that setting is missing and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting that overrides where the library writes its tables.
LAKE_ROOT_CONF = "spark.amrlake.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="amrlake-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by the cluster"
        )
    return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Base folder for written tables."""
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/amrlake"


def new_run_root(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run, so that a run never overwrites another's output."""
    return f"{lake_root(spark)}/{kind}/run-{uuid.uuid4().hex}"


def overwrite_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet"
) -> None:
    """Write a full new version of a table at the fresh folder ``path``, in any file format.

    A table is replaced by publishing a new version (see :func:`publish_table`);
    the write itself refuses an existing folder, so it never deletes anything.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def written_rows(spark: SparkSession, path: str) -> int:
    """Row count of a written Parquet table, answered from file footers."""
    return spark.read.parquet(path).count()


CATALOG = "_catalog"


def publish_table(spark: SparkSession, layer: str, name: str, path: str) -> None:
    """Record ``path`` as the current version of ``layer.name``.

    The catalog is append-only: each publication adds one small file, so a
    reader sees either the old or the new version, and nothing is deleted.
    """
    publish_tables(spark, [(layer, name, path)])


def publish_tables(spark: SparkSession, tables: list[tuple[str, str, str]]) -> None:
    """Publish (layer, name, path) entries in one file, so that readers see all of them or none."""
    entries = spark.createDataFrame(
        [(*table, uuid.uuid4().hex) for table in tables],
        "layer string, table_name string, path string, entry string",
    ).withColumn("published_at", F.current_timestamp())
    entries.coalesce(1).write.mode("append").parquet(f"{lake_root(spark)}/{CATALOG}")


def job_root(spark: SparkSession, job: str, source_dir: str, rebuild: bool = False) -> str:
    """Folder with the output and the progress of an incremental job over ``source_dir``.

    Every call gives the same folder, so the job goes on where it stopped;
    ``rebuild`` starts a new one, which later calls then go on with.
    """
    name = f"{job} {source_dir.rstrip('/')}"
    root = None if rebuild else current_path(spark, "jobs", name)
    if root is None:
        root = new_run_root(spark, job)
        publish_table(spark, "jobs", name, root)
    return root


def current_path(spark: SparkSession, layer: str, name: str) -> str | None:
    """Path of the most recently published version of ``layer.name``, if there is one."""
    try:
        catalog = spark.read.parquet(f"{lake_root(spark)}/{CATALOG}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = (
        catalog.where((F.col("layer") == layer) & (F.col("table_name") == name))
        .orderBy(F.col("published_at").desc(), F.col("entry").desc())
        .select("path")
        .take(1)
    )
    return latest[0][0] if latest else None


def current_paths(spark: SparkSession, layer: str) -> dict[str, str]:
    """Name and path of the most recently published version of every table of ``layer``."""
    try:
        catalog = spark.read.parquet(f"{lake_root(spark)}/{CATALOG}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = F.max_by("path", F.struct("published_at", "entry")).alias("path")
    rows = catalog.where(F.col("layer") == layer).groupBy("table_name").agg(newest).collect()
    return {row["table_name"]: row["path"] for row in rows}


def write_and_publish(
    spark: SparkSession,
    df: DataFrame,
    layer: str,
    name: str,
    partition_by: list[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of ``layer.name``, publish it and return it read back."""
    root = root or new_run_root(spark, layer)
    path = f"{root}/{name}"
    overwrite_table(df, path, partition_by)
    publish_table(spark, layer, name, path)
    return spark.read.parquet(path).select(*df.columns)
