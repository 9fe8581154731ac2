"""Intermediate tables in the storage that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from amrlake.sources.storage import new_run_root, overwrite_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The rows are computed once, survive the loss of an executor and come back
    with file sizes that adaptive execution can plan with.
    """
    spark = df.sparkSession
    path = f"{new_run_root(spark, 'llm')}/{name}"
    overwrite_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Mark a stored table for broadcast if its values take ``max_bytes`` at most.

    A larger table is returned as it is, and the join shuffles.
    """
    widths = [
        F.octet_length(field.name) if isinstance(field.dataType, StringType | BinaryType) else F.lit(0)
        for field in df.schema
    ]
    per_row = sum((F.coalesce(width, F.lit(0)) + 16 for width in widths), F.lit(16).cast("bigint"))
    size = df.agg(F.sum(per_row)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
