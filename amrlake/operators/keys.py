"""Dense surrogate keys 1..n in ascending order of a value.

A window ordered over the whole table would pull every member into one task.
That is fine for a small dimension and impossible for one with hundreds of
millions of members, so the member count decides:

* up to ``rows_per_task`` members: one window over a single partition, whose
  size is bounded by that count;
* beyond: range-partition the members, checkpoint so the ranges cannot change
  if a task is recomputed, number rows within each range, and add the running
  total of the earlier ranges' sizes (one row per range, broadcast).

Strings compare by code point (Spark's binary UTF-8 order).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amrlake.sources.storage import checkpoint_dir

DEFAULT_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its member count and the bytes of its names and keys."""

    df: DataFrame
    members: int
    size: int
    key_col: str
    value_col: str

    @classmethod
    def of(cls, df: DataFrame, key_col: str, value_col: str) -> "Dimension":
        """Measure a dimension table that has its keys."""
        return cls(df.select(key_col, value_col), *measured(df, value_col), key_col, value_col)


def measured(members: DataFrame, value_col: str) -> tuple[int, int]:
    """Number of members, and the bytes that their names and keys take."""
    count, size = members.agg(F.count("*"), F.sum(F.octet_length(F.col(value_col).cast("string")))).first()
    return count, (size or 0) + 16 * count


def dense_keys(
    values: DataFrame,
    value_col: str,
    key_col: str,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> Dimension:
    """Distinct non-NULL values of ``value_col`` numbered 1..n by ascending value."""
    checkpoint_dir(values.sparkSession)
    # The distinct members are written once; counting and numbering read them back.
    members = values.select(value_col).where(F.col(value_col).isNotNull()).distinct().checkpoint(eager=True)
    count, size = measured(members, value_col)
    if count <= rows_per_task:
        numbered = members.withColumn(
            key_col, F.row_number().over(Window.orderBy(value_col)).cast("long")
        )
        return Dimension(numbered.select(key_col, value_col), count, size, key_col, value_col)

    ranges = math.ceil(count / rows_per_task)
    ranged = members.repartitionByRange(ranges, value_col).checkpoint(eager=True)
    ranged = ranged.withColumn("_range", F.spark_partition_id())
    sizes = ranged.groupBy("_range").count()
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("count").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_range").orderBy(value_col))
    numbered = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_range")
    return Dimension(
        numbered.select((F.col("_offset") + F.col("_local")).cast("long").alias(key_col), value_col),
        count,
        size,
        key_col,
        value_col,
    )
