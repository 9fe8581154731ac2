"""Ranks and running totals within groups of any size.

A window over a group sorts it in one task. Here rows are sorted in ranges that may
cut a group anywhere; each range is numbered and summed on its own, and the sizes and
sums of the ranges before it are added.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amrlake.operators.keys import DEFAULT_ROWS_PER_TASK
from amrlake.sources.storage import checkpoint_dir


def ranked_totals(
    df: DataFrame, group: str, order: list[Column], value: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Add rank (1..n within ``group`` by ``order``), running (the sum of ``value`` up to the row) and total.

    ``order`` should tell all rows of a group apart.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.checkpoint(eager=True)
    ranges = max(1, math.ceil(rows.count() / rows_per_task))
    ranged = rows.repartitionByRange(ranges, group, *order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    sums = ranged.groupBy(group, "_range").agg(F.count("*").alias("_size"), F.sum(value).alias("_sum"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        group,
        "_range",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_ranks"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_sum").over(whole).alias("total"),
    )
    local = Window.partitionBy(group, "_range").orderBy(*order)
    summed = F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = ranged.withColumn("_rank", F.row_number().over(local)).withColumn("_running", summed)
    joined = numbered.join(offsets, [group, "_range"])
    return joined.select(
        *df.columns,
        (F.col("_ranks") + F.col("_rank")).cast("long").alias("rank"),
        (F.col("_before") + F.col("_running")).alias("running"),
        "total",
    )
