"""Forward fill of section titles over ordered lines, in bounded blocks.

A sectioned export names each block of rows with a title line above it. Filling
a title down needs the rows of a file in order. A plain window over the whole
file would sort one file in one task, which breaks when one file is huge. This
operator sorts only blocks of at most ``block_size`` lines per task:

1. each line gets the last title seen so far inside its own block;
2. a summary table with one row per (file, block) keeps the block's last title;
3. a window over that much smaller table carries the last title of earlier
   blocks into blocks that start without one;
4. the carried title is joined back on (file, block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16


def forward_fill(
    df: DataFrame,
    partition_col: str,
    order_col: str,
    is_anchor: Column,
    anchor_value: Column,
    out_col: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add ``out_col``: the ``anchor_value`` of the nearest anchor row at or before each row.

    Rows before the first anchor of their partition get NULL. An anchor whose
    value is NULL still ends the previous section.
    """
    anchor = F.when(is_anchor, F.struct(F.col(order_col).alias("pos"), anchor_value.alias("v")))
    blocked = df.withColumn("_fill_block", F.floor(F.col(order_col) / F.lit(block_size))).withColumn(
        "_fill_anchor", anchor
    )

    in_block = (
        Window.partitionBy(partition_col, "_fill_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = blocked.withColumn("_fill_local", F.last("_fill_anchor", ignorenulls=True).over(in_block))

    # Last anchor of each block; a struct's max compares the position first.
    per_block = blocked.groupBy(partition_col, "_fill_block").agg(F.max("_fill_anchor").alias("_blk_last"))
    earlier = (
        Window.partitionBy(partition_col)
        .orderBy("_fill_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = per_block.select(
        partition_col,
        "_fill_block",
        F.last("_blk_last", ignorenulls=True).over(earlier).alias("_fill_carried"),
    )

    joined = local.join(carried, [partition_col, "_fill_block"], "left")
    filled = F.coalesce(F.col("_fill_local"), F.col("_fill_carried"))
    return joined.withColumn(out_col, filled.getField("v")).drop(
        "_fill_block", "_fill_anchor", "_fill_local", "_fill_carried"
    )
