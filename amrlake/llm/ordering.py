"""Numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amrlake.llm.tables import broadcast_if_small, stored


def group_key(value: Column) -> Column:
    """A group's value as text that is never NULL; it sorts as the values' text does, NULL first."""
    return F.when(value.isNull(), "").otherwise(F.concat(F.lit("="), value.cast("string")))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add _index, from 0 within each ``group`` in the given order, and _rows, the size of the group.

    ``group`` is never NULL. Rows are sorted in ranges, which may cut a group anywhere, and
    numbered by the sizes of earlier ranges, so no group is sorted in one task.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(placed.withColumn("_at", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_at", 33)
    runs = placed.groupBy(group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        group,
        "_part",
        (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_size").over(whole).alias("_rows"),
    )
    joined = placed.withColumn("_part", part).join(broadcast_if_small(stored(offsets, "offsets")), [group, "_part"])
    return joined.withColumn("_index", F.col("_at") + F.col("_offset")).drop("_at", "_part", "_offset")
