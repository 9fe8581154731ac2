"""Joins between facts and dimensions.

A dimension is broadcast only when its size in bytes, measured when its keys are
built, is under a fixed bound; otherwise the join is left to a shuffle, where
adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake.operators.keys import Dimension

# Largest dimension, in bytes, that is broadcast to every executor.
BROADCAST_BYTES = 32 << 20


def sized(dim: Dimension, df: DataFrame | None = None) -> DataFrame:
    """The dimension (or a projection of it) with a broadcast hint if its size allows."""
    table = dim.df if df is None else df
    return F.broadcast(table) if dim.size <= BROADCAST_BYTES else table


def lookup_key(fact: DataFrame, dim: Dimension, fact_col: str, how: str = "left") -> DataFrame:
    """Add ``dim.key_col`` to each fact row by exact match of ``fact_col``.

    ``how='left'`` keeps unmatched rows with a NULL key; ``how='inner'`` drops them.
    """
    right = dim.df.select(F.col(dim.value_col).alias("_lookup_value"), dim.key_col)
    joined = fact.join(sized(dim, right), F.col(fact_col) == F.col("_lookup_value"), how)
    return joined.drop("_lookup_value")


def attach_value(df: DataFrame, dim: Dimension, out_col: str | None = None) -> DataFrame:
    """Add the dimension's value for ``dim.key_col`` (NULL for a NULL or unknown key)."""
    right = dim.df.select(dim.key_col, F.col(dim.value_col).alias(out_col or dim.value_col))
    return df.join(sized(dim, right), dim.key_col, "left")


def slice_by(fact: DataFrame, dim: Dimension, predicate: Column) -> DataFrame:
    """Fact rows whose key belongs to a dimension member matching ``predicate``."""
    members = dim.df.where(predicate).select(dim.key_col)
    return fact.join(sized(dim, members), dim.key_col, "left_semi")
