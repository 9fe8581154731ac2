"""DataFrame helpers for column names and wide-to-long reshaping."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Characters kept in a clean column name.
NAME_CHARACTERS = re.compile(r"[^A-Za-z0-9]")


def clean_name(raw: str) -> str:
    """A header text with every character that is not an ASCII letter or digit removed."""
    return NAME_CHARACTERS.sub("", raw)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its clean name; two columns with one clean name are an error."""
    names = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if not name or name in seen:
            raise ValueError(f"column {raw!r} cleans to {name!r}, already taken by {seen.get(name)!r}")
        seen[name] = raw
    return df.toDF(*names)


def unpivot_years(df: DataFrame, ids: list[str], value_name: str = "value") -> DataFrame:
    """Turn one column per year (named by four digits) into (year, value) rows."""
    year_columns = [c for c in df.columns if c not in ids and re.fullmatch(r"[0-9]{4}", c)]
    long = df.unpivot(ids, year_columns, "year", value_name)
    return long.withColumn("year", long["year"].cast("int"))
