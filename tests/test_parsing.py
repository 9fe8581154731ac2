"""Field splitting and character escapes on single hand-made values.

The broken quotes and escapes below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from amrlake.functions.parsing import field_text, repair_unicode_escapes, split_fields

LONG = "x, " * 40_000


@pytest.mark.parametrize(
    "line, fields",
    [
        ('"A",1, "2,000",3', ['"A"', "1", ' "2,000"', "3"]),
        (f'a,"{LONG}",b', ["a", f'"{LONG}"', "b"]),
        ("y" * 100_000 + ",b", ["y" * 100_000, "b"]),
        ('"never closed,b,c', ['"never closed', "b", "c"]),
        ('"say ""a, b""",c', ['"say ""a, b"""', "c"]),
        ('"",,""', ['""', "", '""']),
        ("", [""]),
    ],
)
def test_lines_are_split_outside_quotes(spark, line, fields):
    frame = spark.createDataFrame([(line,)], "line string")
    assert frame.select(split_fields(F.col("line"))).first()[0] == fields


def test_quotes_are_undone(spark):
    frame = spark.createDataFrame([('"say ""a, b"""',)], "field string")
    assert frame.select(field_text(F.col("field"))).first()[0] == 'say "a, b"'


@pytest.mark.parametrize(
    "text, repaired",
    [
        ("C<U+00F4>te d<U+2019>Or", "Côte d’Or"),
        ("<U+D83D><U+DE00>!", "\U0001f600!"),
        ("half <U+D83D> or <U+de00>", "half <U+D83D> or <U+de00>"),
        ("<U+D83D><U+00E9>", "<U+D83D>é"),
        ("<U+12>", "<U+12>"),
    ],
)
def test_escapes_become_characters(spark, text, repaired):
    frame = spark.createDataFrame([(text,)], "text string")
    assert frame.select(repair_unicode_escapes(F.col("text"))).first()[0] == repaired
