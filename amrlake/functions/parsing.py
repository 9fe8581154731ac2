"""Column expressions that turn one exported CSV line into typed fields.

Every expression here is a built-in Spark SQL function, so parsing stays inside
whole-stage code generation and runs on executors next to the scan.

Rules applied to every export:

* A line is split at commas that are outside double quotes; a quoted field is
  unquoted and a doubled quote inside it becomes one quote.
* Text keeps its case and spaces; an empty text field is NULL.
* Numbers are trimmed and unquoted. ``NA``, ``-``, an empty field, ``NaN``,
  ``Inf`` or anything that is not a plain number is NULL. A whole-number
  column takes the integer part of a plain decimal (``12.7`` gives 12) but
  rejects exponents (``1e+05`` gives NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field, always preceded by a comma (one is prepended to the line): characters
# other than commas, and double-quoted spans (doubled quotes allowed inside) with
# commas or without. A quote that is never closed is an ordinary character. The
# possessive quantifiers never step back, so a field may be of any length.
FIELD_PATTERN = r',((?:[^",]++|"(?:[^"]++|"")*+"|")*+)'

# A plain decimal number: optional sign, digits with optional decimals, optional exponent.
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain decimal whose integer part a whole-number column keeps.
WHOLE_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# A whole number as the layout expects it: optional sign and digits only.
STRICT_WHOLE_PATTERN = r"^[+-]?[0-9]+$"

# Tokens that exports use for a missing number.
MISSING_TOKENS = ("", "NA", "-")

# <U+XXXX> escapes some exports use in place of non-ASCII characters.
# A character beyond the first 65,536 takes two escapes, a surrogate pair; half a pair
# is no character and stays as it is.
UNICODE_ESCAPE_PATTERN = (
    r"<U\+(?:[0-9A-CE-Fa-ce-f][0-9A-Fa-f]{3}|[Dd][0-7][0-9A-Fa-f]{2})>"
    r"|<U\+[Dd][89ABab][0-9A-Fa-f]{2}><U\+[Dd][C-Fc-f][0-9A-Fa-f]{2}>"
)

# Readable infection type for each specimen code.
INFECTION_TYPES = {
    "BLOOD": "Bloodstream",
    "STOOL": "Gastrointestinal",
    "URINE": "Urinary tract",
    "UROGENITAL": "Gonorrhoea",
}


def split_fields(line: Column) -> Column:
    """Raw fields of a line (quotes kept), split at commas outside double quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip one pair of surrounding double quotes and undouble inner quotes.

    Uses only prefix, suffix and substring tests, so it is cheap when
    ``field`` is a column reference.
    """
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_text(field: Column) -> Column:
    """A text field: unquoted, case and spaces kept, empty as NULL."""
    return F.nullif(unquote(field), F.lit(""))


def number_text(field: Column) -> Column:
    """The trimmed, unquoted text of a numeric field."""
    return F.trim(unquote(F.trim(field)))


def is_bad_number(field: Column, type_name: str) -> Column:
    """True when a numeric field is neither missing nor a plain number of its type."""
    text = number_text(field)
    pattern = DOUBLE_PATTERN if type_name == "double" else STRICT_WHOLE_PATTERN
    return ~text.isin(*MISSING_TOKENS) & ~text.rlike(pattern)


def repair_unicode_escapes(text: Column) -> Column:
    """Replace every <U+XXXX> escape, or surrogate pair of them, with its character."""
    escapes = F.regexp_extract_all(text, F.lit(UNICODE_ESCAPE_PATTERN), 0)
    return F.aggregate(
        escapes,
        text,
        lambda acc, escape: F.replace(
            acc, escape, F.decode(F.unhex(F.translate(escape, "<U+>", "")), "UTF-16BE")
        ),
    )


def has_unicode_escape(text: Column) -> Column:
    return text.rlike(UNICODE_ESCAPE_PATTERN)


def infection_type(specimen: Column, unknown_passes: bool = False) -> Column:
    """Readable infection type of a specimen code.

    Codes outside the mapping become ``Unknown`` (NULL included), or pass
    through unchanged when ``unknown_passes`` is set.
    """
    mapping = F.create_map(*[F.lit(x) for kv in INFECTION_TYPES.items() for x in kv])
    label = F.try_element_at(mapping, specimen)
    fallback = specimen if unknown_passes else F.lit("Unknown")
    return F.coalesce(label, fallback)


def noise_line(line: Column) -> Column:
    """Preamble noise: blank lines and report-filter lines."""
    return (F.trim(line) == "") | line.contains("Filters") | line.contains("filter:")


def has_header_field(fields: Column, token: str) -> Column:
    """True when any trimmed, unquoted field equals the header token."""
    return F.exists(fields, lambda f: number_text(f) == F.lit(token))


def typed_frame(df: DataFrame, fields_col: str, layout_fields, keep: list[str]) -> DataFrame:
    """Type the raw ``fields`` array of each line into one column per layout field.

    Each step is its own projection over the previous step's columns, so every
    intermediate text (trimmed, unquoted, validated) is computed once per field;
    written as one nested expression, the intermediate texts would be
    recomputed for every reference.
    """
    n = len(layout_fields)
    kinds = [kind for _, kind in layout_fields]
    keep_cols = [F.col(c) for c in keep]

    def step(frame: DataFrame, build) -> DataFrame:
        return frame.select(*keep_cols, *[build(i, F.col(f"_f{i}")).alias(f"_f{i}") for i in range(n)])

    frame = df.select(*keep_cols, *[F.get(F.col(fields_col), i).alias(f"_f{i}") for i in range(n)])
    frame = step(frame, lambda i, c: c if kinds[i] == "text" else F.trim(c))
    frame = step(frame, lambda i, c: unquote(c))
    frame = step(frame, lambda i, c: F.nullif(c, F.lit("")) if kinds[i] == "text" else F.trim(c))

    def candidate(i: int, c: Column) -> Column:
        if kinds[i] == "double":
            # Only digits, signs, a point and an exponent may reach the cast, so
            # suffixed (12d), hexadecimal and named (NaN, Infinity) forms stay NULL;
            # the cast itself rejects misplaced characters.
            plain_chars = (F.translate(c, "0123456789+-.eE", "") == "") & (c != "-")
            return F.when(plain_chars, c.try_cast("double"))
        if kinds[i] in ("int", "bigint"):
            integer_part = F.substring_index(c, ".", 1)
            return F.when(c.rlike(WHOLE_DECIMAL_PATTERN), integer_part.try_cast(kinds[i]))
        return c

    frame = step(frame, candidate)
    frame = step(
        frame,
        lambda i, c: F.when(F.abs(c) < F.lit(float("inf")), c) if kinds[i] == "double" else c,
    )
    return frame.select(
        *keep_cols, *[F.col(f"_f{i}").alias(name) for i, (name, _) in enumerate(layout_fields)]
    )
