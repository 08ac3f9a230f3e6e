"""Column expressions that clean and read individual cells.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as the source files write it: optional sign, digits and dots, and an
# optional exponent.  Decimal commas, percent signs and quotes do not qualify.
NUMBER_PATTERN = r"^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$"

# Placeholders the profiler reads as missing, exactly as typed.
PROFILE_NULL_TOKENS = (
    "", " ", "N.A.", "n.d.", "ND", "-", "..", "n.q.", "N/A", "NaN", "None",
    "NA", "NULL", "null", "nan", "n/a",
)

# Placeholders the dirty (quote-blind) reader turns into null.
DIRTY_READ_NULL_TOKENS = ("", " ", "N.A.", "n.d.", "ND", "-", "..", "n.q.", "N/A", "NaN", "None")

# Placeholders a company metric cell may hold instead of a number (trimmed text).
METRIC_PLACEHOLDERS = ("", "N.R.", "N.A.", "n.d.", "ND", "-", "..", "n.q.", "N/A", "NaN", "None")

# Outer white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"

# Characters a number may be written with.
_NUMBER_CHARS = "0123456789.eE+-"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: str | Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def clean_text(c: str | Column) -> Column:
    """Delete every double quote, then remove outer white space."""
    return strip_outer(F.regexp_replace(col_of(c), '"', ""))


def null_tokens(c: str | Column, tokens: Iterable[str]) -> Column:
    """Null when the whole cell is one of ``tokens``; the cell otherwise."""
    c = col_of(c)
    return F.when(~c.isin(list(tokens)), c)


def parse_number(c: str | Column) -> Column:
    """Read text that is already trimmed as a double, or null if it is not a number.

    Text qualifies when it matches :data:`NUMBER_PATTERN` and reads as a
    double.  Over the characters ``0-9 . e E + -`` a string reads as a double
    exactly when it matches the pattern, so a cheap character-set test in
    front of ``try_cast`` gives the same result as the regular expression.
    """
    c = col_of(c)
    return F.when((F.translate(c, _NUMBER_CHARS, "") == "") & (c != ""), c.try_cast("double"))


def to_number(c: str | Column) -> Column:
    """Trim outer white space and read the text as a double, else null."""
    return parse_number(strip_outer(c))


def cell_value(c: str | Column) -> Column:
    """Value part of a flagged cell: the text before the first white space, as a number."""
    trimmed = strip_outer(c)
    return parse_number(F.regexp_extract(trimmed, r"^(\S*)", 1))


def cell_flag(c: str | Column) -> Column:
    """Status flag of a flagged cell: the trimmed rest after the value, or null."""
    trimmed = strip_outer(c)
    rest = strip_outer(F.regexp_extract(trimmed, r"^\S*\s+([\s\S]*)$", 1))
    return F.when(rest != "", rest)


def legacy_cell_value(c: str | Column) -> Column:
    """Value as the original job read it: drop one ``b`` or ``u`` flag after white space.

    Any other flag (``d``, ``p``, ``e``) or a second letter (``bu``) leaves text
    that is not a number, so the value is lost.
    """
    return to_number(F.regexp_replace(col_of(c), r"\s+[bu]", ""))


def composite_label(*parts: str | Column) -> Column:
    """Join parts with ``_``, writing ``NA`` for a null part."""
    return F.concat_ws("_", *[F.coalesce(col_of(p), F.lit("NA")) for p in parts])


def leading_year(c: str | Column) -> Column:
    """The integer of the first four characters when they are digits, else null."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{4}"), F.substring(c, 1, 4).cast("int"))


def strict_leading_year(c: str | Column, what: str = "academic year") -> Column:
    """Like :func:`leading_year`, but a value without four leading digits fails the job."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{4}"), F.substring(c, 1, 4).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"unreadable {what}: "), F.coalesce(c, F.lit("NULL"))))
    )


def normalize_label(c: str | Column) -> Column:
    """Compare labels ignoring padding and case: strip, then upper-case."""
    return F.upper(strip_outer(c))


def split_key(c: str | Column, names: list[str]) -> list[Column]:
    """Split a comma-packed key into ``names``; short keys get nulls, long keys fail."""
    parts = F.split(col_of(c), ",", -1)
    checked = F.when(parts.isNull() | (F.size(parts) <= len(names)), parts).otherwise(
        F.raise_error(F.concat(F.lit(f"packed key has more than {len(names)} parts: "), col_of(c)))
    )
    return [F.get(checked, i).alias(n) for i, n in enumerate(names)]
