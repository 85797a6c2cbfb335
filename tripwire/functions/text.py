"""Text forms of numbers and payload cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with at most one point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space trimmed from cells: spaces, tabs, carriage returns, line and form feeds.
TRIMMED = " \t\r\n\f\x0b"

# A cell that holds only white space (spaces, tabs, carriage returns, line feeds).
BLANK_PATTERN = r"^[ \t\r\n]+$"


def decode_utf8(col: Column | str) -> Column:
    """Bytes read as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def shortest_text(col: Column | str) -> Column:
    """A double as the shortest decimal that reads back to it, always with a
    fractional part (`1.0`), in E notation below 0.001 (`6.62E-4`); null as `null`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("double").cast("string"), F.lit("null"))


def fixed6_text(col: Column | str) -> Column:
    """A double rounded half-up on its shortest decimal form to exactly 6 places."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(38,6)").cast("string")


def trim_cell(col: Column) -> Column:
    return F.btrim(col, F.lit(TRIMMED))


def is_decimal(col: Column) -> Column:
    return col.rlike(DECIMAL_PATTERN)
