"""Numeric text: validation and exact conversion to typed columns.

Money and scores arrive as text in CSV lines and JSON messages. A value is
numeric text when it is ASCII: an optional sign, digits with an optional
fraction, and an optional exponent (``5000``, ``5000.0``, ``1.2E+04``).
Integers are truncated toward zero through a decimal, never through a double,
so ``5000.9`` gives 5000 and values beyond 32 bits give NULL rather than
wrapping or rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with optional fraction, optional exponent; ASCII only.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A decimal wide enough for any 32-bit integer part plus a long fraction, so that
# 5000.99999999999 is not rounded up before it is cut.
_EXACT = "decimal(38,28)"


def trim_blanks(c: Column) -> Column:
    """Strip leading and trailing spaces and tabs; other characters stay."""
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")


def trim_whitespace(c: Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def blank_to_null(c: Column) -> Column:
    """Trim spaces and tabs; an empty result becomes NULL."""
    t = trim_blanks(c)
    return F.when(t != "", t)


def is_numeric_text(c: Column) -> Column:
    return c.rlike(NUMERIC_TEXT)


def text_to_int(c: Column) -> Column:
    """Numeric text truncated toward zero to a 32-bit int; NULL otherwise."""
    return F.when(is_numeric_text(c), c.try_cast(_EXACT).try_cast("int"))


def text_to_double(c: Column) -> Column:
    """Numeric text as a double; NULL otherwise."""
    return F.when(is_numeric_text(c), c.try_cast("double"))
