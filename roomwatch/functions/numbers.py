"""Strict parsing of number text.

Rule files and payload times carry numbers as text.  Spark's casts accept
more than a decimal number (``NaN``, ``Infinity``, surrounding white space,
sometimes non-ASCII digits), so text is checked against an ASCII pattern
first and only then cast with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ascii_space(text: Column) -> Column:
    """Remove surrounding ASCII white space (Java's ``\\s`` is ASCII-only)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_int(text: Column) -> Column:
    """Integer text to int; anything else, or out of 32-bit range, is null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Decimal number text (sign, fraction, exponent) to double, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
