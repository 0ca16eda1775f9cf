"""Reading raw label text as a binary class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optionally a point and more digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The integer part of such a number is 0 or 1 (leading zeros allowed).
ZERO_OR_ONE_PATTERN = r"^[+-]?0*[01](\.[0-9]+)?$"

MISSING = "missing"
NOT_A_NUMBER = "not a number"
NOT_BINARY = "not 0 or 1"


def trimmed(raw: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(raw, r"^\s+|\s+$", "")


def label_reason(raw: Column) -> Column:
    """NULL for a clean label, else why it is not clean.

    Plain ``0`` and ``1`` skip the patterns, which take longer than the rest of reading a row.
    """
    text = trimmed(raw)
    is_number = text.rlike(DECIMAL_PATTERN)
    # Truncation toward zero: '-0.5' reads as 0, '-1' as -1.
    is_binary = text.rlike(ZERO_OR_ONE_PATTERN) & ~text.rlike(r"^-0*1(\.[0-9]+)?$")
    return (
        F.when(raw.isNull(), F.lit(MISSING))
        .when(raw.isin("0", "1"), F.lit(None))
        .when(~is_number, F.lit(NOT_A_NUMBER))
        .when(~is_binary, F.lit(NOT_BINARY))
    )


def clean_label(raw: Column) -> Column:
    """The class (0 or 1) the raw label text reads as, NULL when not clean."""
    text = trimmed(raw)
    digit = F.regexp_extract(text, r"^[+-]?0*([01])(\.[0-9]+)?$", 1)
    return F.when(raw.isin("0", "1"), raw.cast("int")).when(label_reason(raw).isNull(), digit.cast("int"))
