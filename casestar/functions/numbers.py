"""Parsing of numeric report fields that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole decimal number: optional sign, digits, optionally a fraction of zeros.
_WHOLE = r"^[+-]?[0-9]+(\.0+)?\z"
# A decimal number, optionally with an exponent; a cast alone also takes '5d' or '0x1p3'.
_DECIMAL = r"^[+-]?[0-9.]+([eE][+-]?[0-9]+)?\z"


def parse_count(col: Column) -> Column:
    """Whole counts from text: '12', '12.0' and '-3' parse; '12.5', 'NA', '1,234' and blanks are NULL.

    The pattern admits only a zero fraction, so the integer part alone is cast.
    Outer spaces are ignored.
    """
    text = F.trim(col)
    return F.when(text.rlike(_WHOLE), F.substring_index(text, ".", 1).try_cast("bigint"))


def parse_double(col: Column) -> Column:
    """A double from decimal text with outer spaces ignored; NULL for any other text."""
    text = F.trim(col)
    return F.when(text.rlike(_DECIMAL), text).try_cast("double")


def percent_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100; NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)
