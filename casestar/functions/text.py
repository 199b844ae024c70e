"""Text cleaning of place names, keys and file headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casestar.config import COUNTRY_RULES


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 only; a no-break space is kept."""
    return F.trim(col)


def blank_to_null(col: Column) -> Column:
    """Empty text becomes NULL."""
    return F.when(col != F.lit(""), col)


def clean_name(col: Column) -> Column:
    """Strip outer spaces; a value that is then empty becomes NULL."""
    return blank_to_null(strip_spaces(col))


def canonical_country(col: Column, rules: Sequence[tuple[str, str]] = COUNTRY_RULES) -> Column:
    """Replace the whole value with the first rule whose pattern it contains.

    Matching is literal and case-sensitive ('*' is not a wildcard); NULL stays NULL.
    """
    out = None
    for pattern, name in rules:
        cond = col.contains(pattern)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return col if out is None else out.otherwise(col)


def location_key(*parts: Column) -> Column:
    """Join the non-NULL parts with ', ' (all NULL gives '')."""
    return F.concat_ws(", ", *parts)


def clean_header(col: Column) -> Column:
    """A header line without its leading byte-order mark and trailing carriage return."""
    no_bom = F.regexp_replace(col, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r$", "")
