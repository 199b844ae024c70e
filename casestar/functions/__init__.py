"""Column -> Column helpers built only from Spark's built-in expressions."""

from casestar.functions.dates import (
    calendar_columns,
    month_start,
    parse_update_time,
    report_date_from_name,
    week_start,
    yyyymmdd,
)
from casestar.functions.numbers import parse_count, parse_double, percent_ratio
from casestar.functions.text import (
    blank_to_null,
    canonical_country,
    clean_header,
    clean_name,
    location_key,
    strip_spaces,
)

__all__ = [
    "blank_to_null",
    "calendar_columns",
    "canonical_country",
    "clean_header",
    "clean_name",
    "location_key",
    "month_start",
    "parse_count",
    "parse_double",
    "parse_update_time",
    "percent_ratio",
    "report_date_from_name",
    "strip_spaces",
    "week_start",
    "yyyymmdd",
]
