"""Date and calendar expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casestar.config import UPDATE_TIME_FORMATS


def parse_update_time(col: Column, formats: Sequence[tuple[str, str]] = UPDATE_TIME_FORMATS) -> Column:
    """Trimmed text parsed by the first format that matches the whole text, else NULL.

    ``formats`` pairs each datetime pattern with a regular expression of the
    text shapes it can parse; only text of that shape is handed to the parser.
    """
    text = F.trim(col)
    return F.coalesce(
        *[F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(fmt))) for fmt, shape in formats]
    )


def report_date_from_name(file_name: Column) -> Column:
    """The MM-DD-YYYY date a report file is named after ('.v2.csv' copies included)."""
    return F.try_to_date(F.substring(file_name, 1, 10), "MM-dd-yyyy")


def yyyymmdd(date: Column) -> Column:
    """The date as an integer yyyyMMdd."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def week_start(date: Column) -> Column:
    """The Monday on or before the date (ISO weeks start on Monday)."""
    return F.date_trunc("week", date).cast("date")


def calendar_columns(date: Column, pad_names: bool = False) -> list[Column]:
    """The date dimension's attributes of a date, in table order.

    Names are full English names; ``pad_names`` blank-pads them to nine characters
    as fixed-width warehouse formatting does.  week is the ISO-8601 week and
    weekday_num runs from Sunday 1 to Saturday 7.
    """
    month_name = F.date_format(date, "MMMM")
    weekday = F.date_format(date, "EEEE")
    if pad_names:
        month_name = F.rpad(month_name, 9, " ")
        weekday = F.rpad(weekday, 9, " ")
    quarter = F.quarter(date)
    return [
        yyyymmdd(date).alias("datekey"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        date.alias("date"),
        quarter.alias("quarter_num"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("quarter"),
        month_name.alias("month_name"),
        F.weekofyear(date).alias("week"),
        weekday.alias("weekday"),
        F.dayofweek(date).alias("weekday_num"),
    ]
