"""Binding positional report lines to named, typed columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestar.config import HARMONIZED_COLUMNS, HEADER_NAMES, LAYOUTS, POSITIONAL_NAMES
from casestar.functions.numbers import parse_count, parse_double
from casestar.functions.dates import report_date_from_name
from casestar.functions.text import clean_header
from casestar.sources.landing import file_catalog, layout_of, lines_of_days

HARMONIZED_NAMES = [name for name, _ in HARMONIZED_COLUMNS]
_TYPES = dict(HARMONIZED_COLUMNS)


def _typed(raw: Column, name: str) -> Column:
    kind = _TYPES[name]
    if kind == "bigint":
        return parse_count(raw)
    if kind == "double":
        return parse_double(raw)
    return raw


def _parse_fields(df: DataFrame) -> DataFrame:
    """Type the bound text fields in two projections: trim, then parse.

    Each trimmed field is computed once and then referenced by the parser, so
    the generated code stays small enough for the JIT compiler.
    """
    numeric = [n for n in HARMONIZED_NAMES if _TYPES[n] != "string"]
    trimmed = df.select(
        *[c for c in df.columns if c not in numeric], *[F.trim(F.col(n)).alias(n) for n in numeric]
    )
    return trimmed.select(
        "file_id", "line_no", "report_date",
        *[_typed(F.col(n), n).alias(n) if n in numeric else F.col(n) for n in HARMONIZED_NAMES],
        "layout",
    )


def _layout_fields(code: str) -> dict[str, str]:
    """Harmonized column -> raw field (c1..c14) for one layout."""
    return {HEADER_NAMES[h]: f"c{i}" for i, h in enumerate(LAYOUTS[code].split(","), start=1)}


def _select_bound(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    cols = [
        F.col(fields[name]).alias(name) if name in fields else F.lit(None).cast("string").alias(name)
        for name in HARMONIZED_NAMES
    ]
    return _parse_fields(df.select("file_id", "line_no", "report_date", *cols, "layout"))


def bind_layouts(
    rows: DataFrame,
    files: DataFrame,
    catalog: DataFrame | None = None,
    per_layout_reads: bool = False,
) -> DataFrame:
    """Harmonized report lines plus the ``layout`` code of their file.

    Each line's fields take the names of its file's header, by the fixed
    mapping of that header's layout; no schema is inferred.  Lines of files
    whose header matches no layout are left out.

    By default the lines are read once: the file catalog is joined on file_id
    (Spark broadcasts it if its measured size allows) and each column takes its field from the layout's mapping.  With
    ``per_layout_reads`` every layout is its own read instead (only that
    layout's files and fields, unioned by name), which suits lines stored
    apart per layout; over one shared table it scans the lines once per layout.
    ``catalog`` may pass a materialized ``file_catalog(files)``.
    """
    if catalog is None:
        catalog = file_catalog(files)
    catalog = catalog.filter(F.col("layout").isNotNull()).select("file_id", "layout", "report_date")
    if not per_layout_reads:
        return bind_positional_fields(rows.join(catalog, "file_id"))
    parts = []
    for code in LAYOUTS:
        fields = _layout_fields(code)
        of_layout = catalog.filter(F.col("layout") == code)
        lines = rows.select("file_id", "line_no", *sorted(set(fields.values()))).join(of_layout, "file_id")
        parts.append(_select_bound(lines, fields))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def bind_positional_fields(joined: DataFrame) -> DataFrame:
    """Harmonized, typed lines; each column picks its raw field by the line's ``layout`` code."""
    cols = []
    for name in HARMONIZED_NAMES:
        codes_of = {}
        for code in LAYOUTS:
            field = _layout_fields(code).get(name)
            if field is not None:
                codes_of.setdefault(field, []).append(code)
        expr = F
        for field, codes in codes_of.items():
            expr = expr.when(F.col("layout").isin(codes), F.col(field))
        cols.append(expr.alias(name))
    return _parse_fields(joined.select("file_id", "line_no", "report_date", *cols, "layout"))


def harmonize_layouts(
    rows: DataFrame, files: DataFrame, per_layout_reads: bool = False
) -> DataFrame:
    """Every readable report line under the harmonized, typed schema."""
    return bind_layouts(rows, files, per_layout_reads=per_layout_reads).drop("layout")


def scan_report_range(
    rows: DataFrame,
    files: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """The harmonized lines of the files named after a date in [start, end].

    Files are chosen by the date in their name before any line is read: the
    range filter applies to the landing log, and only those files' lines are
    joined in; of lines stored by day only those days are read.  Empty when start is after end.
    """
    name_date = report_date_from_name(F.col("file_name"))
    chosen = files.filter((name_date >= F.lit(start)) & (name_date <= F.lit(end)))
    return harmonize_layouts(lines_of_days(rows, chosen), chosen)


def scan_reports_positional(rows: DataFrame) -> DataFrame:
    """All lines with the widest layout's names applied by position, as unchanged text.

    No file header is consulted, so a 6-field line's province lands in fips, as
    a single-schema read of mixed files does.
    """
    return rows.select(
        "file_id",
        "line_no",
        *[F.col(f"c{i}").alias(name) for i, name in enumerate(POSITIONAL_NAMES, start=1)],
    )


def bind_file_lines(file_rows: DataFrame, rows: DataFrame) -> DataFrame:
    """Harmonized lines of the files in ``file_rows``, computed row by row.

    ``file_rows`` are landing-log rows (possibly a stream); each one's layout and
    report date come from its own header and name, so no aggregation is needed
    and a stream of arrivals can be joined to the static lines.  A file logged
    twice contributes its lines twice.
    """
    files = file_rows.select(
        "file_id",
        layout_of(clean_header(F.col("header"))).alias("layout"),
        report_date_from_name(F.col("file_name")).alias("report_date"),
    ).filter(F.col("layout").isNotNull())
    return bind_positional_fields(files.join(rows, "file_id"))
