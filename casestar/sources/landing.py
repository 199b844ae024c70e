"""The landing log of report files: one catalog row per file, raw copies and arrivals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casestar.config import LAYOUTS
from casestar.functions.dates import report_date_from_name
from casestar.functions.text import clean_header
from casestar.session import reliable_checkpoint

RAW_FIELDS = [f"c{i}" for i in range(1, 15)]


def layout_of(header) -> F.Column:
    """The layout code ('L1'...'L5') whose header equals the cleaned header, else NULL."""
    out = None
    for code, text in LAYOUTS.items():
        cond = header == F.lit(text)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def file_catalog(files: DataFrame) -> DataFrame:
    """One row per distinct file_id of the landing log.

    The earliest arrival gives folder, file_name, byte_size, header and landed_at;
    arrivals counts the log rows of the file.  The header is cleaned of a byte-order
    mark and a trailing CR, then matched to a layout; report_date is the date the
    file is named after and stem the name up to its first '.'.
    """
    first = files.groupBy("file_id").agg(
        F.min_by(F.struct("folder", "file_name", "byte_size", "header"), "landed_at").alias("f"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("arrivals"),
    )
    raw_header = F.col("f.header")
    header = clean_header(raw_header)
    return first.select(
        "file_id",
        F.col("f.folder").alias("folder"),
        F.col("f.file_name").alias("file_name"),
        F.col("f.byte_size").alias("byte_size"),
        "landed_at",
        "arrivals",
        raw_header.alias("raw_header"),
        header.alias("header"),
        layout_of(header).alias("layout"),
        raw_header.startswith("\ufeff").alias("has_bom"),
        raw_header.endswith("\r").alias("has_cr"),
        report_date_from_name(F.col("f.file_name")).alias("report_date"),
        F.substring_index(F.col("f.file_name"), ".", 1).alias("stem"),
    )


def unknown_headers(catalog: DataFrame) -> DataFrame:
    """The files of a catalog whose header matches no layout, with that header; empty files have none."""
    return catalog.filter("layout IS NULL AND header IS NOT NULL").select("file_id", "folder", "file_name", "raw_header")


def land_raw_reports(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Every report line unchanged, with its file's folder, name and report date.

    Repeated lines are kept.  report_date comes from the file name, so a '.v2.csv'
    copy lands under the same date as its original.
    """
    catalog = file_catalog(files).select("file_id", "folder", "file_name", "report_date")
    return rows.join(catalog, "file_id").select(
        "report_date", "folder", "file_name", "file_id", "line_no", *RAW_FIELDS
    )


def write_raw_copy(raw: DataFrame, dest: str, mode: str = "overwrite") -> None:
    """Write the raw copy partitioned by report_date, the lines of a date spread over as many files as their size asks for."""
    (
        raw.hint("rebalance", "report_date")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(dest)
    )


def land_lines_by_day(rows: DataFrame, files: DataFrame, dest: str) -> DataFrame:
    """Store report lines by their file's report date and return them, for jobs that read a few days at a time."""
    write_raw_copy(land_raw_reports(rows, files), dest)
    fields = ", ".join(f"{c} string" for c in RAW_FIELDS)
    return rows.sparkSession.read.schema(f"file_id bigint, line_no int, {fields}, report_date date").parquet(dest)


def lines_of_days(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The lines to look through for those of ``files``: all, or only their report days' if the lines are stored by day.

    The days are looked up first, at most one per calendar day, so Spark lists and reads
    only their folders.
    """
    if "report_date" not in rows.columns:
        return rows
    days = [r.day for r in files.select(report_date_from_name(F.col("file_name")).alias("day")).distinct().collect()]
    chosen = F.col("report_date").isin([d for d in days if d is not None])
    if None in days:
        chosen = chosen | F.col("report_date").isNull()
    return rows.filter(chosen).select("file_id", "line_no", *RAW_FIELDS)


def of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Those of ``lines``, raw or cleaned, that come from the files in a (part of the) landing log.

    The file ids are written out first, so that Spark knows how few they are and
    broadcasts them instead of shuffling all lines.
    """
    ids = reliable_checkpoint(files.select("file_id").distinct())
    return lines.join(ids, "file_id", "left_semi")


def lines_of(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The report lines of the files in a (part of the) landing log; of lines stored by day only those days are read."""
    return of_files(lines_of_days(rows, files), files)


def ingest_new_files(files: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Decide, in arrival order, which files land at a destination.

    A file lands when no earlier-landed file (smaller landed_at, then smaller
    file_id) has the same folder and stem, and when the destination (``landed``,
    rows of folder and stem already present) does not hold that folder and stem.
    Later arrivals of a file_id already seen are ignored.  One row per file_id.
    """
    catalog = file_catalog(files).select("file_id", "folder", "file_name", "stem", "landed_at")
    # The first file of each (folder, stem) in arrival order is the one that lands.
    order = Window.partitionBy("folder", "stem").orderBy("landed_at", "file_id")
    ranked = catalog.withColumn("_first", F.row_number().over(order) == 1)
    if landed is not None:
        present = landed.select("folder", "stem").distinct().withColumn("_present", F.lit(True))
        ranked = ranked.join(present, ["folder", "stem"], "left")
        ranked = ranked.withColumn("_first", F.col("_first") & F.col("_present").isNull())
    return ranked.select(
        "file_id", "folder", "file_name", "stem", F.col("landed_at").cast("timestamp").alias("landed_at"),
        F.col("_first").alias("landed"),
    )


def land_new_files(
    rows: DataFrame, files: DataFrame, dest: str, landed: DataFrame | None = None
) -> DataFrame:
    """Append the lines of the files that land (see ``ingest_new_files``) to the raw copy at ``dest``.

    Returns the landing decisions.  Only files marked ``landed`` are appended,
    each under its report date.
    """
    decisions = ingest_new_files(files, landed)
    chosen = decisions.filter(F.col("landed")).select("file_id")
    new_log = files.join(chosen, "file_id", "left_semi")
    raw = land_raw_reports(rows.join(chosen, "file_id", "left_semi"), new_log)
    (
        raw.hint("rebalance", "report_date")
        .write.mode("append")
        .partitionBy("report_date")
        .parquet(dest)
    )
    return decisions


def report_manifest(spark: SparkSession, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """One 'MM-DD-YYYY.csv' name per day from start to end, both inclusive.

    end defaults to yesterday (UTC); the result is empty when start is after end.
    """
    end_col = F.date_sub(F.current_date(), 1) if end is None else F.lit(end)
    days = spark.range(1).select(
        F.explode(
            F.when(F.lit(start) <= end_col, F.sequence(F.lit(start), end_col)).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("report_date")
    )
    return days.select(
        "report_date", F.concat(F.date_format("report_date", "MM-dd-yyyy"), F.lit(".csv")).alias("file_name")
    )


def expected_files(files: DataFrame, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Every folder's expected daily files from start to end, with their earliest arrival or NULL."""
    landed = files.groupBy("folder", "file_name").agg(F.min("landed_at").cast("timestamp").alias("landed_at"))
    last = F.date_sub(F.current_date(), 1) if end is None else F.lit(end)
    days = F.when(F.lit(start) <= last, F.sequence(F.lit(start), last))
    expected = files.select("folder").distinct().withColumn("report_date", F.explode(days))
    expected = expected.withColumn("file_name", F.concat(F.date_format("report_date", "MM-dd-yyyy"), F.lit(".csv")))
    return expected.join(landed, ["folder", "file_name"], "left").select("folder", "report_date", "file_name", "landed_at")
