"""The file job: landed reports in, staging, a text export, rejects and a file report out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.operators import audits
from casestar.operators.cleaning import CLEAN_COLUMNS, sort_reports
from casestar.plans.derived import ReportTables
from casestar.plans.star_job import write_staging
from casestar.plans.tables import StarStore
from casestar.sources.sinks import read_table_at, write_delimited, write_table

REJECT_SCHEMA = "file_id bigint, line_no int, report_date date, reason string"
FILE_ISSUE_SCHEMA = "folder string, report_date date, file_name string, issue string"


@dataclass(frozen=True)
class FileJobOutputs:
    """Where the file job put its results."""

    store: StarStore

    @property
    def export_path(self) -> str:
        return self.store.path("staging_export")

    def rejects(self, spark: SparkSession) -> DataFrame:
        return read_table_at(spark, self.store.path("rejects"), REJECT_SCHEMA)

    def file_issues(self, spark: SparkSession) -> DataFrame:
        return read_table_at(spark, self.store.path("file_issues"), FILE_ISSUE_SCHEMA)


def file_issues(tables: ReportTables) -> DataFrame:
    """Files that add no rows, and days a folder has no usable file.

    Unknown layouts are listed per file; error pages, empty files and missing
    days per folder and day.
    """
    catalog = tables.catalog
    unknown = catalog.filter(F.col("layout").isNull() & F.col("header").isNotNull()).filter(
        F.col("header") != F.lit("404: Not Found")
    ).select("folder", "report_date", "file_name", F.lit("unknown_layout").alias("issue"))
    bounds = catalog.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return unknown
    days = audits.missing_report_days(catalog, bounds.lo, bounds.hi).select(
        "folder", "report_date", F.lit(None).cast("string").alias("file_name"), F.col("status").alias("issue")
    )
    return unknown.unionByName(days)


def run_file_job(tables: ReportTables, store: StarStore) -> FileJobOutputs:
    """Read all landed reports, clean them and write staging with its side outputs.

    Staging gets one row per place and day; the export is gzipped ';'-separated text in
    report order that round-trips NULL, '' and ';'; rejected lines and file
    issues are written as tables beside it.
    """
    spark = tables.spark
    store.create_tables(spark)
    write_staging(tables.clean_once_with_source, store)
    staging = store.clean_rows(spark)
    write_delimited(sort_reports(staging), store.path("staging_export"), compression="gzip")
    write_table(tables.rejects, store.path("rejects"))
    write_table(file_issues(tables), store.path("file_issues"))
    return FileJobOutputs(store)


def clean_daily_reports_result(spark: SparkSession, store: StarStore) -> DataFrame:
    """The staging table's clean rows."""
    return store.clean_rows(spark).select(*CLEAN_COLUMNS)
