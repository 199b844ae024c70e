"""Frames derived from one folder of report tables, built lazily and shared."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from casestar.operators import cleaning, star
from casestar.operators.analytics import daily_new_by_country
from casestar.session import read_table, reliable_checkpoint
from casestar.sources.landing import file_catalog
from casestar.sources.reports import bind_layouts


class ReportTables:
    """The report tables of one folder and the frames every job derives from them.

    Each property is a lazy DataFrame plan; frames used by several later steps
    share one plan object, so Spark reuses their shuffles inside one query.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        rows: DataFrame | None = None,
        files: DataFrame | None = None,
        standardized: DataFrame | None = None,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        if rows is not None:
            self.rows = rows
        if files is not None:
            self.files = files
        if standardized is not None:
            self.standardized = standardized

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def rows(self) -> DataFrame:
        return self.table("report_rows")

    @cached_property
    def files(self) -> DataFrame:
        return self.table("report_files")

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per file, materialized once: every layout read filters it."""
        return reliable_checkpoint(file_catalog(self.files))

    @cached_property
    def bound(self) -> DataFrame:
        return bind_layouts(self.rows, self.files, catalog=self.catalog)

    @cached_property
    def harmonized(self) -> DataFrame:
        return self.bound.drop("layout")

    @cached_property
    def standardized(self) -> DataFrame:
        return cleaning.standardize_places(self.harmonized)

    @cached_property
    def _line_count(self) -> int:
        """How many report lines there are, which Parquet files say without being read; 0 if only standardized lines were given."""
        return self.rows.count() if self.tables_dir or "rows" in self.__dict__ else 0

    @cached_property
    def _cleaned(self) -> tuple[DataFrame, DataFrame]:
        return cleaning.resolve_clean(self.standardized, with_source=True, lines=self._line_count)

    @cached_property
    def clean_with_source(self) -> DataFrame:
        """The clean rows with their winning line, materialized once: the
        dimensions and the fact all read them, so the harmonize-and-clean plan
        runs one time."""
        return reliable_checkpoint(self._cleaned[0])

    @property
    def clean(self) -> DataFrame:
        """The materialized clean rows, for jobs that read them more than once."""
        return self.clean_with_source.select(*cleaning.CLEAN_COLUMNS)

    @property
    def clean_once(self) -> DataFrame:
        """The clean rows as a plan, for jobs that read them once (no extra write)."""
        return self._cleaned[0].select(*cleaning.CLEAN_COLUMNS)

    @property
    def clean_once_with_source(self) -> DataFrame:
        """The clean rows and their winning line as a plan, those of a day together, for jobs that write them as staging and go on from there."""
        return cleaning.resolve_clean(self.standardized, with_source=True, lines=self._line_count, by_day=True)[0]

    @property
    def rejects(self) -> DataFrame:
        return self._cleaned[1]

    @cached_property
    def dim_location(self) -> DataFrame:
        return star.dim_location(self.clean)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.clean)

    @cached_property
    def fact_increments(self) -> DataFrame:
        """The fact's rows and increments, without ids (no materialization needed)."""
        return star.fact_cases(self.clean, with_ids=False)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact with dense ids; numbering checkpoints the sorted rows once."""
        return star.fact_cases(self.clean, with_ids=True)

    @cached_property
    def daily(self) -> DataFrame:
        return daily_new_by_country(self.fact_increments, self.dim_location, self.dim_date)

    @cached_property
    def compat_staging(self) -> DataFrame:
        return cleaning.clean_reports_compat(self.bound)
