"""Taking landed files back out of a written star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.functions.dates import report_date_from_name
from casestar.operators import cleaning
from casestar.plans.derived import ReportTables
from casestar.plans.merges import KEY, merge_dimensions, merge_fact, neighbouring_days
from casestar.plans.tables import StarStore
from casestar.session import reliable_checkpoint
from casestar.sources.landing import lines_of
from casestar.sources.sinks import replace_table, write_table


def files_landed_on(files: DataFrame, day: dt.date) -> DataFrame:
    """The ids of the files with an arrival on ``day`` (UTC)."""
    return files.filter(F.to_date("landed_at") == F.lit(day)).select("file_id").distinct()


def roll_back_files(spark: SparkSession, store: StarStore, tables: ReportTables, gone: DataFrame) -> None:
    """Make the written star what it would be without the files in ``gone`` (file_id); remaining rows keep their ids.

    The places and days that those files report are resolved again from the other files of
    the same days.  What is touched depends only on the files, so running it again completes
    a run that was stopped and otherwise changes nothing.
    """
    store.finish_replacements(spark)
    taken = ReportTables(spark, tables.tables_dir, rows=lines_of(tables.rows, gone), files=tables.files.join(gone, "file_id", "left_semi"))
    touched = taken.standardized.filter(cleaning.reject_reason().isNull()).select(KEY, "report_date").distinct()
    touched = reliable_checkpoint(touched)
    days = touched.select("report_date").distinct()

    of_days = tables.files.withColumn("report_date", report_date_from_name(F.col("file_name"))).join(F.broadcast(days), "report_date", "left_semi")
    others = of_days.drop("report_date").join(gone, "file_id", "left_anti")
    left = ReportTables(spark, tables.tables_dir, rows=lines_of(tables.rows, others), files=others)
    winners, _ = cleaning.resolve_clean(left.standardized.join(touched, [KEY, "report_date"], "left_semi"), with_source=True)
    staging = store.staging(spark)
    kept = staging.join(F.broadcast(days), "report_date", "left_semi").join(touched, [KEY, "report_date"], "left_anti")
    rows = reliable_checkpoint(kept.unionByName(winners.select(*staging.columns)))
    replace_table(rows, store.path("staging"), ("report_date",))

    # A day without any row left isn't in what is written above, so its folder is emptied by name.
    empty = [r.report_date for r in days.join(rows, "report_date", "left_anti").collect()]
    for day in empty:
        write_table(staging.drop("report_date").limit(0), f"{store.path('staging')}/report_date={day.isoformat()}")
    staging = store.staging(spark)
    merge_fact(spark, store, staging, neighbouring_days(spark, store, staging, touched))
    for day in empty:
        write_table(store.read(spark, "fact_cases").drop("datekey").limit(0), f"{store.path('fact_cases')}/datekey={day:%Y%m%d}")
    merge_dimensions(spark, store, staging, touched)
    if empty:
        replace_table(store.read(spark, "dim_date").filter(~F.col("date").isin(empty)), store.path("dim_date"))
