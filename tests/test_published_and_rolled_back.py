"""Publishing a star only as a whole, and undoing a day's load, against stars built from scratch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from casestar.plans import jobs
from casestar.plans.derived import ReportTables
from tests.conftest import data_root

CHECKS = "check_id int, check_sql string, expected_result bigint"


def _rows(df, *without):
    return sorted(map(str, df.drop(*without).collect()))


def _days(tables, first, last):
    """The tables of only those files that are named after a day from first to last."""
    name_date = F.to_date(F.substring("file_name", 1, 10), "MM-dd-yyyy")
    files = tables.files.where(name_date.between(F.lit(first), F.lit(last)))
    return ReportTables(tables.spark, tables.tables_dir, rows=tables.rows.join(files.select("file_id").distinct(), "file_id", "left_semi"), files=files)


def test_a_later_star_is_published_by_the_job(spark):
    folder = os.path.join(data_root(), "sf0.001")
    assert _rows(jobs.publish_checked_star(spark, folder)) == _rows(jobs.build_case_star(spark, folder))
