"""The core chain (lines -> clean rows -> star -> daily totals) against plain SQL."""

from __future__ import annotations

import os

import pytest

from casestar import reference_sql
from casestar.plans import jobs
from tests.conftest import data_root
from tests.frames import assert_same_rows, duck_rows

FOLDERS = ["sf0.01", "odd"]


def _views(upto: str) -> list[tuple[str, str]]:
    views = reference_sql.core_views()
    names = [n for n, _ in views]
    return views[: names.index(upto) + 1] if upto in names else views


@pytest.mark.parametrize("folder", FOLDERS)
def test_harmonized_lines(spark, folder):
    d = os.path.join(data_root(), folder)
    cols, rows = duck_rows(d, reference_sql.harmonized_lines_sql())
    assert_same_rows(jobs.harmonize_layouts(spark, d), cols, rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_rows(spark, folder):
    d = os.path.join(data_root(), folder)
    sql = reference_sql.with_views("SELECT * FROM clean", _views("clean"))
    cols, rows = duck_rows(d, sql)
    t = jobs.ReportTables(spark, d)
    assert_same_rows(t.clean, cols, rows)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("table", ["dim_location", "dim_date", "fact_cases"])
def test_star_tables(spark, folder, table):
    d = os.path.join(data_root(), folder)
    sql = reference_sql.with_views(f"SELECT * FROM {table}", _views(table))
    cols, rows = duck_rows(d, sql)
    t = jobs.ReportTables(spark, d)
    frame = {"dim_location": t.dim_location, "dim_date": t.dim_date, "fact_cases": t.fact}[table]
    assert_same_rows(frame, cols, rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_new_by_country(spark, folder):
    d = os.path.join(data_root(), folder)
    sql = reference_sql.with_views(reference_sql.star_table_sql()["daily_new_by_country"], reference_sql.core_views())
    cols, rows = duck_rows(d, sql)
    assert_same_rows(jobs.daily_new_by_country(spark, d), cols, rows)
