"""Table-writing jobs: what they leave behind, compared with plain SQL."""

from __future__ import annotations

import os

import pytest

from casestar import reference_sql
from casestar.plans import jobs
from tests.conftest import data_root
from tests.frames import assert_same_rows, duck_rows

TABLES = ("report_rows", "report_files", "place_lookup", "country_areas")


@pytest.mark.parametrize("name", sorted(reference_sql.job_result_sql()))
def test_job_matches_sql(spark, name):
    d = os.path.join(data_root(), "sf0.001")
    sql = reference_sql.with_views(reference_sql.job_result_sql()[name], reference_sql.core_views())
    cols, rows = duck_rows(d, sql, TABLES)
    assert_same_rows(getattr(jobs, name)(spark, d), cols, rows)


def test_upsert_equals_batch_fact_except_ids(spark):
    d = os.path.join(data_root(), "sf0.001")
    sql = reference_sql.with_views("SELECT * EXCLUDE (id) FROM fact_cases", reference_sql.core_views())
    cols, rows = duck_rows(d, sql, TABLES)
    merged = jobs.upsert_fact_by_date(spark, d)
    assert merged.select("id").distinct().count() == merged.count()
    assert_same_rows(merged.drop("id"), cols, rows)
