"""Every query with a SQL statement of its result, compared with that statement."""

from __future__ import annotations

import os

import pytest

from casestar import reference_sql
from casestar.plans import jobs
from tests.conftest import data_root
from tests.frames import assert_same_rows, duck_rows

TABLES = ("report_rows", "report_files", "place_lookup", "country_areas")
NAMES = sorted(reference_sql.derived_query_sql())


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, name):
    d = os.path.join(data_root(), "sf0.01")
    sql = reference_sql.with_views(reference_sql.derived_query_sql()[name], reference_sql.core_views())
    cols, rows = duck_rows(d, sql, TABLES)
    assert_same_rows(getattr(jobs, name)(spark, d), cols, rows)


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_report_keys", "country_name_variants", "increments_global", "stale_report_rows",
        "downward_revisions", "dim_location_compat", "daily_new_by_country_compat", "missing_report_days",
        "layout_drift_report", "location_key_conflicts", "build_repaired_fact", "recover_blank_provinces", "build_county_map_table",
        "build_area_day_table",
    ],
)
def test_query_matches_sql_on_odd_rows(spark, name):
    d = os.path.join(data_root(), "odd")
    sql = reference_sql.with_views(reference_sql.derived_query_sql()[name], reference_sql.core_views())
    cols, rows = duck_rows(d, sql, TABLES)
    assert_same_rows(getattr(jobs, name)(spark, d), cols, rows)
