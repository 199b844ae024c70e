"""The history of published figures against figures computed anew for single days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casestar.plans import jobs
from casestar.plans.derived import ReportTables

NEW = ("new_confirmed", "new_deaths", "new_recovered")


def _figures(tables):
    return {(r.country, r.date, *(r[c] for c in NEW)) for r in tables.daily.collect()}


def test_each_day_has_the_figures_of_its_files(spark, sf0001):
    tables = ReportTables(spark, sf0001)
    rows = jobs.build_figure_history(spark, sf0001).collect()
    for day in (dt.date(2020, 4, 2), dt.date(2020, 11, 30), dt.date(2021, 3, 1)):
        files = tables.files.where(F.to_date("landed_at") <= F.lit(day))
        lines = tables.rows.join(files.select("file_id").distinct(), "file_id", "left_semi")
        stood = [r for r in rows if r.published_from <= day and (r.published_to is None or r.published_to >= day)]
        assert len(stood) == len({(r.country, r.date) for r in stood})
        assert {(r.country, r.date, *(r[c] for c in NEW)) for r in stood} == _figures(ReportTables(spark, sf0001, rows=lines, files=files))
    assert {(r.country, r.date, *(r[c] for c in NEW)) for r in rows if r.published_to is None} == _figures(tables)
    assert any(r.published_to for r in rows)
