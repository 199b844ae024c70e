"""Lines stored by report date: a batch reads its own days only, and finds the same lines."""

from __future__ import annotations

import datetime as dt
import re

from casestar.plans.derived import ReportTables
from casestar.sources import landing, reports


def test_one_day_of_files_reads_one_day_of_lines(spark, sf0001, tmp_path, capsys):
    tables = ReportTables(spark, sf0001)
    stored = landing.land_lines_by_day(tables.rows, tables.files, str(tmp_path / "lines"))
    day = tables.files.where("file_name LIKE '05-04-2020%'")
    found = landing.lines_of(stored, day)
    assert sorted(map(str, found.collect())) == sorted(map(str, landing.lines_of(tables.rows, day).collect())) != []
    found.explain()
    assert re.search(r"PartitionFilters: \[.*report_date#\d+ = 2020-05-04", capsys.readouterr().out)

    span = dt.date(2020, 12, 30), dt.date(2021, 1, 2)
    ranged = [sorted(map(str, reports.scan_report_range(rows, tables.files, *span).collect())) for rows in (stored, tables.rows)]
    assert ranged[0] == ranged[1] != []
