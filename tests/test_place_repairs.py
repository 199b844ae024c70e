"""Blank provinces, near-equal names and differing spellings, with rows written by hand."""

from __future__ import annotations

import datetime as dt
import os
import random
from casestar.plans import jobs
from tests.conftest import data_root

SCHEMA = (
    "file_id bigint, line_no int, report_date date, admin2 string, state string, country string, combined_key string, "
    "latitude double, longitude double, confirmed bigint, deaths bigint, recovered bigint, update_time timestamp"
)
DAY = dt.date(2020, 5, 1)


def _lines(spark, rows):
    """Standardized lines from (county, state, country, latitude, longitude, confirmed, day number)."""
    out = []
    for i, (admin2, state, country, lat, lon, confirmed, day) in enumerate(rows):
        date = DAY + dt.timedelta(days=day)
        key = ", ".join(x for x in (admin2, state, country) if x is not None)
        out.append((1 + day, i, date, admin2, state, country, key, lat, lon, confirmed, 0, None, dt.datetime(2020, 5, 1 + day)))
    return spark.createDataFrame(out, SCHEMA)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_restated_days_compare_two_states_of_the_log(spark, tmp_path):
    folder, as_of = os.path.join(data_root(), "sf0.001"), dt.datetime(2021, 3, 1)
    files = spark.read.parquet(f"{folder}/report_files.parquet")
    rows = spark.read.parquet(f"{folder}/report_rows.parquet")
    landed = files.where(f"landed_at < timestamp_ntz'{as_of}'")
    landed.write.parquet(f"{tmp_path}/report_files.parquet")
    rows.join(landed.select("file_id"), "file_id", "left_semi").write.parquet(f"{tmp_path}/report_rows.parquet")
    figures = lambda d: {(r.country, r.date): (r.new_confirmed, r.new_deaths, r.new_recovered) for r in jobs.daily_new_by_country(spark, d).collect()}
    then, now = figures(str(tmp_path)), figures(folder)
    last, none = max(date for _, date in then), (None,) * 3
    want = {k: (then.get(k, none), now.get(k, none)) for k in then.keys() | now.keys() if k[1] <= last and then.get(k) != now.get(k)}
    got = {(r.country, r.date): (tuple(r)[2::2], tuple(r)[3::2]) for r in jobs.restated_country_days(spark, folder, as_of).collect()}
    assert got == want and want
    assert jobs.restated_country_days(spark, folder, dt.datetime(2019, 1, 1)).count() == 0
