"""Merges compute only what a batch changes, and still give the star of all files."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from casestar.operators import series
from casestar.plans import compat_job
from casestar.plans.derived import ReportTables

LINES = """combined_key string, report_date date, admin2 string, state string, country string, latitude double,
longitude double, confirmed long, deaths long, recovered long, active long, incidence_rate double,
update_time timestamp, file_id long, line_no int"""
FIRST = dt.date(2020, 5, 1)


def line(place, day, confirmed, file_id, at=None, state=None):
    """A report line of a place on the day so many days after the first; later files win."""
    date = FIRST + dt.timedelta(day)
    update = dt.datetime(2020, 9, 1) + dt.timedelta(minutes=file_id)
    return (place, date, None, state, place, at, at, confirmed, confirmed, None, None, None, update, file_id, 1)


def tables_of(spark, lines):
    return ReportTables(spark, "", standardized=spark.createDataFrame(lines, LINES))


def rows(spark, store, name, *without):
    return sorted(map(str, store.read(spark, name).drop(*without).collect()))


def test_the_original_ordering_is_dealt_evenly_and_numbered(spark):
    # One place holds most rows; repeated rows stay.
    staged = [("big", 20200101 + i % 28, i % 7, None if i % 11 == 0 else i % 5) for i in range(3000)]
    staged += [(f"p{i}", 20200105, i, i) for i in range(30)] + [("none", None, 1, 1)]
    df = spark.createDataFrame(staged, "combined_key string, datekey int, deaths long, recovered long").select(
        "*", F.to_date(F.col("datekey").cast("string"), "yyyyMMdd").alias("date"), F.lit(None).cast("long").alias("active"),
        F.lit(0.0).alias("incidence_rate"), F.lit(None).cast("double").alias("case_fatality_ratio"),
    )
    fact = compat_job.compat_fact(df)
    got = sorted(fact.collect())
    low = lambda v: (v is not None, v or 0)
    expected = sorted((r for r in staged if r[1]), key=lambda r: (r[1], r[0], low(r[2]), low(r[3])))
    assert [(r.id, r.combined_key, r.datekey, r.deaths, r.recovered) for r in got] == [(i, *r) for i, r in enumerate(expected, 1)]
    ordered = sorted(got, key=lambda r: (r.combined_key, r.datekey, r.id))
    rise = lambda a, b: max(b - a, 0) if a is not None and b is not None else 0
    for before, row in zip([None, *ordered], ordered):
        want = (rise(before.deaths, row.deaths), rise(before.recovered, row.recovered)) if before else (0, 0)
        assert (row.new_deaths, row.new_recovered) == want

    parts = series.with_global_increments(fact.drop("new_deaths", "new_recovered"))
    plan = parts._jdf.queryExecution().optimizedPlan().toString()
    assert "combined_key" not in "".join(x for x in plan.splitlines() if "Join" in x or "Window" in x)
