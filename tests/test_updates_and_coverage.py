"""Updates of written tables and audits of reporting levels, against rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casestar.functions.numbers import parse_double
from casestar.operators import audits
from casestar.plans import jobs
from casestar.session import new_work_dir
from casestar.sources.sinks import append_delimited, write_delimited


def test_append_fails_whole_when_a_field_does_not_fit(spark):
    root = new_work_dir(spark, "append-test")
    spark.createDataFrame([(1, "a")], "n int, s string").write.parquet(f"{root}/table")
    write_delimited(spark.createDataFrame([("2", None), ("x", "c")], "n string, s string"), f"{root}/bad")
    with pytest.raises(Exception):
        append_delimited(spark, f"{root}/bad", f"{root}/table", "n int, s string")
    assert spark.read.parquet(f"{root}/table").count() == 1
    write_delimited(spark.createDataFrame([("2", None), ("3", "")], "n string, s string"), f"{root}/good")
    append_delimited(spark, f"{root}/good", f"{root}/table", "n int, s string")
    assert sorted(map(tuple, spark.read.parquet(f"{root}/table").collect())) == [(1, "a"), (2, None), (3, "")]


def test_appended_export_gives_all_clean_rows(spark, sf0001):
    got, want = jobs.append_staging_export(spark, sf0001), jobs.clean_daily_reports(spark, sf0001)
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_restated_increments_add_up(spark, sf0001):
    fact = jobs.restate_revised_increments(spark, sf0001)
    before = jobs.build_case_star(spark, sf0001)
    assert fact.count() == before.count()
    assert fact.where("new_confirmed < 0").count() == jobs.downward_revisions(spark, sf0001).where("measure = 'confirmed'").count() > 0
    per = fact.groupBy("combined_key").agg(
        (F.count("*") == F.count("confirmed")).alias("full"),
        F.sum("new_confirmed").alias("summed"),
        (F.max_by("confirmed", "datekey") - F.min_by("confirmed", "datekey")).alias("change"),
    )
    assert per.where("full and summed != change").isEmpty()


def test_mixed_levels_and_lookup_coverage(spark):
    day = dt.date(2020, 5, 1)
    rows = [
        (None, None, "Peru", "Peru", 50), (None, "Lima", "Peru", "Lima, Peru", 20), (None, "Cusco", "Peru", "Cusco, Peru", None),
        (None, None, "Chad", "Chad", 5), ("King", "Washington", "US", "King, Washington, US", 7),
        (None, "Washington", "US", "Washington, US", 9), (None, "Ohio", "US", "Ohio, US", 1), (None, None, "Mali", "Mali", 2),
    ]
    clean = spark.createDataFrame(rows, "admin2 string, state string, country string, combined_key string, confirmed long")
    clean = clean.withColumns({"report_date": F.lit(day), "datekey": F.lit(20200501)})
    fact = clean.select("combined_key", "datekey", F.lit(3).cast("long").alias("new_confirmed"))
    assert [tuple(r) for r in audits.mixed_level_days(clean, fact).collect()] == [("Peru", day, 50, 3, 2, 20)]

    places = spark.createDataFrame(
        [
            (1, None, None, "Peru", 1000), (2, None, "Lima", "Lima, Peru", 400), (3, "King", "Washington", "King, Washington, US", 30),
            (4, None, "Washington", "Washington, US", 80), (5, None, "Ohio", "Ohio, US", 60), (6, None, None, "Mali", None),
        ],
        "uid long, admin2 string, province_state string, combined_key string, population long",
    )
    found = {tuple(r) for r in audits.place_lookup_coverage_by_country(clean, places).collect()}
    assert found == {("Peru", 3, 2, 400), ("US", 3, 3, 90), ("Chad", 1, 0, None), ("Mali", 1, 1, None)}


def test_only_decimal_text_is_a_double(spark):
    texts = ["5", " -1.5 ", "1e3", ".5", "5d", "1f", "0x1p3", "NaN", "", "1.2.3", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in df.select(parse_double(F.col("t"))).collect()] == [5.0, -1.5, 1000.0, 0.5] + [None] * 7
