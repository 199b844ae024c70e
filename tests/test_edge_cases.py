"""Small hand-built inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from casestar.functions import calendar_columns, canonical_country, clean_name, location_key
from casestar.functions.dates import parse_update_time
from casestar.functions.numbers import parse_count, parse_double, percent_ratio
from casestar.operators import series, star
from casestar.operators.cleaning import clean_reports
from casestar.operators.models import isotonic_fit
from casestar.sources.landing import file_catalog, ingest_new_files, report_manifest
from casestar.sources.reports import harmonize_layouts
from casestar.sources.sinks import read_delimited, write_delimited
from casestar.session import new_work_dir


def test_names_keys_and_ratio(spark):
    rows = [
        (None, "Hubei", "Mainland China", 200, 10, "Hubei, China", 5.0),
        (None, None, "Republic of Korea", 100, 0, "Korea, South", 0.0),
        (None, None, "Cote d'Ivoire", 0, 0, "Cote d Ivoir", None),
        (None, None, "Taiwan*", 8, 2, "Taiwan", 25.0),
        ("King", " Washington ", "US", 50, None, "King, Washington, US", None),
        (None, " ", "Peru", 4, 1, "Peru", 25.0),
        (None, None, " Democratic People's Republic of Korea ", 1, 0, "Korea, South", 0.0),
    ]
    df = spark.createDataFrame(rows, "a string, s string, c string, conf long, d long, key string, ratio double")
    out = df.select(
        location_key(clean_name(F.col("a")), clean_name(F.col("s")), canonical_country(clean_name(F.col("c")))).alias("k"),
        percent_ratio(F.col("d"), F.col("conf")).alias("r"),
        "key",
        "ratio",
    ).collect()
    for r in out:
        assert r.k == r.key
        assert r.r == r.ratio


def test_no_break_space_is_kept(spark):
    df = spark.createDataFrame([("Ontario  ",)], "s string")
    assert df.select(clean_name(F.col("s"))).first()[0] == "Ontario "


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2020-03-24 23:37:31", dt.datetime(2020, 3, 24, 23, 37, 31)),
        ("2020-03-24 23:37", dt.datetime(2020, 3, 24, 23, 37)),
        ("2020-03-24", dt.datetime(2020, 3, 24)),
        ("3/22/20 23:45", dt.datetime(2020, 3, 22, 23, 45)),
        ("1/22/2020 17:00", dt.datetime(2020, 1, 22, 17, 0)),
        ("2020-02-01T19:43:03", dt.datetime(2020, 2, 1, 19, 43, 3)),
        ("03/24/2020 23:37:31", dt.datetime(2020, 3, 24, 23, 37, 31)),
        (" 2020-03-24 23:37:31 ", dt.datetime(2020, 3, 24, 23, 37, 31)),
        ("2020-13-45 00:00:00", None),
        ("2020-03-24 23:37:31.5", None),
        ("", None),
        (None, None),
    ],
)
def test_update_time_formats(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_update_time(F.col("s")).cast("timestamp_ntz")).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [("12", 12), ("12.0", 12), ("-3", -3), (" 7 ", 7), ("12.5", None), ("NA", None), ("1,234", None), ("", None), (None, None), ("+4.00", 4)],
)
def test_count_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_count(F.col("s"))).first()[0] == expected


def test_double_parsing(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_double(F.col("s"))).collect()] == [12.5, None, None, None]


def test_increments_per_place_and_global(spark):
    rows = [
        (1, "A", 20200324, 5, 0, 0),
        (3, "A", 20200325, 8, 3, 3),
        (5, "A", 20200326, 7, 0, 0),
        (2, "B", 20200324, 20, 0, 13),
        (4, "B", 20200325, None, 0, 0),
        (6, "B", 20200326, 25, 0, 0),
        (7, "B", 20200327, 29, 4, 4),
        (8, "C", 20200327, 1, 0, 0),
    ]
    fact = spark.createDataFrame(
        rows, "id long, combined_key string, datekey int, deaths long, per_place long, across_places long"
    ).withColumn(
        "recovered", F.col("deaths")
    )
    per_place = {r.id: r.new_deaths for r in star.increments_by_location(fact, ["deaths"]).collect()}
    glob = {r.id: r.new_deaths_global for r in series.increments_global(fact).collect()}
    for r in rows:
        assert per_place[r[0]] == r[4]
        assert glob[r[0]] == r[5]


def test_clamp_keeps_null(spark):
    rows = [(1, "A", 1, 10), (2, "A", 2, 8), (3, "A", 3, 8), (4, "A", 4, 11), (5, "A", 5, None), (6, "A", 6, 12)]
    fact = spark.createDataFrame(rows, "id long, combined_key string, datekey int, deaths long").withColumn("recovered", F.col("deaths"))
    got = {r.id: (r.raw_new_deaths, r.clamped_new_deaths) for r in series.clamp_negative(fact).collect()}
    assert got == {1: (None, None), 2: (-2, 0), 3: (0, 0), 4: (3, 3), 5: (None, None), 6: (None, None)}


def test_global_increments_equal_a_plain_global_lag(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = f"k{rng.randrange(40):02d}"
        rows.append((i + 1, key, 20200101 + rng.randrange(60), rng.choice([None, rng.randrange(100)]), rng.randrange(50)))
    fact = spark.createDataFrame(rows, "id long, combined_key string, datekey int, deaths long, recovered long").repartition(7)
    w = Window.orderBy("combined_key", "datekey", "id")
    plain = fact.select(
        "id",
        star.clamped_difference(F.col("deaths"), F.lag("deaths").over(w)).alias("d"),
        star.clamped_difference(F.col("recovered"), F.lag("recovered").over(w)).alias("r"),
    )
    want = {r.id: (r.d, r.r) for r in plain.collect()}
    got = {r.id: (r.new_deaths_global, r.new_recovered_global) for r in series.increments_global(fact).collect()}
    assert got == want


def test_dense_ids_follow_the_total_order(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(50), f"k{rng.randrange(1000):04d}") for _ in range(3000)]
    df = spark.createDataFrame(rows, "d int, k string").dropDuplicates().repartition(9)
    numbered = star.dense_ids(df, ["d", "k"]).collect()
    ordered = sorted((r.d, r.k) for r in numbered)
    by_id = [(r.d, r.k) for r in sorted(numbered, key=lambda r: r.id)]
    assert by_id == ordered
    assert sorted(r.id for r in numbered) == list(range(1, len(numbered) + 1))


def test_calendar_attributes(spark):
    dates = [dt.date(2020, 2, 29), dt.date(2020, 3, 24), dt.date(2020, 9, 30), dt.date(2020, 12, 31), dt.date(2021, 1, 3), dt.date(2021, 1, 4)]
    want = [
        ("Q1", "February", 9, "Saturday", 7),
        ("Q1", "March", 13, "Tuesday", 3),
        ("Q3", "September", 40, "Wednesday", 4),
        ("Q4", "December", 53, "Thursday", 5),
        ("Q1", "January", 53, "Sunday", 1),
        ("Q1", "January", 1, "Monday", 2),
    ]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = df.select(*calendar_columns(F.col("d"))).orderBy("date").collect()
    assert [(r.quarter, r.month_name, r.week, r.weekday, r.weekday_num) for r in got] == want
    padded = df.select(*calendar_columns(F.col("d"), pad_names=True)).orderBy("date").first()
    assert padded.month_name == "February " and padded.weekday == "Saturday "


L2 = "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key"
L1 = "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered"
LOG_SCHEMA = "file_id long, folder string, file_name string, landed_at timestamp_ntz, byte_size long, header string"
ROW_SCHEMA = "file_id long, line_no int, " + ", ".join(f"c{i} string" for i in range(1, 15))


def _line(file_id, line_no, *fields):
    fields = list(fields) + [None] * (14 - len(fields))
    return (file_id, line_no, *fields)


def _logs(spark):
    t = dt.datetime(2020, 3, 25, 1, 0)
    files = spark.createDataFrame(
        [
            (1, "f", "03-24-2020.csv", t, 100, "﻿" + L2 + "\r"),
            (2, "f", "03-23-2020.csv", t, 80, L1),
            (3, "f", "03-22-2020.csv", t, 20, "404: Not Found"),
            (4, "f", "03-21-2020.csv", t, 0, None),
            (5, "f", "03-24-2020.v2.csv", t + dt.timedelta(days=1), 100, L2),
            (1, "f", "03-24-2020.csv", t, 100, "﻿" + L2 + "\r"),
            (6, "f", "03-20-2020.csv", t, 50, L2.lower()),
        ],
        LOG_SCHEMA,
    )
    rows = spark.createDataFrame(
        [
            _line(1, 2, "1.0", "King", "Washington", "US", "2020-03-24 10:00:00", "1.5", "2.5", "10", "1", "", "9", "King, Washington, US"),
            _line(1, 2, "1.0", "King", "Washington", "US", "2020-03-24 10:00:00", "1.5", "2.5", "10", "1", "", "9", "King, Washington, US"),
            _line(2, 2, "Hubei", "Mainland China", "3/23/20 12:00", "12.0", "NA", "1,234"),
            _line(6, 2, "x", "y", "z", "US", "2020-03-20", "", "", "1", "1", "1", "1", "y"),
        ],
        ROW_SCHEMA,
    )
    return rows, files


def test_layouts_bind_by_header(spark):
    rows, files = _logs(spark)
    for per_layout_reads in (True, False):
        out = {(r.file_id, r.line_no): r for r in harmonize_layouts(rows, files, per_layout_reads).collect()}
        assert len(harmonize_layouts(rows, files, per_layout_reads).collect()) == 3
        king = out[(1, 2)]
        assert (king.admin2, king.province_state, king.latitude, king.confirmed, king.recovered) == ("King", "Washington", 1.5, 10, None)
        hubei = out[(2, 2)]
        assert (hubei.province_state, hubei.country_region, hubei.confirmed, hubei.deaths, hubei.recovered) == (
            "Hubei", "Mainland China", 12, None, None,
        )
        assert hubei.report_date == dt.date(2020, 3, 23) and hubei.fips is None


def test_layout_per_read_and_single_read_agree(spark):
    rows, files = _logs(spark)
    a = sorted(map(tuple, harmonize_layouts(rows, files, per_layout_reads=True).collect()))
    b = sorted(map(tuple, harmonize_layouts(rows, files).collect()))
    assert a == b


def test_file_catalog_marks(spark):
    _, files = _logs(spark)
    cat = {r.file_id: r for r in file_catalog(files).collect()}
    assert cat[1].layout == "L2" and cat[1].has_bom and cat[1].has_cr and cat[1].arrivals == 2
    assert cat[3].layout is None and cat[4].header is None and cat[6].layout is None
    assert cat[5].stem == "03-24-2020" and cat[5].report_date == dt.date(2020, 3, 24)


def test_reland_with_same_stem_is_skipped(spark):
    _, files = _logs(spark)
    landed = {r.file_id: r.landed for r in ingest_new_files(files).collect()}
    assert landed[1] is True and landed[5] is False


def test_manifest_range_and_reversed(spark):
    names = [r.file_name for r in report_manifest(spark, dt.date(2020, 2, 28), dt.date(2020, 3, 1)).collect()]
    assert names == ["02-28-2020.csv", "02-29-2020.csv", "03-01-2020.csv"]
    assert report_manifest(spark, dt.date(2020, 3, 1), dt.date(2020, 2, 28)).count() == 0


def test_clean_keeps_latest_update_and_rejects_missing_country(spark):
    rows = [
        (1, 2, dt.date(2020, 3, 24), None, None, "Hubei", "China", "2020-03-24 10:00:00", 10),
        (2, 5, dt.date(2020, 3, 24), None, None, "Hubei", "Mainland China", "2020-03-24 09:00:00", 20),
        (3, 1, dt.date(2020, 3, 24), None, None, "Hubei", "China", None, 30),
        (4, 1, dt.date(2020, 3, 24), None, None, "X", None, "2020-03-24 09:00:00", 5),
    ]
    df = spark.createDataFrame(
        rows,
        "file_id long, line_no int, report_date date, fips string, admin2 string, province_state string, "
        "country_region string, last_update string, confirmed long",
    )
    for c, t in [("latitude", "double"), ("longitude", "double"), ("deaths", "long"), ("recovered", "long"), ("active", "long"),
                 ("source_key", "string"), ("incidence_rate", "double"), ("source_fatality_ratio", "double")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    clean, rejects = clean_reports(df)
    got = clean.collect()
    assert len(got) == 1 and got[0].confirmed == 10 and got[0].combined_key == "Hubei, China"
    assert [(r.file_id, r.reason) for r in rejects.collect()] == [(4, "no_country")]


def test_delimited_export_round_trips(spark):
    # Made-up values chosen to stress the separator, quoting and NULL handling.
    values = [("a;b", 1), ("", 2), (None, 3), (' p "q" ', 4), ("line\nbreak", 5), ("\\N", 6), ('\\n\\"\\', 7), ("\r\n", 8)]
    df = spark.createDataFrame(values, "s string, n int")
    dest = new_work_dir(spark, "delimited-test")
    write_delimited(df, dest)
    back = sorted(map(tuple, read_delimited(spark, dest, "s string, n int").collect()), key=lambda r: r[1])
    assert back == values


@pytest.mark.parametrize(
    "values,fitted",
    [([1, 3, 2], [1, 2.5, 2.5]), ([5, 4, 3], [4, 4, 4]), ([1, 2, 3], [1, 2, 3]), ([3, 1, 2, 4], [2, 2, 2, 4])],
)
def test_isotonic_fit(values, fitted):
    import numpy as np

    assert np.allclose(isotonic_fit(np.array(values, dtype=float)), fitted)


def test_isotonic_fit_is_optimal_among_nearby_monotone_series():
    import numpy as np

    rng = np.random.default_rng(5)
    for _ in range(50):
        y = np.cumsum(rng.integers(-3, 6, size=12)).astype(float)
        fit = isotonic_fit(y)
        assert np.all(np.diff(fit) >= -1e-9)
        best = ((fit - y) ** 2).sum()
        for _ in range(30):
            other = np.maximum.accumulate(fit + rng.normal(0, 0.5, size=fit.size))
            assert ((other - y) ** 2).sum() >= best - 1e-9


def test_update_from_assigns_matched_values_including_null(spark):
    target = spark.createDataFrame([(1, 5, 6), (2, 7, 8), (3, 9, 10)], "id long, a long, b long")
    source = spark.createDataFrame([(1, 50, None), (3, None, 100)], "id long, a long, b long")
    got = sorted(map(tuple, star.update_from(target, source, ["id"], ["a", "b"]).collect()))
    assert got == [(1, 50, None), (2, 7, 8), (3, None, 100)]
