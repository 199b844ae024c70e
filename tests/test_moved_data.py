"""Shared steps move and store no more data than they need."""

from __future__ import annotations

import datetime as dt
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from casestar.config import COUNTRY_RULES, LAYOUTS
from casestar.operators import cleaning, star
from casestar.plans.derived import ReportTables
from casestar.plans.file_job import run_file_job
from casestar.session import reliable_checkpoint
from casestar.sources.landing import RAW_FIELDS, lines_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_results_are_compressed_well(spark):
    path = urlparse(reliable_checkpoint(spark.range(1000)).inputFiles()[0]).path
    assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "ZSTD"


def test_lines_of_a_few_files_of_a_large_log_are_not_shuffled(spark):
    lines = spark.range(100).select(F.col("id").alias("file_id"), F.lit(1).alias("line_no"), *[F.lit("x").alias(c) for c in RAW_FIELDS])
    files = spark.range(5_000_000).filter("id % 1000000 = 7").select(F.col("id").alias("file_id"))
    found = lines_of(lines, files)
    assert "BroadcastHashJoin" in _plan(found) and "Exchange hashpartitioning" not in _plan(found)
    assert [r.file_id for r in found.collect()] == [7]


def test_ratios_are_not_carried_through_the_shuffles_of_the_fact(spark, sf0001):
    clean = ReportTables(spark, sf0001).clean
    fact = star.fact_cases(clean, with_ids=False)
    assert "case_fatality_ratio" not in _plan(fact).split("ReadSchema")[1]
    same = ["combined_key", "datekey", "case_fatality_ratio"]
    assert fact.select(same).exceptAll(clean.select(same)).isEmpty()


def test_lines_are_sorted_once_to_resolve_repeated_reports(spark):
    texts = ["admin2", "state", "country", "combined_key"]
    numbers = ["latitude", "longitude", "confirmed", "deaths", "recovered", "active", "incidence_rate"]
    lines = spark.range(6).select(
        F.col("id").alias("file_id"), F.lit(1).alias("line_no"), F.lit("2020-05-01").cast("date").alias("report_date"),
        F.when(F.col("id") < 4, F.timestamp_seconds("id")).alias("update_time"),
        *[F.lit("x").alias(c) for c in texts], *[F.col("id").alias(c) for c in numbers],
    )
    clean, _ = cleaning.resolve_clean(lines, with_source=True)
    assert _plan(clean).count("Sort") == 1
    assert [r.file_id for r in clean.collect()] == [3]


def test_many_lines_are_dealt_over_more_tasks_than_the_session_asks_for(spark, monkeypatch):
    texts = ["admin2", "state", "country", "combined_key"]
    numbers = ["latitude", "longitude", "confirmed", "deaths", "recovered", "active", "incidence_rate", "line_no"]
    lines = spark.range(1000).select(
        F.col("id").alias("file_id"), F.lit("2020-05-01").cast("date").alias("report_date"), F.timestamp_seconds("id").alias("update_time"),
        *[(F.col("id") % 500).cast("string").alias(c) for c in texts], *[F.col("id").alias(c) for c in numbers],
    )
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 50)
    lines = reliable_checkpoint(lines)  # so that Spark knows no date beforehand
    tables = ReportTables(spark, "", rows=lines, standardized=lines)
    assert tables.clean_once_with_source.rdd.getNumPartitions() == 20
    assert sorted(r.file_id for r in tables.clean_once_with_source.collect()) == list(range(500, 1000))


def test_clean_rows_of_a_day_lie_together_so_that_staging_needs_no_second_shuffle(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clean = ReportTables(spark, sf0001).clean_once_with_source
        places = clean.select("report_date", F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.task for r in places}) > 1
    assert len(places) == len({r.report_date for r in places})


def test_countries_are_worked_out_once_per_line(spark):
    lines = spark.range(3).select(F.col("id").alias("file_id"), F.lit(1).alias("line_no"), *[F.lit("1").alias(c) for c in RAW_FIELDS])
    files = spark.range(3).select(
        F.col("id").alias("file_id"), F.lit("daily").alias("folder"), F.lit("05-01-2020.csv").alias("file_name"),
        F.lit("2020-05-02").cast("timestamp_ntz").alias("landed_at"), F.lit(9).alias("byte_size"), F.lit(LAYOUTS["L1"]).alias("header"),
    )
    # Read back from files, so that nothing is known about the values.
    tables = ReportTables(spark, "", rows=reliable_checkpoint(lines), files=reliable_checkpoint(files))
    assert _plan(tables.clean_once).count("Contains(") == len(COUNTRY_RULES)


def test_line_without_country_replaces_no_other(spark):
    texts = "admin2 string, state string, country string, combined_key string, "
    numbers = "latitude double, longitude double, confirmed long, deaths long, recovered long, active long, incidence_rate double"
    made_up = [(1, "Georgia", None, 5), (2, None, "Georgia", 4), (3, "Ohio", None, 6)]  # the first two have the same place key
    lines = spark.createDataFrame(
        [(n, 1, dt.date(2020, 5, 1), dt.datetime(2020, 5, hour), None, state, country, state or country, None, None, n, 0, 0, 0, None)
         for n, state, country, hour in made_up],
        "file_id long, line_no int, report_date date, update_time timestamp, " + texts + numbers,
    )
    clean, rejects = cleaning.resolve_clean(lines, with_source=True)
    assert [(r.file_id, r.combined_key) for r in clean.collect()] == [(2, "Georgia")]
    assert sorted((r.file_id, r.reason) for r in rejects.collect()) == [(1, "no_country"), (3, "no_country")]
