"""What merges leave behind when they are stopped, replayed or given nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from casestar.plans.derived import ReportTables
from casestar.session import new_work_dir
from casestar.sources import sinks
from casestar.sources.sinks import write_table
from casestar.streaming.latest_by_place import upsert_by_key


class Stopped(Exception):
    """Stands for a job that ends in the middle of an overwrite."""


def stop_overwrites_of(monkeypatch, name):
    """Let the next overwrite of the table ``name`` leave an empty table and stop."""
    write = sinks.write_table

    def write_or_stop(df, dest, *args, **kwargs):
        if dest.endswith(name):
            monkeypatch.setattr(sinks, "write_table", write)
            df.limit(0).write.mode("overwrite").parquet(dest)
            raise Stopped
        write(df, dest, *args, **kwargs)

    monkeypatch.setattr(sinks, "write_table", write_or_stop)


def test_upsert_after_a_stopped_one_keeps_all_keys(spark, monkeypatch):
    dest, schema = f"{new_work_dir(spark, 'upsert')}/latest", "k string, v int"
    upsert = lambda *rows: upsert_by_key(spark, spark.createDataFrame(rows, schema), dest, schema, "k")
    upsert(("a", 1), ("b", 1))
    stop_overwrites_of(monkeypatch, "latest")
    with pytest.raises(Stopped):
        upsert(("b", 2))
    upsert(("b", 2), ("c", 2))
    assert {tuple(r) for r in spark.read.parquet(dest).collect()} == {("a", 1), ("b", 2), ("c", 2)}


def test_a_large_date_is_written_as_several_files(spark):
    rows = spark.range(400_000).select(F.sha1(F.col("id").cast("string")).alias("x"), (F.col("id") % 2).alias("day"))
    path = new_work_dir(spark, "large-date")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_table(rows, path, ("day",))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    files = spark.read.parquet(path).select("day", F.input_file_name().alias("file")).distinct().groupBy("day").count()
    assert all(r["count"] > 1 for r in files.collect())


def test_revision_share_ranks_from_the_most_reliable(spark):
    from casestar.operators.series import revision_share_by_country

    rows = [("a", "A", 1, 5), ("a", "A", 2, 4), ("b", "B", 1, 1), ("b", "B", 2, 2), ("c", "C", 1, 1)]
    clean = spark.createDataFrame(rows, "combined_key string, country string, day int, confirmed long").select(
        "*", F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("day")).alias("report_date"),
        F.lit(None).cast("long").alias("deaths"), F.lit(None).cast("long").alias("recovered"),
    )
    got = {r.country: (r.place_days, r.revised_days, r.share, r["rank"]) for r in revision_share_by_country(clean).collect()}
    assert got == {"A": (2, 1, 0.5, 3), "B": (2, 0, 0.0, 1), "C": (1, 0, 0.0, 1)}
