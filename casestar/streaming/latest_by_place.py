"""Each place's most recent report, kept current as files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.operators.cleaning import standardize_places
from casestar.session import reliable_checkpoint
from casestar.sources.reports import bind_file_lines
from casestar.sources.sinks import finish_replacement, read_table_at, replace_table, table_exists

LATEST_SCHEMA = (
    "combined_key string, report_date date, confirmed bigint, deaths bigint, recovered bigint, "
    "update_time timestamp"
)
KEY = "combined_key"


def latest_by_place_stream(arrivals: DataFrame, rows: DataFrame) -> DataFrame:
    """A streaming aggregation holding, per place, its latest clean row.

    Lines are ordered by (report_date, update_time, file_id, line_no); the
    greatest wins, which is the cleaning rule within a day and the latest day
    across days.  The order does not depend on arrival order, so a late old
    file cannot overwrite newer values, and a replayed file changes nothing.
    """
    lines = standardize_places(bind_file_lines(arrivals, rows).drop("layout"))
    kept = lines.filter(F.col("country").isNotNull() & F.col("report_date").isNotNull())
    order = F.struct("report_date", "update_time", "file_id", "line_no")
    return kept.groupBy(KEY).agg(
        F.max_by(F.struct("report_date", "confirmed", "deaths", "recovered", "update_time"), order).alias("r")
    ).select(KEY, "r.report_date", "r.confirmed", "r.deaths", "r.recovered", "r.update_time")


def upsert_by_key(spark: SparkSession, updates: DataFrame, dest: str, schema: str, key: str) -> None:
    """Replace the rows of ``dest`` whose key appears in ``updates`` and add new keys.

    An earlier upsert that was stopped while it replaced the table is completed first.
    """
    updates = reliable_checkpoint(updates)
    finish_replacement(spark, dest)
    if table_exists(spark, dest, schema):
        current = read_table_at(spark, dest, schema)
        updates = current.join(updates.select(key), key, "left_anti").unionByName(updates)
    replace_table(updates, dest)


def start_latest_by_place(arrivals: DataFrame, rows: DataFrame, dest: str, checkpoint: str):
    """Run the per-place aggregation and upsert each batch's updated places into ``dest``."""
    spark = arrivals.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(spark, batch, dest, LATEST_SCHEMA, KEY)

    return (
        latest_by_place_stream(arrivals, rows)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_latest(spark: SparkSession, dest: str) -> DataFrame:
    return read_table_at(spark, dest, LATEST_SCHEMA)
