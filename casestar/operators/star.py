"""The star schema: location and date dimensions, the case fact and their join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casestar.functions.dates import calendar_columns
from casestar.functions.numbers import percent_ratio
from casestar.session import reliable_checkpoint

FACT_COLUMNS = [
    "id", "combined_key", "datekey", "confirmed", "deaths", "recovered", "active",
    "incidence_rate", "case_fatality_ratio", "new_confirmed", "new_deaths", "new_recovered",
]

DIM_LOCATION_COLUMNS = ["combined_key", "admin2", "state", "country", "latitude", "longitude"]


def dim_location(clean: DataFrame) -> DataFrame:
    """One row per place key with its names and latest coordinates.

    Names come from the key's latest report; the coordinate pair comes, as a
    pair, from the latest report in which both are present (0.0 is a value).
    Both choices are ``max_by`` aggregates, combined partially before the shuffle.
    """
    both = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    out = clean.groupBy("combined_key").agg(
        F.max_by(F.struct("admin2", "state", "country"), "report_date").alias("n"),
        F.max_by(
            F.struct("latitude", "longitude"), F.when(both, F.col("report_date"))
        ).alias("c"),
    )
    return out.select(
        "combined_key", "n.admin2", "n.state", "n.country", "c.latitude", "c.longitude"
    )


def dim_date(clean: DataFrame, date_col: str = "report_date", pad_names: bool = False) -> DataFrame:
    """One row per distinct date with calendar attributes.

    Dates are deduplicated before the attributes are derived.
    """
    dates = clean.select(F.col(date_col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    return dates.select(*calendar_columns(F.col("_d"), pad_names=pad_names))


def dim_location_compat(staging: DataFrame) -> DataFrame:
    """Distinct (key, state, country, latitude, longitude) rows, so keys may repeat."""
    return staging.select("combined_key", "state", "country", "latitude", "longitude").distinct()


def clamped_difference(value: F.Column, previous: F.Column) -> F.Column:
    """value - previous, with 0 where that is negative or NULL."""
    diff = value - previous
    return F.when(diff > 0, diff).otherwise(F.lit(0)).cast("bigint")


def increments_by_location(
    df: DataFrame,
    measures: Sequence[str] = ("confirmed", "deaths", "recovered"),
    key: str = "combined_key",
    order: str = "datekey",
) -> DataFrame:
    """Daily increments of running totals within each place.

    new_<m> is m minus m on the place's previous row; 0 on the first row, when
    either value is NULL, and when negative.  The window is partitioned by the
    place, so increments never cross places and the work spreads over keys.
    """
    w = Window.partitionBy(key).orderBy(order)
    return df.select(
        "*",
        *[clamped_difference(F.col(m), F.lag(m).over(w)).alias(f"new_{m}") for m in measures],
    )


def dense_ids(df: DataFrame, order: Sequence[str], id_col: str = "id", start: int = 1) -> DataFrame:
    """Number rows ``start``.. densely in the total order ``order``.

    A range-partitioned sort spreads the rows; each row's position inside its
    sorted partition is read from ``monotonically_increasing_id`` and the sorted
    rows are checkpointed, so the partition sizes and positions are fixed even if
    executors are lost.  Per-partition counts (one row per partition) give the
    offsets.  No step gathers the rows in one task.
    """
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = reliable_checkpoint(sorted_rows)
    pid = F.shiftright(F.col("_mid"), 33)
    counts = sorted_rows.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"),
    )
    # One row per partition of the sort: bounded by the partition count.
    numbered = sorted_rows.join(F.broadcast(offsets), pid == F.col("_pid"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    ident = (F.col("_offset") + position + F.lit(start)).cast("bigint")
    return numbered.select(ident.alias(id_col), *df.columns)


def fact_cases(clean: DataFrame, with_ids: bool = True) -> DataFrame:
    """The case fact: one row per clean row with daily increments and dense ids.

    ids number the rows 1..n by datekey, then combined_key.  The ratio of a clean row follows
    from its counts, so it is worked out again at the end instead of being shuffled and
    stored on the way.
    """
    measures = clean.select(
        "combined_key", "datekey", "confirmed", "deaths", "recovered", "active", "incidence_rate",
    )
    fact = increments_by_location(measures)
    if with_ids:
        fact = dense_ids(fact, ["datekey", "combined_key"])
    fact = fact.withColumn("case_fatality_ratio", percent_ratio(F.col("deaths"), F.col("confirmed")))
    return fact.select(*[c for c in FACT_COLUMNS if with_ids or c != "id"])


def star_join(fact: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Every fact row with its location and date attributes.

    Left joins on unique dimension keys keep exactly one row per fact row.  The
    date dimension has one row per calendar day and is broadcast; the location
    dimension grows with the places and joins by shuffle unless the planner
    (AQE) measures it small enough to broadcast.
    """
    loc = locations.select("combined_key", "admin2", "state", "country", "latitude", "longitude")
    cal = dates.select("datekey", "date", "year", "month", "week", "weekday")
    return fact.join(loc, "combined_key", "left").join(F.broadcast(cal), "datekey", "left").select(
        *FACT_COLUMNS, "admin2", "state", "country", "latitude", "longitude", "date", "year",
        "month", "week", "weekday",
    )


def sql_step(spark, sql: str, **tables: DataFrame) -> DataFrame:
    """Run a caller's SQL over named DataFrames, written as ``{name}`` in the text.

    The frames are bound for this statement only, so no view is left in the
    session.  The result can feed a load, an update or a check.
    """
    return spark.sql(sql, **tables)


def update_from(
    target: DataFrame, source: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """``UPDATE target SET columns = source.columns FROM source WHERE keys match``, as a new DataFrame.

    Matched rows take the source's values, NULLs included; unmatched rows keep
    theirs.  ``source`` must hold at most one row per key (as an UPDATE ... FROM
    with several matches is ambiguous); target rows are never multiplied.
    """
    marked = source.select(*on, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_matched"))
    joined = target.join(marked, list(on), "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def restate_increments(fact: DataFrame, revisions: DataFrame) -> DataFrame:
    """The fact with downward revisions shown as negative increments instead of 0.

    ``revisions`` has a row per place, date and revised measure (``series.downward_revisions``).
    """
    drop_of = lambda m: F.max(F.when(F.col("measure") == m, -F.col("drop"))).alias(f"_{m}")
    measures = ("confirmed", "deaths", "recovered")
    corrections = revisions.groupBy(
        "combined_key", F.date_format("report_date", "yyyyMMdd").cast("int").alias("datekey")
    ).agg(*[drop_of(m) for m in measures])
    restated = {f"new_{m}": F.coalesce(f"_{m}", f"new_{m}") for m in measures}
    return fact.join(corrections, ["combined_key", "datekey"], "left").withColumns(restated).select(*FACT_COLUMNS)
