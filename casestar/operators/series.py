"""Per-place time-series operators over clean rows and the case fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casestar.functions.dates import month_start
from casestar.operators.star import clamped_difference
from casestar.session import reliable_checkpoint

KEY = "combined_key"


def with_global_increments(fact: DataFrame, measures=("deaths", "recovered")) -> DataFrame:
    """``fact`` with increments over one ordering of all its rows (key, datekey, id), crossing places.

    A plain LAG over that ordering would put every row in one task, and one per place
    would gather a large place.  Instead the rows are sorted by range, which deals them evenly
    whatever their keys are, and the lag runs within each sorted partition.  A partition's
    first row looks back at the last row of the partition before it: one row per partition is
    passed on.
    """
    ordered = reliable_checkpoint(fact.orderBy(KEY, "datekey", "id").withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33))
    values = F.struct(*measures)
    last = ordered.groupBy("_pid").agg(F.max_by(values, "_mid").alias("_last"))
    carried = last.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_carried"))
    within = F.lag(values).over(Window.partitionBy("_pid").orderBy("_mid"))
    # One row per partition of the sort: bounded by the partition count.
    linked = ordered.withColumn("_before", within).join(F.broadcast(carried), "_pid")
    linked = linked.withColumn("_before", F.coalesce("_before", "_carried"))
    return linked.select(
        *fact.columns, *[clamped_difference(F.col(m), F.col(f"_before.{m}")).alias(f"new_{m}_global") for m in measures]
    )


def increments_global(fact: DataFrame, measures=("deaths", "recovered")) -> DataFrame:
    """The increments of ``with_global_increments`` with each row's id, place and date."""
    return with_global_increments(fact, measures).select("id", KEY, "datekey", *[f"new_{m}_global" for m in measures])


def clamp_negative(fact: DataFrame, measures=("deaths", "recovered")) -> DataFrame:
    """Raw per-place differences and their clamp: negatives become 0, NULL stays NULL."""
    w = Window.partitionBy(KEY).orderBy("datekey")
    cols = []
    for m in measures:
        raw = F.col(m) - F.lag(m).over(w)
        cols.append(raw.cast("bigint").alias(f"raw_new_{m}"))
    staged = fact.select("id", *cols)
    clamped = []
    for m in measures:
        raw = F.col(f"raw_new_{m}")
        clamped += [raw, F.when(raw < 0, F.lit(0)).otherwise(raw).cast("bigint").alias(f"clamped_new_{m}")]
    return staged.select("id", *clamped)


def rolling_7day_by_location(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day sums of new cases and deaths per place."""
    cal = F.broadcast(dates.select("datekey", "date"))
    joined = fact.select(KEY, "datekey", "new_confirmed", "new_deaths").join(cal, "datekey")
    w = Window.partitionBy(KEY).orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    s7 = F.sum("new_confirmed").over(w).cast("bigint")
    return joined.select(
        KEY,
        "date",
        s7.alias("sum7_new_confirmed"),
        (s7 / F.lit(7.0)).alias("avg7_new_confirmed"),
        F.sum("new_deaths").over(w).cast("bigint").alias("sum7_new_deaths"),
    )


def downward_revisions(clean: DataFrame, measures=("confirmed", "deaths", "recovered")) -> DataFrame:
    """Rows where a running total fell below the place's immediately preceding value."""
    w = Window.partitionBy(KEY).orderBy("report_date")
    lagged = clean.select(
        KEY,
        "report_date",
        F.lag("report_date").over(w).alias("previous_date"),
        *[F.col(m).cast("bigint").alias(m) for m in measures],
        *[F.lag(m).over(w).cast("bigint").alias(f"_prev_{m}") for m in measures],
    )
    items = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"_prev_{m}").alias("previous_value"),
                F.col(m).alias("value"),
            )
            for m in measures
        ]
    )
    exploded = lagged.select(KEY, "report_date", "previous_date", F.explode(items).alias("x"))
    return exploded.filter(F.col("x.value") < F.col("x.previous_value")).select(
        KEY,
        "report_date",
        "x.measure",
        "previous_date",
        "x.previous_value",
        "x.value",
        (F.col("x.previous_value") - F.col("x.value")).alias("drop"),
    )


def stale_report_rows(clean: DataFrame) -> DataFrame:
    """Rows that repeat the update time of the place's preceding row."""
    w = Window.partitionBy(KEY).orderBy("report_date")
    prev = {c: F.lag(c).over(w) for c in ("report_date", "update_time", "confirmed", "deaths", "recovered")}
    staged = clean.select(
        KEY,
        "report_date",
        "update_time",
        prev["report_date"].alias("previous_date"),
        prev["update_time"].alias("_prev_time"),
        (
            F.col("confirmed").eqNullSafe(prev["confirmed"])
            & F.col("deaths").eqNullSafe(prev["deaths"])
            & F.col("recovered").eqNullSafe(prev["recovered"])
        ).alias("same_counts"),
    )
    return staged.filter(F.col("update_time") == F.col("_prev_time")).select(
        KEY, "report_date", "previous_date", "update_time", "same_counts"
    )


def reporting_gaps(clean: DataFrame) -> DataFrame:
    """Maximal runs of missing days between a place's first and last report."""
    w = Window.partitionBy(KEY).orderBy("report_date")
    nxt = clean.select(KEY, "report_date", F.lead("report_date").over(w).alias("_next"))
    gaps = nxt.filter(F.date_diff("_next", "report_date") > 1)
    return gaps.select(
        KEY,
        F.date_add("report_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.date_diff("_next", "report_date") - 1).cast("int").alias("days"),
    )


def increments_reconciliation(fact: DataFrame) -> DataFrame:
    """Whether each place's increments add up to its last minus first deaths."""
    per = fact.groupBy(KEY).agg(
        F.min_by(F.struct("deaths"), "datekey").alias("_first"),
        F.max_by(F.struct("deaths"), "datekey").alias("_last"),
        F.sum("new_deaths").cast("bigint").alias("sum_new_deaths"),
    )
    first, last = F.col("_first.deaths"), F.col("_last.deaths")
    balanced = F.coalesce(first.isNotNull() & last.isNotNull() & (F.col("sum_new_deaths") == last - first), F.lit(False))
    return per.select(KEY, first.alias("first_deaths"), last.alias("last_deaths"), "sum_new_deaths", balanced.alias("balanced"))


def location_versions(clean: DataFrame) -> DataFrame:
    """Coordinate history per place as versions with validity date ranges."""
    located = clean.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    w = Window.partitionBy(KEY).orderBy("report_date")
    changed = located.select(
        KEY,
        "report_date",
        "latitude",
        "longitude",
        (
            F.lag("latitude").over(w).isNull()
            | (F.lag("latitude").over(w) != F.col("latitude"))
            | (F.lag("longitude").over(w) != F.col("longitude"))
        ).alias("_new"),
    ).filter("_new")
    nxt = F.lead("report_date").over(w)
    return changed.select(
        KEY,
        F.col("report_date").alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"),
        "latitude",
        "longitude",
        nxt.isNull().alias("current"),
    )


def month_end_snapshot(clean: DataFrame) -> DataFrame:
    """Each place's running totals as last reported in every month."""
    snap = clean.groupBy(KEY, month_start(F.col("report_date")).alias("month")).agg(
        F.max_by(F.struct("report_date", "confirmed", "deaths", "recovered"), "report_date").alias("s")
    )
    return snap.select(
        KEY, "month", F.col("s.report_date").alias("as_of"), "s.confirmed", "s.deaths", "s.recovered"
    )


def places_reporting_per_day(clean: DataFrame) -> DataFrame:
    """Places reporting per country and day against the places known by then."""
    reporting = clean.groupBy("country", "report_date").agg(F.count_distinct(KEY).alias("reporting"))
    firsts = clean.groupBy("country", KEY).agg(F.min("report_date").alias("report_date"))
    newcomers = firsts.groupBy("country", "report_date").agg(F.count(F.lit(1)).alias("_new"))
    w = Window.partitionBy("country").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    joined = reporting.join(newcomers, ["country", "report_date"], "left")
    known = F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(w).cast("bigint")
    return joined.select("country", "report_date", "reporting", known.alias("known")).withColumn(
        "coverage", F.col("reporting").cast("double") / F.col("known").cast("double")
    )


def first_case_date_by_country(clean: DataFrame) -> DataFrame:
    """First report, first confirmed case and first death per country."""
    per = clean.groupBy("country").agg(
        F.min("report_date").alias("first_report_date"),
        F.min(F.when(F.col("confirmed") > 0, F.col("report_date"))).alias("first_case_date"),
        F.min(F.when(F.col("deaths") > 0, F.col("report_date"))).alias("first_death_date"),
    )
    return per.filter(F.col("first_case_date").isNotNull())


def incidence_per_100k_by_country(clean: DataFrame, places: DataFrame) -> DataFrame:
    """Latest cumulative cases per country, and per 100,000 residents."""
    latest = clean.groupBy(KEY).agg(
        F.max_by("confirmed", F.when(F.col("confirmed").isNotNull(), F.col("report_date"))).alias("confirmed"),
        F.max_by("country", "report_date").alias("country"),
    )
    per = latest.groupBy("country").agg(
        F.sum("confirmed").cast("bigint").alias("confirmed"),
        F.count("confirmed").alias("places"),
    )
    whole = places.filter(F.col("admin2").isNull() & F.col("province_state").isNull())
    population = whole.groupBy(F.col("country_region").alias("country")).agg(
        F.min_by("population", "uid").alias("population")
    )
    joined = per.join(population, "country", "left")
    rate = F.try_divide(F.col("confirmed").cast("double"), F.col("population").cast("double")) * F.lit(100000.0)
    return joined.select("country", "confirmed", "places", "population", rate.alias("per_100k"))


def revision_share_by_country(clean: DataFrame) -> DataFrame:
    """Each country's share of place-days with a downward revision, and its rank from the smallest share."""
    revised = downward_revisions(clean).select(KEY, "report_date").distinct().withColumn("_revised", F.lit(1))
    per = clean.join(revised, [KEY, "report_date"], "left").groupBy("country").agg(
        F.count("*").alias("place_days"), F.count("_revised").alias("revised_days")
    )
    share = per.withColumn("share", F.col("revised_days") / F.col("place_days"))
    # One row per country is left, so ranking them needs no partitioning.
    return share.withColumn("rank", F.rank().over(Window.orderBy("share")))
