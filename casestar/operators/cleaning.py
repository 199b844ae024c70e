"""Cleaning of harmonized report lines into one row per place and day."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casestar.functions.dates import parse_update_time, yyyymmdd
from casestar.functions.numbers import percent_ratio
from casestar.functions.text import canonical_country, clean_name, location_key

CLEAN_COLUMNS = [
    "report_date", "datekey", "year", "month", "day", "admin2", "state", "country",
    "combined_key", "latitude", "longitude", "confirmed", "deaths", "recovered",
    "active", "incidence_rate", "case_fatality_ratio", "update_time",
]

_PAYLOAD = [
    "admin2", "state", "country", "latitude", "longitude", "confirmed", "deaths",
    "recovered", "active", "incidence_rate", "update_time",
]

# How many lines one task sorts to resolve repeated reports: a few hundred MB.
LINES_PER_TASK = 500_000


def standardize_places(harmonized: DataFrame) -> DataFrame:
    """Clean names and derive the place key and update time of every line.

    admin2, state and country lose outer U+0020 spaces and become NULL when blank;
    the country then follows the spelling rules.  combined_key joins the non-NULL
    admin2, state and country with ', '.  update_time parses last_update.
    Each step is its own projection over the previous step's columns, so no
    cleaned value is recomputed by the expressions that use it.
    """
    names = harmonized.select(
        "*",
        clean_name(F.col("admin2")).alias("_admin2"),
        clean_name(F.col("province_state")).alias("state"),
        clean_name(F.col("country_region")).alias("_country"),
        F.trim(F.col("last_update")).alias("_update_text"),
    )
    ruled = names.select(
        "*",
        canonical_country(F.col("_country")).alias("country"),
        parse_update_time(F.col("_update_text")).alias("update_time"),
    )
    return ruled.select(
        *[c for c in harmonized.columns if c != "admin2"],
        F.col("_admin2").alias("admin2"),
        "state",
        "country",
        "update_time",
        location_key(F.col("_admin2"), F.col("state"), F.col("country")).alias("combined_key"),
    )


def reject_reason() -> F.Column:
    """Why a standardized line cannot become a clean row, or NULL when it can."""
    return (
        F.when(F.col("country").isNull(), F.lit("no_country"))
        .when(F.col("report_date").isNull(), F.lit("no_report_date"))
    )


def clean_reports(harmonized: DataFrame, with_source: bool = False) -> tuple[DataFrame, DataFrame]:
    """Clean rows (one per place key and report date) and the rejected lines.

    Of the lines of one key and date, the latest update_time wins (NULL lowest),
    then the highest file_id, then the highest line_no.  Few places report a day
    twice, so the lines are sorted once, after the shuffle, and not before it.
    ``with_source`` adds the winning line's file_id and line_no, which lets a
    later batch of files be merged without rereading earlier lines.
    """
    return resolve_clean(standardize_places(harmonized), with_source)


def resolve_clean(
    std: DataFrame, with_source: bool = False, lines: int = 0, by_day: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Clean rows and rejects from standardized lines (see ``clean_reports``).

    Unusable lines are dropped after the sort, in which they come first and so never
    replace a usable one.  Spark would move an earlier test for them down to the scan and
    work out the country there once more, at the cost of all other cleaning.

    Spark can join small shuffle partitions but not split those of a sort by place.  If the
    session has too few for the number of ``lines``, they are dealt over more, so that
    the memory of a task doesn't grow with the input.

    ``by_day`` leaves the clean rows of a day together, so that they can be written into a
    folder per day without another shuffle.  Days with more lines than one task should sort
    are dealt in several shares of their places.
    """
    std = std.withColumn("_reason", reject_reason())
    rejects = std.filter(F.col("_reason").isNotNull()).select(
        "file_id", "line_no", "report_date", F.col("_reason").alias("reason")
    )
    dealt = std.select("combined_key", "report_date", *_PAYLOAD, "file_id", "line_no")
    by = ["report_date"] if by_day else ["combined_key", "report_date"]
    tasks = lines // LINES_PER_TASK
    if by_day and tasks:
        # At most one row per calendar day; lines without a day are dealt over all tasks.
        days = std.groupBy("report_date").agg(F.ceil(F.count(F.lit(1)) / LINES_PER_TASK).alias("_shares"))
        share = F.pmod(F.hash("combined_key"), F.coalesce("_shares", F.lit(tasks)))
        dealt = dealt.join(F.broadcast(days), "report_date", "left").withColumn("_share", share).drop("_shares")
        by.append("_share")
    if tasks > int(std.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        dealt = dealt.repartition(tasks, *by)
    elif by_day:
        dealt = dealt.repartition(*by)
    same_report = [*by, "combined_key"] if by_day else by
    in_order = Window.partitionBy(*same_report).orderBy(
        F.col("country").isNotNull(), "update_time", "file_id", "line_no"
    )
    numbered = dealt.withColumn("_later", F.lead(F.lit(1)).over(in_order))
    latest = numbered.filter(F.col("_later").isNull() & reject_reason().isNull())
    clean = latest.select(
        "report_date",
        yyyymmdd(F.col("report_date")).alias("datekey"),
        F.year("report_date").alias("year"),
        F.month("report_date").alias("month"),
        F.dayofmonth("report_date").alias("day"),
        "admin2",
        "state",
        "country",
        "combined_key",
        "latitude",
        "longitude",
        "confirmed",
        "deaths",
        "recovered",
        "active",
        "incidence_rate",
        percent_ratio(F.col("deaths"), F.col("confirmed")).alias("case_fatality_ratio"),
        "update_time",
        *(["file_id", "line_no"] if with_source else []),
    )
    return clean, rejects


def clean_reports_compat(bound: DataFrame) -> DataFrame:
    """The original cleaning chain's values, line for line.

    ``bound`` is harmonized lines with their ``layout``.  Lines are kept when the
    text of last_update before its first space is exactly 10 characters long; the
    date is that text read as yyyy-MM-dd, else NULL.  The key is the trimmed
    state and country joined by ', ' (blank parts kept), state and country stay
    untrimmed, rates are kept only from files whose header names Incidence_Rate
    (others get 0.0), and no line is deduplicated.
    """
    country = canonical_country(F.col("country_region"))
    first_token = F.substring_index(F.col("last_update"), " ", 1)
    date = F.try_to_date(first_token, "yyyy-MM-dd")
    key = F.trim(location_key(F.trim(F.col("province_state")), F.trim(country)))
    rate = F.when(F.col("layout") == "L4", F.col("incidence_rate")).otherwise(F.lit(0.0))
    kept = bound.filter(F.length(first_token) == 10)
    return kept.select(
        "file_id",
        "line_no",
        yyyymmdd(date).alias("datekey"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        F.col("province_state").alias("state"),
        country.alias("country"),
        date.alias("date"),
        "latitude",
        "longitude",
        "confirmed",
        "deaths",
        "recovered",
        "active",
        rate.alias("incidence_rate"),
        percent_ratio(F.col("deaths"), F.col("confirmed")).alias("case_fatality_ratio"),
        key.alias("combined_key"),
    )


def repair_source_key(harmonized: DataFrame) -> DataFrame:
    """Rebuild the source place key where the country is missing.

    The country is canonicalized first; where it is NULL the key becomes the
    non-NULL province and country joined by ', '.  Any key containing 'Taiwan*'
    then becomes exactly 'Taiwan'.
    """
    country = canonical_country(F.col("country_region"))
    rebuilt = F.when(
        country.isNull(), location_key(F.col("province_state"), country)
    ).otherwise(F.col("source_key"))
    repaired = F.when(rebuilt.contains("Taiwan*"), F.lit("Taiwan")).otherwise(rebuilt)
    return harmonized.select("file_id", "line_no", "source_key", repaired.alias("repaired_key"))


DEFAULT_COUNTRIES = ("US", "China", "Korea, South", "Taiwan")


def filter_countries(clean: DataFrame, names: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Clean rows whose country equals one of ``names`` exactly.

    A place key ends with its country.  Spark can apply that first condition before it
    resolves repeated reports of a place, so other countries' lines are never shuffled.
    """
    by_key = [F.col("combined_key").endswith(name) for name in names]
    return clean.filter(reduce(or_, by_key, F.lit(False))).filter(F.col("country").isin(list(names)))


def active_cases(clean: DataFrame) -> DataFrame:
    """Active counts, filled as confirmed - recovered - deaths where not reported."""
    formula = F.col("confirmed") - F.col("recovered") - F.col("deaths")
    return clean.select(
        "combined_key",
        "report_date",
        F.coalesce(F.col("active"), formula).alias("active"),
        (F.col("active").isNull() & formula.isNotNull()).alias("derived"),
    )


def incidence_from_population(clean: DataFrame, places: DataFrame) -> DataFrame:
    """Incidence rates, filled as confirmed per 100,000 residents where not reported.

    The population is that of the lookup place with the same combined_key
    (smallest uid if several).  The lookup is reduced to one row per key before
    the join, so the join never multiplies clean rows.
    """
    population = places.groupBy("combined_key").agg(
        F.min_by("population", "uid").alias("population")
    )
    joined = clean.join(population, "combined_key", "left")
    filled = F.try_divide(F.col("confirmed").cast("double"), F.col("population").cast("double")) * F.lit(
        100000.0
    )
    return joined.select(
        "combined_key",
        "report_date",
        "population",
        F.coalesce(F.col("incidence_rate"), filled).alias("incidence_rate"),
    )


def preview_rows(clean: DataFrame, n: int = 20) -> DataFrame:
    """The first n and last n clean rows in report order, with signed positions.

    Report order is country, state, report_date, combined_key, ascending with
    NULLs first (a total order).  Each side is a top-k (a bounded sort per task
    merged into k rows), never a full sort; -1 is the last row.
    """
    order = ["country", "state", "report_date", "combined_key"]
    head = clean.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    tail = clean.orderBy(*[F.col(c).desc_nulls_last() for c in order]).limit(n)
    w_head = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    w_tail = Window.orderBy(*[F.col(c).desc_nulls_last() for c in order])
    first = head.select(F.row_number().over(w_head).cast("int").alias("position"), *CLEAN_COLUMNS)
    last = tail.select((-F.row_number().over(w_tail)).cast("int").alias("position"), *CLEAN_COLUMNS)
    return first.unionByName(last)


def sort_reports(clean: DataFrame) -> DataFrame:
    """Clean rows in report order: country, state, date key, ascending with NULLs first.

    A range-partitioned sort: each task sorts one range, so part files written
    from it follow one after another.
    """
    return clean.orderBy(F.col("country").asc_nulls_first(), F.col("state").asc_nulls_first(), F.col("datekey").asc_nulls_first())
