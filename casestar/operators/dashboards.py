"""Tables behind dashboards and maps: daily figures per area, per county code, and without gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casestar.operators.star import increments_by_location

NEW = ["new_confirmed", "new_deaths", "new_recovered"]


def _past_week(value: str, *area: str) -> Column:
    """The area's ``value`` summed over the seven calendar days that end with the row's date."""
    week = Window.partitionBy(*area).orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return F.sum(value).over(week)


def area_days(joined: DataFrame) -> DataFrame:
    """Daily new counts and their weekly average for every county, state and country, from the joined star.

    All three levels come from one aggregation over grouping sets.  A county without a state
    is a group of its own; places without a state or county count in their country only, so
    each date's country rows add up to all increments of that date.
    """
    days = joined.select("country", "state", "admin2", "date", *NEW)
    sets = [["country", "date"], ["country", "state", "date"], ["country", "state", "admin2", "date"]]
    summed = days.groupingSets([[F.col(c) for c in s] for s in sets], "country", "state", "admin2", "date").agg(
        F.grouping("state").alias("_no_state"),
        F.grouping("admin2").alias("_no_county"),
        *[F.sum(c).cast("bigint").alias(c) for c in NEW],
        F.count(F.lit(1)).alias("places"),
    )
    level = F.when(F.col("_no_state") == 1, "country").when(F.col("_no_county") == 1, "state").otherwise("county")
    named = summed.withColumn("level", level).filter(
        "level = 'country' OR (level = 'state' AND state IS NOT NULL) OR (level = 'county' AND admin2 IS NOT NULL)"
    )
    average = (_past_week("new_confirmed", "level", "country", "state", "admin2") / 7).alias("avg7_new_confirmed")
    return named.select("level", "country", "state", "admin2", "date", *NEW, "places", average)


def county_code(fips: Column) -> Column:
    """The five-digit county code of a text such as '1001' or ' 01001.0', else NULL."""
    digits = F.regexp_extract(F.trim(fips), r"^([0-9]{1,5})(?:\.0)?\z", 1)
    return F.when(digits != "", F.lpad(digits, 5, "0"))


def county_map(harmonized: DataFrame, places: DataFrame, update_time: Column) -> DataFrame:
    """The past week's new cases per 100,000 residents for every county code and day.

    Lines are told apart by code only, so it doesn't matter how names are spelled.  Of a
    code's lines for one day the latest update wins, then the highest file and line.
    """
    lines = harmonized.select(county_code(F.col("fips")).alias("fips"), F.col("report_date").alias("date"), "confirmed", update_time.alias("_at"), "file_id", "line_no")
    rows = lines.filter("fips IS NOT NULL AND date IS NOT NULL").groupBy("fips", "date").agg(
        F.max_by(F.struct("confirmed"), F.struct("_at", "file_id", "line_no")).alias("r")
    )
    days = increments_by_location(rows.select("fips", "date", "r.confirmed"), ["confirmed"], "fips", "date")
    residents = places.select(county_code(F.col("fips")).alias("fips"), "uid", "population").filter("fips IS NOT NULL")
    residents = residents.groupBy("fips").agg(F.min_by(F.struct("population"), "uid").alias("p")).select("fips", "p.population")
    per_100k = F.try_divide(F.col("sum7_new_confirmed").cast("double"), F.col("population").cast("double")) * 100000
    return days.withColumn("sum7_new_confirmed", _past_week("new_confirmed", "fips")).join(residents, "fips", "left").select(
        "fips", "date", "confirmed", "new_confirmed", "sum7_new_confirmed", "population", per_100k.alias("per_100k")
    )


def gapless_series(fact: DataFrame) -> DataFrame:
    """A row per place and calendar day from its first to its last report.

    What a place reports after silent days is spread evenly over those days and the day of
    the report, so each place's sums stay the same.
    """
    date = F.to_date(F.col("datekey").cast("string"), "yyyyMMdd")
    before = F.lag("_reported").over(Window.partitionBy("combined_key").orderBy("_reported"))
    spans = fact.select("combined_key", date.alias("_reported"), *NEW).withColumn("_first", F.coalesce(F.date_add(before, 1), "_reported"))
    days = F.date_diff("_reported", "_first") + 1
    return spans.withColumn("_days", days).select("*", F.explode(F.sequence("_first", "_reported")).alias("date")).select(
        "combined_key", "date", (F.col("date") == F.col("_reported")).alias("reported"), *[(F.col(c) / F.col("_days")).alias(c) for c in NEW]
    )
