"""Country, continent and calendar roll-ups of the case fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casestar.functions.dates import month_start, week_start

NEW = ["new_confirmed", "new_deaths", "new_recovered"]


def daily_new_by_country(fact: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """New cases, deaths and recoveries per country and day, with the places counted.

    The fact joins the location dimension on its unique place key, a shuffle
    spread over places (a hot country has many places), and the date dimension
    (one row per day) is broadcast.  The sums combine partially per task before
    the shuffle on (country, date).
    """
    loc = locations.select("combined_key", "country")
    cal = F.broadcast(dates.select("datekey", "date"))
    joined = fact.select("combined_key", "datekey", *NEW).join(loc, "combined_key").join(cal, "datekey")
    return joined.groupBy("country", "date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in NEW],
        F.count(F.lit(1)).alias("places"),
    )


def weekly_new_by_country(daily: DataFrame) -> DataFrame:
    """Weekly sums per country by the ISO week's Monday, with the days that had rows."""
    return daily.groupBy("country", week_start(F.col("date")).alias("week_start")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in NEW],
        F.count(F.lit(1)).alias("days"),
    )


def with_continent(daily: DataFrame, areas: DataFrame) -> DataFrame:
    """Attach the continent of each country by exact name (NULL when unmatched).

    The country table is one row per country name, a fixed reference list, so
    it is broadcast.
    """
    cont = F.broadcast(areas.select(F.col("country_region").alias("country"), "continent"))
    return daily.join(cont, "country", "left")


def continent_rollup(daily: DataFrame, areas: DataFrame) -> DataFrame:
    """Monthly new cases and deaths per country, continent subtotal and grand total."""
    monthly = with_continent(daily, areas).groupBy(
        month_start(F.col("date")).alias("month"), "continent", "country"
    ).agg(
        F.sum("new_confirmed").alias("new_confirmed"),
        F.sum("new_deaths").alias("new_deaths"),
    )
    rolled = monthly.rollup("month", "continent", "country").agg(
        F.sum("new_confirmed").cast("bigint").alias("new_confirmed"),
        F.sum("new_deaths").cast("bigint").alias("new_deaths"),
        F.grouping("month").alias("_gm"),
        F.grouping("continent").alias("_gc"),
        F.grouping("country").alias("_gk"),
    )
    level = (
        F.when(F.col("_gk") == 0, F.lit("country"))
        .when(F.col("_gc") == 0, F.lit("continent"))
        .otherwise(F.lit("total"))
    )
    return rolled.filter(F.col("_gm") == 0).select(
        "month", level.alias("level"), "continent", "country", "new_confirmed", "new_deaths"
    )


def top_countries_by_month(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with the most new deaths per month, ties by country name."""
    monthly = daily.groupBy(month_start(F.col("date")).alias("month"), "country").agg(
        F.sum("new_deaths").cast("bigint").alias("new_deaths")
    )
    w = Window.partitionBy("month").orderBy(F.col("new_deaths").desc(), F.col("country").asc())
    return (
        monthly.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int"), "country", "new_deaths")
    )


def peak_day_by_country(daily: DataFrame) -> DataFrame:
    """Each country's day with the most new cases (earliest on ties) and its total."""
    best = F.struct(F.col("new_confirmed"), F.negative(F.unix_date("date")).alias("_neg"))
    return daily.groupBy("country").agg(
        F.max_by("date", best).alias("peak_date"),
        F.max("new_confirmed").alias("peak_new_confirmed"),
        F.sum("new_confirmed").cast("bigint").alias("total_new_confirmed"),
    )


def case_fatality_by_country_month(daily: DataFrame) -> DataFrame:
    """Monthly new cases and deaths per country with their ratio in percent."""
    monthly = daily.groupBy("country", month_start(F.col("date")).alias("month")).agg(
        F.sum("new_confirmed").cast("bigint").alias("new_confirmed"),
        F.sum("new_deaths").cast("bigint").alias("new_deaths"),
    )
    cfr = F.try_divide(F.col("new_deaths").cast("double"), F.col("new_confirmed").cast("double")) * 100.0
    return monthly.withColumn("cfr", cfr)


def doubling_time_by_country(daily: DataFrame) -> DataFrame:
    """Days for cumulative cases to double, from the growth over the past seven days.

    cum at a date is the running sum of new cases; the value seven calendar days
    earlier is the running sum at the last row on or before that day, found with
    a range frame over day numbers.
    """
    day = F.unix_date("date")
    w_cum = Window.partitionBy("country").orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    w_back = Window.partitionBy("country").orderBy("_day").rangeBetween(Window.unboundedPreceding, -7)
    with_cum = daily.select("country", "date", day.alias("_day"), "new_confirmed").withColumn(
        "cum_confirmed", F.sum("new_confirmed").over(w_cum).cast("bigint")
    )
    back = F.coalesce(F.sum("new_confirmed").over(w_back), F.lit(0))
    with_back = with_cum.withColumn("_back", back)
    ratio = F.col("cum_confirmed").cast("double") / F.col("_back").cast("double")
    doubling = F.when(
        (F.col("_back") != 0) & (F.col("_back") != F.col("cum_confirmed")),
        F.lit(7.0) * F.log(F.lit(2.0)) / F.log(ratio),
    )
    return with_back.select("country", "date", "cum_confirmed", doubling.alias("doubling_days"))


def country_day_rank(daily: DataFrame) -> DataFrame:
    """Dense rank of countries by new cases on each day, with their share of the day."""
    by_day = Window.partitionBy("date")
    rank = F.dense_rank().over(by_day.orderBy(F.col("new_confirmed").desc()))
    total = F.sum("new_confirmed").over(by_day)
    share = F.try_divide(F.col("new_confirmed").cast("double"), total.cast("double"))
    return daily.select("date", "country", "new_confirmed", rank.cast("int").alias("rank"), share.alias("share"))


def cumulative_by_continent_day(daily: DataFrame, areas: DataFrame) -> DataFrame:
    """Daily and running totals of new cases and deaths per continent."""
    per_day = with_continent(daily, areas).groupBy("continent", "date").agg(
        F.sum("new_confirmed").cast("bigint").alias("new_confirmed"),
        F.sum("new_deaths").cast("bigint").alias("new_deaths"),
    )
    w = Window.partitionBy("continent").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "continent", "date", "new_confirmed", "new_deaths",
        F.sum("new_confirmed").over(w).cast("bigint").alias("cum_confirmed"),
        F.sum("new_deaths").over(w).cast("bigint").alias("cum_deaths"),
    )


def weekday_reporting_pattern(daily: DataFrame) -> DataFrame:
    """Each country's share of new cases reported on each weekday (Sunday 1 .. Saturday 7)."""
    per = daily.groupBy(
        "country",
        F.dayofweek("date").alias("weekday_num"),
        F.date_format("date", "EEEE").alias("weekday"),
    ).agg(F.sum("new_confirmed").cast("bigint").alias("new_confirmed"))
    total = F.sum("new_confirmed").over(Window.partitionBy("country"))
    return per.select(
        "country",
        "weekday_num",
        "weekday",
        "new_confirmed",
        F.try_divide(F.col("new_confirmed").cast("double"), total.cast("double")).alias("share"),
    )


def country_spike_days(daily: DataFrame, days: int = 14, min_rows: int = 7) -> DataFrame:
    """Country-days whose new cases exceed three times the recent median plus ten.

    The baseline is the median of the country's rows dated 1 to ``days`` days
    before.  A bounded range frame collects at most ``days`` values per row
    (one row per country and day), which are sorted to take the middle.
    """
    day = F.unix_date("date")
    w = Window.partitionBy("country").orderBy(day).rangeBetween(-days, -1)
    window_values = daily.select(
        "country", "date", "new_confirmed",
        F.array_sort(F.collect_list("new_confirmed").over(w)).alias("_v"),
    )
    n = F.size("_v")
    lower = F.element_at("_v", F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at("_v", F.floor(n / 2).cast("int") + 1)
    recent = window_values.select(
        "country", "date", "new_confirmed", n.alias("_n"),
        F.when(n > 0, (lower + upper) / F.lit(2.0)).alias("baseline"),
    )
    flagged = recent.filter(
        (F.col("_n") >= min_rows) & (F.col("new_confirmed") > F.lit(3) * F.col("baseline") + F.lit(10))
    )
    return flagged.select(
        "country", "date", "new_confirmed", "baseline",
        F.try_divide(F.col("new_confirmed").cast("double"), F.col("baseline")).alias("ratio"),
    )


def monthly_new_by_income_band(daily: DataFrame, areas: DataFrame) -> DataFrame:
    """Monthly new cases and deaths per income band; countries without a known band form one group."""
    bands = areas.select(F.col("country_region").alias("country"), "income_band")
    return daily.join(bands, "country", "left").groupBy(month_start(F.col("date")).alias("month"), "income_band").agg(
        F.sum("new_confirmed").alias("new_confirmed"), F.sum("new_deaths").alias("new_deaths")
    )
