"""Approximate aggregates for dashboards: sketches instead of exact distinct sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.functions.dates import month_start

KEY = "combined_key"


def place_sketches(standardized: DataFrame, precision: int = 14) -> DataFrame:
    """One mergeable sketch of the distinct places per day and country: report_date, country, places.

    A sketch holds the hashes of up to about a thousand places, which counts them exactly
    but for a hash collision, and beyond that estimates them within about 1%.
    """
    lines = standardized.filter(F.col("country").isNotNull() & F.col("report_date").isNotNull())
    return lines.groupBy("report_date", "country").agg(F.hll_sketch_agg(KEY, precision).alias("places"))


def approx_distinct_places_per_day(sketches: DataFrame) -> DataFrame:
    """Estimated distinct places per day and country, plus one all-country row per day.

    ``sketches`` (see ``place_sketches``) is best stored: the days' totals are merged from it
    without going back to the lines.
    """
    estimate = F.hll_sketch_estimate("places").cast("double").alias("places_estimate")
    days = sketches.groupBy("report_date").agg(F.hll_union_agg("places").alias("places"))
    return sketches.select("report_date", "country", estimate).unionByName(
        days.select("report_date", F.lit(None).cast("string").alias("country"), estimate)
    )


def approx_cfr_percentiles_by_month(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of case fatality ratios per month.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    rows / ``accuracy``), combined partially before the shuffle.
    """
    rated = clean.filter(F.col("case_fatality_ratio").isNotNull())
    per = rated.groupBy(month_start(F.col("report_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("case_fatality_ratio", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per.select(
        "month", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
