"""The warehouse job with the original's values: two-part keys and one global ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.operators import quality, series, star
from casestar.sources.sinks import write_table

COMPAT_FACT_COLUMNS = [
    "id", "combined_key", "datekey", "deaths", "recovered", "active", "incidence_rate",
    "case_fatality_ratio", "new_deaths", "new_recovered",
]


def compat_fact(compat_staging: DataFrame) -> DataFrame:
    """The original fact: every dated compat row, ids by date, key and measures, and
    increments over one ordering of all rows (see ``series.with_global_increments``)."""
    rows = compat_staging.filter(F.col("date").isNotNull()).select(
        "combined_key", "datekey", "deaths", "recovered", "active", "incidence_rate", "case_fatality_ratio"
    )
    numbered = star.dense_ids(
        rows,
        ["datekey", "combined_key", "deaths", "recovered", "active", "incidence_rate", "case_fatality_ratio"],
    )
    renamed = {"new_deaths_global": "new_deaths", "new_recovered_global": "new_recovered"}
    return series.with_global_increments(numbered).withColumnsRenamed(renamed).select(*COMPAT_FACT_COLUMNS)


def build_compat_star(
    spark: SparkSession, compat_staging: DataFrame, checks: DataFrame, root: str
) -> dict[str, str]:
    """Write compat staging, its location and date dimensions and the fact, then check them."""
    paths = {name: f"{root.rstrip('/')}/{name}" for name in ("staging", "dim_location", "dim_date", "fact_cases")}
    write_table(compat_staging, paths["staging"])
    staging = spark.read.parquet(paths["staging"])
    write_table(star.dim_location_compat(staging), paths["dim_location"])
    write_table(star.dim_date(staging, date_col="date", pad_names=True), paths["dim_date"])
    write_table(compat_fact(staging), paths["fact_cases"])
    results = quality.run_quality_checks(
        spark, checks, {k: v for k, v in paths.items() if k != "staging"}, raise_on_failure=False
    )
    write_table(results, f"{root.rstrip('/')}/quality_results")
    return paths


def daily_new_by_country_compat(fact: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """The original end result, with its row-multiplying join on the two-part key.

    Each fact row repeats once per location row of its key.  To keep the hot
    keys from meeting raw fact rows in the join, the fact is first summed per
    (key, date), and the location rows are reduced to a count per (key, country):
    the join then multiplies sums, not rows.
    """
    per_key_day = fact.groupBy("combined_key", "datekey").agg(
        F.sum("new_deaths").alias("_d"), F.sum("new_recovered").alias("_r"), F.count(F.lit(1)).alias("_n")
    )
    per_key_country = locations.groupBy("combined_key", "country").agg(F.count(F.lit(1)).alias("_m"))
    cal = F.broadcast(dates.select("datekey", "date").distinct())
    joined = per_key_day.join(per_key_country, "combined_key").join(cal, "datekey")
    return joined.groupBy("country", "date").agg(
        F.sum(F.col("_d") * F.col("_m")).cast("bigint").alias("new_deaths"),
        F.sum(F.col("_r") * F.col("_m")).cast("bigint").alias("new_recovered"),
        F.sum(F.col("_n") * F.col("_m")).cast("bigint").alias("rows"),
    )
