"""One function per job, each taking (spark, tables_dir) and returning a DataFrame.

``tables_dir`` is a folder holding report_rows, report_files, place_lookup,
country_areas and quality_checks as Parquet.  Jobs that write tables put them
in a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.functions.dates import parse_update_time
from casestar.operators import analytics, approx, audits, cleaning, dashboards, models, nearby, places, quality, series, star
from casestar.plans import compat_job, file_job, history, merges, rollback, star_job
from casestar.plans.derived import ReportTables
from casestar.plans.publish import PublishedStar
from casestar.plans.tables import StarStore
from casestar.session import new_work_dir, reliable_checkpoint
from casestar.sources import landing, reports
from casestar.sources.sinks import append_delimited, read_delimited, read_table_at, write_delimited, write_table

# The landing time before which files form the existing star in the merge jobs.
MERGE_CUTOFF = dt.datetime(2020, 12, 1)


def harmonize_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines bound to named, typed columns by their file's header layout.

    Each header layout is read on its own, with its own field mapping, and
    the layouts are unioned by name.  Files whose header matches no layout give no
    lines; they are written aside with that header.
    """
    t = ReportTables(spark, tables_dir)
    write_table(landing.unknown_headers(t.catalog), new_work_dir(spark, "harmonize") + "/unknown_headers")
    return reports.bind_layouts(t.rows, t.files, t.catalog, per_layout_reads=True).drop("layout")


def scan_reports_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines read with the widest layout applied by position."""
    return reports.scan_reports_positional(ReportTables(spark, tables_dir).rows)


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the location dimension of the clean reports, replacing earlier contents, and return it."""
    store = StarStore(new_work_dir(spark, "dimension"))
    write_table(star.dim_location(ReportTables(spark, tables_dir).clean_once), store.path("dim_location"))
    return store.read(spark, "dim_location")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the date dimension of the clean reports, replacing earlier contents, and return it."""
    store = StarStore(new_work_dir(spark, "dimension"))
    write_table(star.dim_date(ReportTables(spark, tables_dir).clean_once), store.path("dim_date"))
    return store.read(spark, "dim_date")


def daily_new_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases, deaths and recoveries per country and day."""
    return ReportTables(spark, tables_dir).daily


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with its location and date attributes."""
    t = ReportTables(spark, tables_dir)
    return star.star_join(t.fact, t.dim_location, t.dim_date)


def clean_reports_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original cleaning chain's rows and values."""
    return ReportTables(spark, tables_dir).compat_staging


def dim_location_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension as the original builds it, keys possibly repeated."""
    return star.dim_location_compat(ReportTables(spark, tables_dir).compat_staging)


def repair_source_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source place keys rebuilt where the country is missing."""
    return cleaning.repair_source_key(ReportTables(spark, tables_dir).harmonized)


def filter_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of the default country list."""
    return cleaning.filter_countries(ReportTables(spark, tables_dir).clean_once)


def active_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active counts filled from the other measures where missing."""
    return cleaning.active_cases(ReportTables(spark, tables_dir).clean_once)


def incidence_from_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidence rates filled from the place lookup's population where missing."""
    t = ReportTables(spark, tables_dir)
    return cleaning.incidence_from_population(t.clean_once, t.table("place_lookup"))


def weekly_new_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new counts per country."""
    return analytics.weekly_new_by_country(ReportTables(spark, tables_dir).daily)


def continent_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly new counts by country, continent and in total."""
    t = ReportTables(spark, tables_dir)
    return analytics.continent_rollup(t.daily, t.table("country_areas"))


def top_countries_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five countries with the most new deaths per month."""
    return analytics.top_countries_by_month(ReportTables(spark, tables_dir).daily)


def peak_day_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's day with the most new cases."""
    return analytics.peak_day_by_country(ReportTables(spark, tables_dir).daily)


def case_fatality_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly case fatality per country."""
    return analytics.case_fatality_by_country_month(ReportTables(spark, tables_dir).daily)


def doubling_time_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doubling time of cumulative cases per country and day."""
    return analytics.doubling_time_by_country(ReportTables(spark, tables_dir).daily)


def country_day_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by new cases on every day."""
    return analytics.country_day_rank(ReportTables(spark, tables_dir).daily)


def cumulative_by_continent_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and running totals per continent."""
    t = ReportTables(spark, tables_dir)
    return analytics.cumulative_by_continent_day(t.daily, t.table("country_areas"))


def weekday_reporting_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of new cases per weekday."""
    return analytics.weekday_reporting_pattern(ReportTables(spark, tables_dir).daily)


def country_spike_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-days far above their recent median."""
    return analytics.country_spike_days(ReportTables(spark, tables_dir).daily)


def land_raw_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw copy of every landed line, written partitioned by report date and read back.

    Writing it again replaces the copy, so it stays the same.
    """
    t = ReportTables(spark, tables_dir)
    dest = new_work_dir(spark, "landing") + "/raw"
    landing.write_raw_copy(landing.land_raw_reports(t.rows, t.files), dest)
    return spark.read.schema(RAW_COPY_SCHEMA).parquet(dest).select(*RAW_COPY_COLUMNS)


def ingest_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which files land, in arrival order, at an empty destination; the landed ones are appended."""
    t = ReportTables(spark, tables_dir)
    dest = new_work_dir(spark, "ingest") + "/raw"
    return landing.land_new_files(t.rows, t.files, dest)


RAW_COPY_COLUMNS = ["report_date", "folder", "file_name", "file_id", "line_no"] + [f"c{i}" for i in range(1, 15)]
RAW_COPY_SCHEMA = "folder string, file_name string, file_id bigint, line_no int, " + ", ".join(
    f"c{i} string" for i in range(1, 15)
) + ", report_date date"


def clean_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file job: staging, its text export, rejects and file issues; returns staging."""
    store = StarStore(new_work_dir(spark, "file-job"))
    file_job.run_file_job(ReportTables(spark, tables_dir), store)
    return file_job.clean_daily_reports_result(spark, store)


def build_case_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse job: staging, dimensions, fact and recorded checks; returns the fact."""
    t = ReportTables(spark, tables_dir)
    store = StarStore(new_work_dir(spark, "star"))
    star_job.build_star(spark, t.clean_once_with_source, t.table("quality_checks"), store, raise_on_failure=False)
    return store.read(spark, "fact_cases")


def run_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored check's result over a freshly built star.

    The checks raise after all have run when any fails; the results travel with
    the error and are returned here so every outcome is visible.
    """
    t = ReportTables(spark, tables_dir)
    store = StarStore(new_work_dir(spark, "checks"))
    try:
        star_job.build_star(spark, t.clean_once_with_source, t.table("quality_checks"), store)
        return spark.read.parquet(store.path("quality_results"))
    except quality.QualityCheckError as err:
        return err.results


def scan_report_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonized lines of the files named 2020-12-25 through 2021-01-05."""
    t = ReportTables(spark, tables_dir)
    return reports.scan_report_range(t.rows, t.files, dt.date(2020, 12, 25), dt.date(2021, 1, 5))


def write_reports_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows written partitioned by year, month, day and country, read back."""
    t = ReportTables(spark, tables_dir)
    dest = new_work_dir(spark, "partitioned") + "/reports"
    write_table(t.clean_once, dest, ("year", "month", "day", "country"))
    back = spark.read.schema(
        "report_date date, datekey int, admin2 string, state string, combined_key string, latitude double, "
        "longitude double, confirmed bigint, deaths bigint, recovered bigint, active bigint, "
        "incidence_rate double, case_fatality_ratio double, update_time timestamp, year int, month int, "
        "day int, country string"
    ).parquet(dest)
    return back.select(*cleaning.CLEAN_COLUMNS)


def stage_backfill_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging's rows for 2020-11-09 after reloading that date from its own files."""
    t = ReportTables(spark, tables_dir)
    store = StarStore(new_work_dir(spark, "backfill"))
    store.create_tables(spark)
    star_job.write_staging(t.clean_once_with_source, store)
    return merges.backfill_date(spark, store, t, dt.date(2020, 11, 9))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct countries, states and places that reported."""
    return audits.distinct_counts(ReportTables(spark, tables_dir).clean_once)


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose keys have no dimension row."""
    t = ReportTables(spark, tables_dir)
    return quality.foreign_key_orphans(t.fact, t.dim_location, t.dim_date)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the star's declared constraints."""
    t = ReportTables(spark, tables_dir)
    return quality.constraint_violations(t.fact, t.dim_location, t.dim_date)


def increments_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increments over one ordering of all fact rows, crossing places."""
    return series.increments_global(ReportTables(spark, tables_dir).fact)


def clamp_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw per-place differences and their clamped form."""
    return series.clamp_negative(ReportTables(spark, tables_dir).fact)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first and last n clean rows in report order."""
    return cleaning.preview_rows(ReportTables(spark, tables_dir).clean_once, n)


def location_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-part keys that merge different places."""
    return audits.location_key_conflicts(ReportTables(spark, tables_dir).standardized)


def rolling_7day_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day sums per place and day."""
    t = ReportTables(spark, tables_dir)
    return series.rolling_7day_by_location(t.fact_increments, t.dim_date)


def incidence_per_100k_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest cumulative cases per country and per 100,000 residents."""
    t = ReportTables(spark, tables_dir)
    return series.incidence_per_100k_by_country(t.clean_once, t.table("place_lookup"))


def first_case_date_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First report, case and death date per country."""
    return series.first_case_date_by_country(ReportTables(spark, tables_dir).clean_once)


def downward_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a place's running total went down."""
    return series.downward_revisions(ReportTables(spark, tables_dir).clean_once)


def stale_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports repeating the place's previous update time."""
    return series.stale_report_rows(ReportTables(spark, tables_dir).clean_once)


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days a place did not report."""
    return series.reporting_gaps(ReportTables(spark, tables_dir).clean_once)


def missing_report_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder, the days without a usable file and why."""
    catalog = ReportTables(spark, tables_dir).catalog
    bounds = catalog.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi")).first()
    return audits.missing_report_days(catalog, bounds.lo, bounds.hi)


def layout_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header layouts seen, their dates and their marks."""
    return audits.layout_drift_report(ReportTables(spark, tables_dir).catalog)


def late_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed more than two days after their report date."""
    return audits.late_file_arrivals(ReportTables(spark, tables_dir).catalog)


def duplicate_report_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places reported more than once for a day, before deduplication."""
    return audits.duplicate_report_keys(ReportTables(spark, tables_dir).standardized)


def coordinate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places whose coordinates change over time."""
    return audits.coordinate_drift(ReportTables(spark, tables_dir).clean_once)


def active_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose active count disagrees with the other measures."""
    return audits.active_mismatch(ReportTables(spark, tables_dir).clean_once)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that cannot be used, with the first reason; they are also written aside."""
    t = ReportTables(spark, tables_dir)
    bad = audits.quarantine_reasons(t.rows, t.catalog)
    dest = new_work_dir(spark, "quarantine") + "/lines"
    write_table(bad, dest)
    return spark.read.parquet(dest).select("file_id", "line_no", "reason")


def increments_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each place's increments add up to its change in deaths."""
    return series.increments_reconciliation(ReportTables(spark, tables_dir).fact_increments)


def location_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate versions per place with validity ranges."""
    return series.location_versions(ReportTables(spark, tables_dir).clean_once)


def unmatched_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting places the place lookup does not know."""
    t = ReportTables(spark, tables_dir)
    return audits.unmatched_places(t.clean_once, t.table("place_lookup"))


def month_end_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's totals as last reported in every month."""
    return series.month_end_snapshot(ReportTables(spark, tables_dir).clean_once)


def places_reporting_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places reporting per country and day against places known by then."""
    return series.places_reporting_per_day(ReportTables(spark, tables_dir).clean)


def file_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, repeated lines and arrivals."""
    t = ReportTables(spark, tables_dir)
    return audits.file_line_audit(t.rows, t.catalog)


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw country spelling and what it becomes."""
    return audits.country_name_variants(ReportTables(spark, tables_dir).harmonized)


def approx_distinct_places_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct places per day and country."""
    sketches = approx.place_sketches(ReportTables(spark, tables_dir).standardized)
    return approx.approx_distinct_places_per_day(reliable_checkpoint(sketches))


def approx_cfr_percentiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of case fatality ratios per month."""
    return approx.approx_cfr_percentiles_by_month(ReportTables(spark, tables_dir).clean_once)


def monotone_series_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running case totals fitted with the closest non-decreasing series."""
    return models.monotone_series_repair(ReportTables(spark, tables_dir).clean)


def forecast_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """March 2021 daily new-case forecasts per country from history to February."""
    return models.forecast_new_cases(ReportTables(spark, tables_dir).daily)


def reproduction_number_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-varying reproduction number per country."""
    return models.reproduction_number_by_country(ReportTables(spark, tables_dir).daily)


def _compat_star(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    t = ReportTables(spark, tables_dir)
    root = new_work_dir(spark, "compat-star")
    return compat_job.build_compat_star(spark, t.compat_staging, t.table("quality_checks"), root)


def build_case_star_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original warehouse job's fact."""
    paths = _compat_star(spark, tables_dir)
    return spark.read.parquet(paths["fact_cases"]).select(*compat_job.COMPAT_FACT_COLUMNS)


def daily_new_by_country_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original end result from the compat star."""
    paths = _compat_star(spark, tables_dir)
    return compat_job.daily_new_by_country_compat(
        spark.read.parquet(paths["fact_cases"]),
        spark.read.parquet(paths["dim_location"]),
        spark.read.parquet(paths["dim_date"]),
    )


def _merged_store(spark: SparkSession, tables_dir: str) -> StarStore:
    """A star built from files landed before the cutoff, then merged with the later ones."""
    t = ReportTables(spark, tables_dir)
    before, after = merges.split_log_at(t.files, MERGE_CUTOFF)
    old = ReportTables(spark, tables_dir, rows=landing.lines_of(t.rows, before), files=before)
    store = StarStore(new_work_dir(spark, "merge"))
    star_job.build_star(spark, old.clean_once_with_source, t.table("quality_checks"), store, raise_on_failure=False)
    new = ReportTables(spark, tables_dir, rows=landing.lines_of(t.rows, after), files=after)
    merges.merge_files(spark, store, new)
    return store


def upsert_fact_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after merging files landed from the cutoff on into the earlier star."""
    return _merged_store(spark, tables_dir).read(spark, "fact_cases")


def merge_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension after merging files landed from the cutoff on."""
    return _merged_store(spark, tables_dir).read(spark, "dim_location")


def sql_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's SQL over the star tables: here, new deaths per country and month."""
    t = ReportTables(spark, tables_dir)
    return star.sql_step(
        spark,
        SQL_STEP_EXAMPLE,
        fact_cases=t.fact_increments,
        dim_location=t.dim_location,
        dim_date=t.dim_date,
    )


# An example caller SQL: monthly new deaths per country over the star tables.
SQL_STEP_EXAMPLE = """
SELECT l.country, d.year, d.month, SUM(f.new_deaths) AS new_deaths, COUNT(*) AS fact_rows
FROM {fact_cases} f
JOIN {dim_location} l ON f.combined_key = l.combined_key
JOIN {dim_date} d ON f.datekey = d.datekey
GROUP BY l.country, d.year, d.month
"""


def null_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the fact's place key and of each dimension's key (all should be 0)."""
    t = ReportTables(spark, tables_dir)
    return quality.null_key_counts(t.fact_increments, t.dim_location, t.dim_date)


def staging_from_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rows exported as ';'-separated text and read back by position."""
    clean = ReportTables(spark, tables_dir).clean
    dest = new_work_dir(spark, "export") + "/staging"
    write_delimited(clean, dest)
    return read_delimited(spark, dest, CLEAN_SCHEMA)


# The clean rows' schema, in column order, as text for the positional reader.
CLEAN_SCHEMA = (
    "report_date date, datekey int, year int, month int, day int, admin2 string, state string, "
    "country string, combined_key string, latitude double, longitude double, confirmed bigint, "
    "deaths bigint, recovered bigint, active bigint, incidence_rate double, "
    "case_fatality_ratio double, update_time timestamp"
)


def monthly_new_by_income_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly new cases and deaths per income band of countries."""
    t = ReportTables(spark, tables_dir)
    return analytics.monthly_new_by_income_band(t.daily, t.table("country_areas"))


def revision_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by the share of place-days on which a running total was revised downward."""
    return series.revision_share_by_country(ReportTables(spark, tables_dir).clean)


def report_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily files expected per feed folder from 2020-03-24 to 2021-03-31, and when each landed."""
    files = ReportTables(spark, tables_dir).files
    return landing.expected_files(files, dt.date(2020, 3, 24), dt.date(2021, 3, 31))


def append_staging_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows from the merge cutoff on, exported as text and appended to a staging table that holds the earlier ones."""
    clean = ReportTables(spark, tables_dir).clean
    root = new_work_dir(spark, "append")
    later = F.col("report_date") >= F.lit(MERGE_CUTOFF.date())
    write_table(clean.filter(~later), f"{root}/staging")
    write_delimited(clean.filter(later), f"{root}/export")
    append_delimited(spark, f"{root}/export", f"{root}/staging", CLEAN_SCHEMA)
    return read_table_at(spark, f"{root}/staging", CLEAN_SCHEMA)


def restate_revised_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written fact after an update that shows downward revisions as negative increments."""
    store = StarStore(new_work_dir(spark, "restated"))
    store.create_tables(spark)
    star_job.write_staging(ReportTables(spark, tables_dir).clean_once_with_source, store)
    star_job.publish_star(spark, store)
    merges.restate_fact(spark, store)
    return store.read(spark, "fact_cases")


def mixed_level_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a country was reported both as a whole and by parts."""
    t = ReportTables(spark, tables_dir)
    return audits.mixed_level_days(t.clean, t.fact_increments)


def place_lookup_coverage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each country's reporting places the place lookup knows, and their residents."""
    t = ReportTables(spark, tables_dir)
    return audits.place_lookup_coverage_by_country(t.clean_once, t.table("place_lookup"))


def _written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table, replacing earlier contents, and read back."""
    dest = new_work_dir(df.sparkSession, label) + "/table"
    write_table(df, dest)
    return df.sparkSession.read.schema(df.schema).parquet(dest)


def build_area_day_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new counts and the weekly average for every county, state and country, written as a table."""
    t = ReportTables(spark, tables_dir)
    joined = t.fact_increments.join(t.dim_location.drop("latitude", "longitude"), "combined_key").join(F.broadcast(t.dim_date), "datekey")
    return _written(dashboards.area_days(joined), "area-days")


def build_county_map_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The past week's new cases per 100,000 residents for every county code and day, written as a table."""
    t = ReportTables(spark, tables_dir)
    return _written(dashboards.county_map(t.harmonized, t.table("place_lookup"), parse_update_time(F.col("last_update"))), "county-map")


def build_gapless_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily series without gaps for every place, written as a table."""
    return _written(dashboards.gapless_series(ReportTables(spark, tables_dir).fact_increments), "gapless")


def recover_blank_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a blank province that their coordinates give back."""
    return places.recover_blank_provinces(ReportTables(spark, tables_dir).standardized)


def build_repaired_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case fact with blank provinces recovered and spellings brought together, written as a table."""
    lines = reliable_checkpoint(ReportTables(spark, tables_dir).standardized)
    return _written(places.repaired_fact(lines, places.recover_blank_provinces(lines)), "repaired-fact")


def suggest_place_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup entry with almost the same name for places that the lookup does not know."""
    t = ReportTables(spark, tables_dir)
    lookup = t.table("place_lookup")
    return places.suggest_place_matches(audits.unmatched_places(t.clean_once, lookup), lookup)


def restated_country_days(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2021, 3, 1)) -> DataFrame:
    """Daily country figures that changed since they were published at ``as_of``."""
    return history.restated_country_days(ReportTables(spark, tables_dir), as_of)


def nearby_incidence(spark: SparkSession, tables_dir: str, radius_km: float = 250.0) -> DataFrame:
    """The past week's new cases per 100,000 residents in the surroundings of every place."""
    t = ReportTables(spark, tables_dir)
    return nearby.nearby_incidence(t.fact_increments, t.dim_location, t.dim_date, t.table("place_lookup"), radius_km)


# Checks that a star must pass to be published: no key is NULL.
KEY_CHECKS = [
    (i, f"SELECT COUNT(*) FROM {table} WHERE {column} IS NULL", 0)
    for i, (table, column) in enumerate([("fact_cases", "combined_key"), ("dim_location", "combined_key"), ("dim_date", "datekey")], 1)
]


def publish_checked_star(spark: SparkSession, tables_dir: str, checks: list[tuple[int, str, int]] | None = None) -> DataFrame:
    """The published fact after a star over all files was offered in place of one over the earlier files.

    If a check refuses the new star, the published one stays and its fact is returned.
    """
    t = ReportTables(spark, tables_dir)
    published = PublishedStar(new_work_dir(spark, "published"))
    listed = lambda rows: spark.createDataFrame(rows, "check_id int, check_sql string, expected_result bigint")
    before, _ = merges.split_log_at(t.files, MERGE_CUTOFF)
    old = ReportTables(spark, tables_dir, rows=landing.lines_of(t.rows, before), files=before)
    published.publish(spark, old.clean_once_with_source, listed([]))
    try:
        published.publish(spark, t.clean_once_with_source, listed(KEY_CHECKS if checks is None else checks))
    except quality.QualityCheckError:
        pass  # refused: its results are recorded beside the new star
    return published.current(spark).read(spark, "fact_cases")


def roll_back_load_day(spark: SparkSession, tables_dir: str, landed_on: dt.date = dt.date(2020, 12, 1)) -> DataFrame:
    """The fact after the files that landed on one day were taken back out of the written star."""
    t = ReportTables(spark, tables_dir)
    store = StarStore(new_work_dir(spark, "rollback"))
    store.create_tables(spark)
    star_job.write_staging(t.clean_once_with_source, store)
    star_job.publish_star(spark, store)
    rollback.roll_back_files(spark, store, t, rollback.files_landed_on(t.files, landed_on))
    return store.read(spark, "fact_cases")


def build_figure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily country figure ever published and the days on which it stood, written as a table."""
    return _written(history.figure_history(ReportTables(spark, tables_dir)), "figure-history")
