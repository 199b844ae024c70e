"""Audits of the landing log, the raw lines and the clean rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casestar.config import ERROR_PAGE_HEADER, HEADER_NAMES, LAYOUTS
from casestar.functions.numbers import parse_count
from casestar.functions.text import canonical_country, clean_name, location_key
from casestar.functions.dates import parse_update_time

KEY = "combined_key"


def missing_report_days(catalog: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per folder, the days in [first, last] without a usable report file.

    A file is usable when its header matches a layout.  status tells what was
    there instead: 'error_page', 'empty' (no header) or 'missing' (no file).
    Each folder's days are generated from the two bounds, so the grid is built
    per folder without any cross join.
    """
    per_day = catalog.groupBy("folder", "report_date").agg(
        F.max(F.col("layout").isNotNull()).alias("_usable"),
        F.max(F.col("header") == F.lit(ERROR_PAGE_HEADER)).alias("_error"),
        F.max(F.col("header").isNull()).alias("_empty"),
    )
    days = (
        catalog.select("folder")
        .distinct()
        .select("folder", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("report_date"))
    )
    joined = days.join(per_day, ["folder", "report_date"], "left").filter(
        F.col("_usable").isNull() | ~F.col("_usable")
    )
    status = (
        F.when(F.coalesce(F.col("_error"), F.lit(False)), F.lit("error_page"))
        .when(F.coalesce(F.col("_empty"), F.lit(False)), F.lit("empty"))
        .otherwise(F.lit("missing"))
    )
    return joined.select("folder", "report_date", status.alias("status"))


def layout_drift_report(catalog: DataFrame) -> DataFrame:
    """Per distinct cleaned header: its layout, file count, date span and marks."""
    return (
        catalog.filter(F.col("header").isNotNull())
        .groupBy("header")
        .agg(
            F.first("layout").alias("layout"),
            F.count(F.lit(1)).alias("files"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count_if("has_bom").alias("bom_files"),
            F.count_if("has_cr").alias("cr_files"),
        )
    )


def late_file_arrivals(catalog: DataFrame, max_days: int = 2) -> DataFrame:
    """Files first landed more than ``max_days`` calendar days after their report date."""
    lag = F.date_diff(F.to_date("landed_at"), F.col("report_date")).cast("int")
    return catalog.select(
        "file_id", "folder", "file_name", "report_date",
        F.col("landed_at").cast("timestamp").alias("landed_at"), lag.alias("lag_days"),
    ).filter(F.col("lag_days") > max_days)


def file_line_audit(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per file: its lines, distinct and repeated line numbers, and arrivals.

    Lines are counted per file before the join, so the join sees one row per file.
    """
    per_file = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.max("line_no").alias("max_line_no"),
    )
    joined = catalog.join(per_file, "file_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    distinct_lines = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_id", "folder", "file_name", "byte_size", "arrivals",
        lines.alias("lines"), distinct_lines.alias("distinct_lines"),
        (lines - distinct_lines).alias("repeated_lines"),
        F.col("max_line_no").cast("int").alias("max_line_no"),
    )


def duplicate_report_keys(standardized: DataFrame) -> DataFrame:
    """Place keys reported more than once for one day, and whether the copies agree.

    Agreement is tested as min(struct) = max(struct) over the compared fields,
    which treats NULL as equal to NULL and needs no second distinct aggregate.
    """
    kept = standardized.filter(F.col("country").isNotNull() & F.col("report_date").isNotNull())
    copy = F.struct("last_update", "confirmed", "deaths", "recovered")
    per = kept.groupBy(KEY, "report_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_id").alias("files"),
        F.min(copy).alias("_lo"),
        F.max(copy).alias("_hi"),
    )
    return per.filter(F.col("rows") > 1).select(
        KEY, "report_date", "rows", "files", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")
    )


def coordinate_drift(clean: DataFrame) -> DataFrame:
    """Places whose coordinate pairs change over time, with the spread of each axis."""
    located = clean.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    per = located.groupBy(KEY).agg(
        F.count_distinct("latitude", "longitude").alias("pairs"),
        (F.max("latitude") - F.min("latitude")).alias("lat_range"),
        (F.max("longitude") - F.min("longitude")).alias("lon_range"),
    )
    return per.filter(F.col("pairs") > 1)


def active_mismatch(clean: DataFrame) -> DataFrame:
    """Rows whose active count differs from confirmed - deaths - recovered."""
    expected = F.col("confirmed") - F.col("deaths") - F.col("recovered")
    present = F.col("active").isNotNull() & expected.isNotNull()
    return clean.filter(present & (F.col("active") != expected)).select(
        KEY, "report_date", "active", expected.alias("expected_active"),
        (F.col("active") - expected).alias("difference"),
    )


def _raw_field(name: str) -> F.Column:
    """The raw text of a harmonized field, picked by the line's layout code."""
    expr = None
    for code, header in LAYOUTS.items():
        for i, h in enumerate(header.split(","), start=1):
            if HEADER_NAMES[h] == name:
                cond = F.col("layout") == code
                expr = F.when(cond, F.col(f"c{i}")) if expr is None else expr.when(cond, F.col(f"c{i}"))
    return expr


def quarantine_reasons(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every raw line with at least one fault and the first fault that applies.

    Checked in order: unknown_layout, no_country, bad_count, no_update_time,
    bad_update_time.  Lines keep their raw fields c1..c14 so they can be set
    aside unchanged.
    """
    layouts = catalog.select("file_id", "layout")
    lines = rows.join(layouts, "file_id", "left")
    country = _raw_field("country_region")
    update = _raw_field("last_update")
    bad_count = None
    for m in ("confirmed", "deaths", "recovered", "active"):
        raw = _raw_field(m)
        bad = raw.isNotNull() & (F.trim(raw) != F.lit("")) & parse_count(raw).isNull()
        bad_count = bad if bad_count is None else (bad_count | bad)
    reason = (
        F.when(F.col("layout").isNull(), F.lit("unknown_layout"))
        .when(country.isNull() | (F.trim(country) == F.lit("")), F.lit("no_country"))
        .when(bad_count, F.lit("bad_count"))
        .when(update.isNull() | (F.trim(update) == F.lit("")), F.lit("no_update_time"))
        .when(parse_update_time(update).isNull(), F.lit("bad_update_time"))
    )
    return lines.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("layout")


def country_name_variants(harmonized: DataFrame) -> DataFrame:
    """Every raw country spelling, what the rules make of it, and when it was seen."""
    named = harmonized.filter(F.col("country_region").isNotNull())
    per = named.groupBy(F.col("country_region").alias("raw_country")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )
    country = canonical_country(clean_name(F.col("raw_country")))
    return per.select(
        "raw_country", country.alias("country"), (~country.eqNullSafe(F.col("raw_country"))).alias("changed"),
        "rows", "first_date", "last_date",
    )


def location_key_conflicts(standardized: DataFrame) -> DataFrame:
    """Two-part (state, country) keys that merge several full place keys; lines without a country count too."""
    kept = standardized.filter(F.col("report_date").isNotNull())
    compat = location_key(F.col("state"), F.col("country"))
    pair = F.when(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
        F.struct("latitude", "longitude"),
    )
    per = kept.groupBy(compat.alias("compat_key")).agg(
        F.count_distinct(KEY).alias("full_keys"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(pair).alias("coordinate_pairs"),
    )
    return per.filter(F.col("full_keys") > 1)


def unmatched_places(clean: DataFrame, places: DataFrame) -> DataFrame:
    """Reporting place keys that the place lookup does not know."""
    known = places.select(KEY).distinct()
    per = clean.groupBy(KEY).agg(
        F.max_by("country", "report_date").alias("country"),
        F.count(F.lit(1)).alias("rows"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )
    return per.join(known, KEY, "left_anti")


def distinct_counts(clean: DataFrame) -> DataFrame:
    """Distinct countries, states and place keys among the clean rows."""
    return clean.agg(
        F.count_distinct("country").alias("countries"),
        F.count_distinct("state").alias("states"),
        F.count_distinct(KEY).alias("places"),
    )


def mixed_level_days(clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Days on which a country was reported both as a whole and by parts, so that its totals count people twice."""
    is_whole = F.col("admin2").isNull() & F.col("state").isNull()
    whole = clean.filter(is_whole).select(
        "country", "report_date", KEY, "datekey", F.col("confirmed").alias("whole_confirmed")
    )
    parts = clean.filter(~is_whole).groupBy("country", "report_date").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("confirmed").alias("parts_confirmed")
    )
    increments = fact.select(KEY, "datekey", F.col("new_confirmed").alias("whole_new_confirmed"))
    return whole.join(parts, ["country", "report_date"]).join(increments, [KEY, "datekey"]).select(
        "country", "report_date", "whole_confirmed", "whole_new_confirmed", "parts", "parts_confirmed"
    )


def place_lookup_coverage_by_country(clean: DataFrame, places: DataFrame) -> DataFrame:
    """Per country: reporting places, those the place lookup knows, and their residents.

    No resident counts twice: a matched state gives way to its matched counties, and a
    matched whole country to any of its matched parts.
    """
    known = places.groupBy(KEY).agg(
        F.min_by(F.struct("admin2", "province_state", "population", F.lit(True).alias("matched")), "uid").alias("p")
    )
    found = clean.select("country", KEY).distinct().join(known, KEY, "left").select("country", "p.*")
    county = F.col("admin2").isNotNull()
    states = found.groupBy("country", "province_state").agg(
        F.count(F.lit(1)).alias("places"),
        F.count("matched").alias("matched"),
        F.max(county).alias("has_county"),
        F.sum(F.when(county, F.col("population"))).alias("in_counties"),
        F.sum(F.when(~county, F.col("population"))).alias("above"),
    )
    part = F.col("province_state").isNotNull() | F.col("has_county")
    return states.groupBy("country").agg(
        F.sum("places").alias("places"),
        F.sum("matched").alias("matched"),
        F.when(F.max(part), F.sum(F.when(part, F.when(F.col("has_county"), F.col("in_counties")).otherwise(F.col("above")))))
        .otherwise(F.sum("above"))
        .alias("population"),
    )
