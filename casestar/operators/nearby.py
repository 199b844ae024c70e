"""New cases in the surroundings of every place, whatever area it belongs to."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
_AXES = ("x", "y", "z")


def nearby_incidence(fact: DataFrame, locations: DataFrame, dates: DataFrame, places: DataFrame, radius_km: float = 250.0) -> DataFrame:
    """The past week's new cases per 100,000 residents within ``radius_km`` of every place.

    Places are points on a sphere, cut into cubes as wide as the radius, so that neighbours
    lie in the same or an adjoining cube and meet in an equi-join; the 180th meridian and the
    poles need no care.  Places at the same coordinates are summed up before.  Only places
    below country level with a real position and residents take part.
    """
    residents = places.groupBy("combined_key").agg(F.min_by(F.struct("population"), "uid").alias("p")).select("combined_key", "p.population")
    last = F.broadcast(dates.agg(F.max("date").alias("_last")))
    week = F.broadcast(dates.join(last, F.date_diff("_last", "date") < 7).select("datekey"))
    recent = fact.join(week, "datekey").groupBy("combined_key").agg(F.sum("new_confirmed").alias("new_confirmed"))
    located = locations.filter(
        "(admin2 IS NOT NULL OR state IS NOT NULL) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
        " AND NOT (latitude = 0 AND longitude = 0)"
    )
    located = located.join(residents.filter("population > 0"), "combined_key").join(recent, "combined_key", "left")

    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = located.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("places"), F.sum("population").alias("population"), F.sum(F.coalesce("new_confirmed", F.lit(0))).alias("new_confirmed")
    ).select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    # The straight line between two points that far apart, on a sphere of radius 1.
    reach = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2)
    cube = lambda axis: F.floor(F.col(axis) / max(reach, 1e-9))
    around = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    asked = points.select("latitude", "longitude", *_AXES, *(cube(a).alias(f"c{a}") for a in _AXES))
    for axis in _AXES:
        asked = asked.withColumn("_step", F.explode(around)).withColumn(f"c{axis}", F.col(f"c{axis}") + F.col("_step")).drop("_step")
    others = points.select(
        *(F.col(a).alias(f"_{a}") for a in _AXES), "places", "population", "new_confirmed", *(cube(a).alias(f"c{a}") for a in _AXES)
    )
    apart = sum((F.col(a) - F.col(f"_{a}")) * (F.col(a) - F.col(f"_{a}")) for a in _AXES)
    near = asked.join(others, [f"c{a}" for a in _AXES]).filter(apart <= reach * reach)
    summed = near.groupBy("latitude", "longitude").agg(*(F.sum(c).cast("bigint").alias(c) for c in ("places", "population", "new_confirmed")))
    return located.select("combined_key", "latitude", "longitude").join(summed, ["latitude", "longitude"]).select(
        "combined_key", "places", "population", "new_confirmed",
        (F.col("new_confirmed") / F.col("population") * 100000).alias("per_100k"),
    )
