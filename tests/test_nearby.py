"""Cases in the surroundings of places against comparing all places."""

from __future__ import annotations

import datetime as dt
import math

from casestar.operators.nearby import nearby_incidence


def test_surroundings_equal_comparing_all_places(spark):
    spots = [("A", 10.0, 179.9, 100), ("B", 10.0, -179.9, 200), ("C", 89.9, 0.0, 50), ("D", 89.9, 180.0, 70), ("E", 10.0, 179.9, 5), ("F", 40.0, 5.0, 9)]
    spots += [(f"p{i}", 45 + (i * 37 % 100) / 20, 7 + (i * 53 % 100) / 15, 10 + i) for i in range(60)]
    odd = [("zero", 0.0, 0.0, 5), ("far", 95.0, 0.0, 5), ("none", 1.0, 1.0, None), ("empty", 1.0, None, 5)]
    locations = spark.createDataFrame([(k, None, k, "X", a, o) for k, a, o, _ in spots + odd], "combined_key string, admin2 string, state string, country string, latitude double, longitude double")
    places = spark.createDataFrame([(i, k, n) for i, (k, _, _, n) in enumerate(spots + odd)] + [(999, "A", 1)], "uid bigint, combined_key string, population bigint")
    dates = spark.createDataFrame([(20200501 + i, dt.date(2020, 5, 1 + i)) for i in range(9)], "datekey int, date date")
    fact = spark.createDataFrame([(k, 20200501 + d, 1) for k, *_ in spots if k != "F" for d in range(9)], "combined_key string, datekey int, new_confirmed bigint")

    def km(a, b):
        (p, q), (r, s) = [(math.radians(x[1]), math.radians(x[2])) for x in (a, b)]
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    for radius in (0.5, 100.0, 250.0, 30_000.0):
        want = {}
        for a in spots:
            near = [b for b in spots if km(a, b) <= radius]
            want[a[0]] = (len(near), sum(b[3] for b in near), sum(7 for b in near if b[0] != "F"))
        got = {r.combined_key: (r.places, r.population, r.new_confirmed) for r in nearby_incidence(fact, locations, dates, places, radius).collect()}
        assert got == want
