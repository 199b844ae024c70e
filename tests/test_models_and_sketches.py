"""Queries without one exact answer: sketches within their error bounds, models against
brute-force computations and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np

from casestar import reference_sql
from casestar.operators import models
from casestar.plans import jobs
from tests.conftest import data_root
from tests.frames import duck_rows


def _dir():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_place_estimates_are_close_and_small_counts_exact(spark):
    d = _dir()
    sql = reference_sql.with_views(
        """
        SELECT report_date, country, count(DISTINCT combined_key) AS n FROM standardized
        WHERE country IS NOT NULL AND report_date IS NOT NULL GROUP BY report_date, country
        UNION ALL
        SELECT report_date, NULL, count(DISTINCT combined_key) FROM standardized
        WHERE country IS NOT NULL AND report_date IS NOT NULL GROUP BY report_date
        """,
        reference_sql.core_views(),
    )
    _, rows = duck_rows(d, sql)
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = {(r.report_date, r.country): r.places_estimate for r in jobs.approx_distinct_places_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_fatality_percentiles_are_within_one_percent_of_rank(spark):
    d = _dir()
    sql = reference_sql.with_views(
        "SELECT date_trunc('month', report_date) AS m, case_fatality_ratio FROM clean WHERE case_fatality_ratio IS NOT NULL",
        reference_sql.core_views(),
    )
    _, rows = duck_rows(d, sql)
    by_month = defaultdict(list)
    for m, v in rows:
        by_month[m.date() if isinstance(m, dt.datetime) else m].append(v)
    out = jobs.approx_cfr_percentiles_by_month(spark, d).collect()
    assert {r.month for r in out} == set(by_month)
    for r in out:
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _isotonic_by_min_max(y):
    """Brute-force isotonic regression: fit_i = max over j <= i of min over k >= i of mean(y[j..k])."""
    n = len(y)
    return [max(min(sum(y[j : k + 1]) / (k - j + 1) for k in range(i, n)) for j in range(i + 1)) for i in range(n)]


def test_monotone_repair_matches_brute_force(spark):
    d = _dir()
    out = jobs.monotone_series_repair(spark, d).collect()
    series = defaultdict(list)
    for r in out:
        series[r.combined_key].append(r)
    checked = 0
    for key, rs in series.items():
        rs.sort(key=lambda r: r.report_date)
        y = [r.confirmed for r in rs]
        fitted = [r.fitted for r in rs]
        assert all(b >= a - 1e-9 for a, b in zip(fitted, fitted[1:]))
        for r in rs:
            assert r.changed == (abs(r.fitted - r.confirmed) > 1e-6)
        if any(b < a for a, b in zip(y, y[1:])) and len(y) <= 120 and checked < 5:
            assert np.allclose(fitted, _isotonic_by_min_max(y))
            checked += 1
        if all(b >= a for a, b in zip(y, y[1:])):
            assert fitted == [float(v) for v in y]
    assert checked > 0


def test_forecast_beats_or_ties_the_flat_mean_on_held_out_days(spark):
    d = _dir()
    daily = {(r.country, r.date): r.new_confirmed for r in jobs.daily_new_by_country(spark, d).collect()}
    pred = jobs.forecast_new_cases(spark, d).collect()
    countries = {r.country for r in pred}
    assert countries
    horizon = [dt.date(2021, 3, 1) + dt.timedelta(days=i) for i in range(31)]
    model_err, naive_err = [], []
    for c in countries:
        last_week = [daily.get((c, dt.date(2021, 2, 22) + dt.timedelta(days=i))) for i in range(7)]
        naive = float(np.mean([v for v in last_week if v is not None]))
        p = {r.date: r.predicted_new_confirmed for r in pred if r.country == c}
        assert set(p) == set(horizon) and min(p.values()) >= 0
        for day in horizon:
            actual = daily.get((c, day), 0)
            model_err.append(abs(p[day] - actual))
            naive_err.append(abs(naive - actual))
    assert np.mean(model_err) <= np.mean(naive_err) + 1e-9


def test_reproduction_number_matches_its_formula(spark):
    d = _dir()
    daily = jobs.daily_new_by_country(spark, d)
    out = models.reproduction_number_by_country(daily).collect()
    series = defaultdict(dict)
    for r in daily.collect():
        series[r.country][r.date] = r.new_confirmed
    w = models.serial_interval_weights()
    country = sorted(series)[0]
    cases = series[country]
    for r in [x for x in out if x.country == country]:
        lam = lambda day: sum(w[k - 1] * cases.get(day - dt.timedelta(days=k), 0) for k in range(1, len(w) + 1))
        days = [r.date - dt.timedelta(days=i) for i in range(7)]
        i_sum = sum(cases.get(x, 0) for x in days if x in cases)
        l_sum = sum(lam(x) for x in days if x in cases)
        assert math.isclose(r.infectiousness, lam(r.date), rel_tol=1e-9, abs_tol=1e-9)
        if l_sum > 0:
            assert math.isclose(r.rt, (1.0 + i_sum) / (0.2 + l_sum), rel_tol=1e-9)
        else:
            assert r.rt is None
