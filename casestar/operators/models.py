"""Statistical models over per-place and per-country series.

Each series is bounded by the number of report days, so the one per-group
Python step (the isotonic fit, through ``applyInPandas``) holds at most one
series in memory at a time.
"""

from __future__ import annotations

import datetime as dt
import math

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's per-group functions to the Python workers by value, so
# executors need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = "combined_key"


def isotonic_fit(values: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in squared error (pool adjacent violators)."""
    means: list[float] = []
    sizes: list[int] = []
    for v in values.astype(float):
        means.append(v)
        sizes.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            total = means[-2] * sizes[-2] + means[-1] * sizes[-1]
            size = sizes[-2] + sizes[-1]
            means[-2:] = [total / size]
            sizes[-2:] = [size]
    return np.repeat(np.array(means), np.array(sizes))


def _repair_place(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("report_date")
    fitted = isotonic_fit(pdf["confirmed"].to_numpy())
    return pd.DataFrame(
        {
            KEY: pdf[KEY].to_numpy(),
            "report_date": pdf["report_date"].to_numpy(),
            "confirmed": pdf["confirmed"].to_numpy(),
            "fitted": fitted,
            "changed": np.abs(fitted - pdf["confirmed"].to_numpy()) > 1e-6,
        }
    )


def monotone_series_repair(clean: DataFrame) -> DataFrame:
    """Fit each place's running case total with the closest non-decreasing series.

    Places whose series never decreases are passed through by Spark alone; only
    places with a downward step go to the per-place isotonic fit.
    """
    series = clean.filter(F.col("confirmed").isNotNull()).select(KEY, "report_date", "confirmed")
    w = Window.partitionBy(KEY).orderBy("report_date")
    flagged = series.withColumn("_down", F.max((F.col("confirmed") < F.lag("confirmed").over(w)).cast("int")).over(Window.partitionBy(KEY)))
    flagged = flagged.withColumn("_down", F.coalesce(F.col("_down"), F.lit(0)))
    monotone = flagged.filter(F.col("_down") == 0).select(
        KEY, "report_date", "confirmed", F.col("confirmed").cast("double").alias("fitted"), F.lit(False).alias("changed")
    )
    repaired = (
        flagged.filter(F.col("_down") == 1)
        .select(KEY, "report_date", "confirmed")
        .groupBy(KEY)
        .applyInPandas(
            _repair_place,
            schema=f"{KEY} string, report_date date, confirmed bigint, fitted double, changed boolean",
        )
    )
    return monotone.unionByName(repaired)


# Serial interval of the infection, as a gamma distribution with this mean and
# standard deviation in days, truncated at this many days.
SERIAL_INTERVAL_MEAN = 4.7
SERIAL_INTERVAL_SD = 2.9
SERIAL_INTERVAL_DAYS = 20


def serial_interval_weights(mean: float = SERIAL_INTERVAL_MEAN, sd: float = SERIAL_INTERVAL_SD, days: int = SERIAL_INTERVAL_DAYS) -> list[float]:
    """Discretized gamma weights w_1..w_days of the serial interval, summing to 1."""
    shape = (mean / sd) ** 2
    scale = sd**2 / mean
    dens = [
        math.exp((shape - 1) * math.log(k) - k / scale - math.lgamma(shape) - shape * math.log(scale))
        for k in range(1, days + 1)
    ]
    total = sum(dens)
    return [d / total for d in dens]


def reproduction_number_by_country(daily: DataFrame, window_days: int = 7, prior_shape: float = 1.0, prior_scale: float = 5.0) -> DataFrame:
    """Time-varying reproduction number per country from daily new cases.

    Infectiousness on day t is the sum of earlier cases weighted by the serial
    interval; R over the trailing ``window_days`` is the posterior mean of a
    Gamma(prior_shape, prior_scale) prior given those cases (Cori et al. 2013).
    Each row collects at most ``SERIAL_INTERVAL_DAYS`` earlier days through a
    bounded range frame, so everything stays in Spark expressions.
    """
    weights = serial_interval_weights()
    wlit = F.array(*[F.lit(w) for w in weights])
    day = F.unix_date("date")
    base = daily.select("country", "date", day.alias("_day"), F.col("new_confirmed").cast("double").alias("_cases"))
    back = Window.partitionBy("country").orderBy("_day").rangeBetween(-len(weights), -1)
    past = F.collect_list(F.struct("_day", "_cases")).over(back)
    lam = F.aggregate(
        past, F.lit(0.0),
        lambda acc, x: acc + F.element_at(wlit, (F.col("_day") - x["_day"]).cast("int")) * x["_cases"],
    )
    with_lambda = base.withColumn("_lambda", lam)
    trailing = Window.partitionBy("country").orderBy("_day").rangeBetween(-(window_days - 1), 0)
    sums = with_lambda.select(
        "country", "date", "_cases", "_lambda",
        F.sum("_cases").over(trailing).alias("_i"),
        F.sum("_lambda").over(trailing).alias("_l"),
    )
    rt = (F.lit(prior_shape) + F.col("_i")) / (F.lit(1.0 / prior_scale) + F.col("_l"))
    return sums.select(
        "country",
        "date",
        F.col("_cases").cast("bigint").alias("new_confirmed"),
        F.col("_lambda").alias("infectiousness"),
        F.when(F.col("_l") > 0, rt).alias("rt"),
    )


def forecast_new_cases(
    daily: DataFrame,
    train_end: dt.date = dt.date(2021, 2, 28),
    horizon_start: dt.date = dt.date(2021, 3, 1),
    horizon_end: dt.date = dt.date(2021, 3, 31),
    active_days: int = 7,
    window_days: int = 14,
) -> DataFrame:
    """Daily new-case forecasts per country over a horizon, from history up to ``train_end``.

    Countries with a row in the last ``active_days`` training days are forecast,
    each with the median of its daily new cases over the last ``window_days``
    training days, held flat.  The median is the constant that minimizes
    absolute error and ignores backlog spikes that inflate a mean; in backtests
    over earlier months it beat the recent mean every month.  One exact median
    over at most ``window_days`` values per country, then one row per country
    and horizon day; deterministic.
    """
    train = daily.filter(F.col("date") <= F.lit(train_end))
    recent = train.filter(F.col("date") > F.date_sub(F.lit(train_end), active_days)).select("country").distinct()
    window = train.filter(F.col("date") > F.date_sub(F.lit(train_end), window_days)).join(
        recent, "country", "left_semi"
    )
    level = window.groupBy("country").agg(
        F.median(F.col("new_confirmed").cast("double")).alias("predicted_new_confirmed")
    )
    days = F.explode(F.sequence(F.lit(horizon_start), F.lit(horizon_end))).alias("date")
    return level.select(
        "country", days, F.greatest(F.col("predicted_new_confirmed"), F.lit(0.0)).alias("predicted_new_confirmed")
    )
