"""Take the yearly pattern out of monthly and quarterly series.

The pattern of each year is found by a regression over the years around it,
repeated year by year, in which near years count more.  It separates a trend,
free to bend once a year, from an amount for each month that may grow or shrink
evenly; the amounts sum to zero over the year.  So a series without a pattern
stays as it is, and one whose pattern changes slowly loses it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Periods in a year by the catalog's name of the frequency.
PERIODS = {"Monthly": 12, "Quarterly": 4}
#: Values that each period of the year must have, in the whole series and in each regression.
LEAST_YEARS = 8


def yearly_pattern(at: np.ndarray, y: np.ndarray, periods: int) -> np.ndarray:
    """The pattern's amount in each value.

    ``at`` numbers the periods without gaps, from a first period of a year.
    Every period of the year must have ``LEAST_YEARS`` values.
    """
    year, season = at // periods, at % periods
    amounts = np.eye(periods)[:, :-1] - np.eye(periods)[:, -1:]  # the last amount balances the others
    out = np.empty(len(y))
    for now in np.unique(year):
        distance, reach = np.abs(year - now), 0
        while np.bincount(season[distance <= reach], minlength=periods).min() < LEAST_YEARS:
            reach += 1
        near = distance <= reach
        t = (at[near] - (now + 0.5) * periods) / periods
        weight = np.sqrt((1 - (distance[near] / (reach + 1)) ** 3) ** 3)
        bends = np.arange(np.floor(t.min()), np.ceil(t.max()) + 1)
        trend = np.maximum(0, 1 - np.abs(t[:, None] - bends))
        pattern = amounts[season[near]]
        design = np.hstack([pattern, pattern * t[:, None], trend])
        fit = np.linalg.lstsq(design * weight[:, None], (y[near] - y[near].mean()) * weight, rcond=None)[0]
        own = year[near] == now
        out[year == now] = design[own, : 2 * (periods - 1)] @ fit[: 2 * (periods - 1)]
    return out


def seasonally_adjusted(knots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly and quarterly series with and without their yearly pattern.

    Takes one usable value per (series_id, date).  Dates other than the first day
    of a month or quarter take no part, nor do series with too few years.
    Columns: series_id, date, value and adjusted.
    """
    periods = F.coalesce(*[F.when(F.col("frequency") == name, F.lit(n)) for name, n in PERIODS.items()])
    wanted = catalog.select("series_id", periods.alias("periods")).where("periods is not null")
    period = F.expr("(year(date) * 12 + month(date) - 1) div (12 div periods)")
    first_day = F.expr("dayofmonth(date) = 1 and (month(date) - 1) % (12 div periods) = 0")
    values = knots.join(wanted, "series_id").where(first_day).select("series_id", "date", "value", "periods", period.alias("at"))

    def adjust(rows: pd.DataFrame) -> pd.DataFrame:
        n, at, y = int(rows["periods"].iloc[0]), rows["at"].to_numpy(), rows["value"].to_numpy()
        if np.bincount(at % n, minlength=n).min() < LEAST_YEARS:
            rows, at, y = rows[:0], at[:0], y[:0]
        return rows[["series_id", "date", "value"]].assign(adjusted=y - yearly_pattern(at, y, n))

    return values.groupBy("series_id").applyInPandas(adjust, "series_id string, date date, value double, adjusted double")
