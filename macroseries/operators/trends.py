"""When the trend of a series changed.

A series is reduced to months and split into runs with a straight line each.
The best split into any number of runs comes from dynamic programming over the
errors of all possible lines; how many runs it takes is decided by an
information criterion, so a further change must pay for itself.  Months are
found by one aggregate over (series, month); only these, a few hundred per
series, are gathered for the split.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macroseries.operators.forecast import ORIGIN, forecast_drift, forecast_trend

LEAST_MONTHS = 24
LEAST_RUN_MONTHS = 12
LEAST_RUN_SHARE = 0.15
#: Mean squared errors below this count as none.
NO_ERROR = 1e-9
TIE = 1e-9
#: Below this, observations times the share of a distance lost in a step can't be told from a
#: random walk (the coefficient test of Dickey and Fuller with a trend, at 5%).
WANDERS = 21.0


def line_errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sum of squared errors of the least-squares line through points i to j - 1, for all i < j.

    Points are added one at a time to the lines of all earlier starts; each adds
    the square of its distance to the line so far, shortened by its own pull.
    """
    n = len(x)
    errors = np.zeros((n, n + 1))
    count, mx, my, sxx, sxy = (np.zeros(n) for _ in range(5))
    for j in range(n):
        s = slice(0, j + 1)
        dx, dy = x[j] - mx[s], y[j] - my[s]
        fitted = sxx[s] > 0
        off = np.where(fitted, dy - np.divide(sxy[s], sxx[s], out=np.zeros(j + 1), where=fitted) * dx, 0.0)
        pull = 1 + 1 / np.maximum(count[s], 1) + np.divide(dx * dx, sxx[s], out=np.zeros(j + 1), where=fitted)
        errors[s, j + 1] = errors[s, j] + off * off / pull
        share = count[s] / (count[s] + 1)
        sxx[s] += dx * dx * share
        sxy[s] += dx * dy * share
        count[s] += 1
        mx[s] += dx / count[s]
        my[s] += dy / count[s]
    return errors


def split_trend(x: np.ndarray, y: np.ndarray) -> list[int]:
    """Where the runs of the best split begin, with the number of points at the end.

    Among equally good splits the one with fewer runs, then with earlier breaks, is taken.
    """
    n = len(x)
    least = max(LEAST_RUN_MONTHS, math.ceil(LEAST_RUN_SHARE * n - TIE))
    errors = line_errors(x, y)
    rest = np.full(n + 1, np.inf)  # the smallest error of the points from i on, in k runs
    rest[: n - least + 1] = errors[: n - least + 1, n]
    tables, costs = [rest], []
    for k in range(1, n // least + 1):
        costs.append(n * math.log(max(tables[-1][0] / n, NO_ERROR)) + 3 * k * math.log(n))
        rest = np.full(n + 1, np.inf)
        for i in range(n - (k + 1) * least + 1):
            rest[i] = (errors[i, i + least : n + 1] + tables[-1][i + least :]).min()
        tables.append(rest)
    runs = next(k for k, cost in enumerate(costs, 1) if cost <= min(costs) + TIE)
    at, breaks = 0, [0]
    for k in range(runs - 1, 0, -1):
        total = errors[at, at + least : n + 1] + tables[k - 1][at + least :]
        at += least + int(np.flatnonzero(total <= total.min() + TIE)[0])
        breaks.append(at)
    return [*breaks, n]


def trend_runs(knots: DataFrame) -> DataFrame:
    """The runs of months in which each series keeps one trend.

    Takes one usable value per (series_id, date).  Columns: series_id, segment
    (from 1), first_month, last_month, n_months, and start_value and end_value,
    the run's line in these two months.  A series with fewer than
    ``LEAST_MONTHS`` months has no runs.
    """
    month = F.trunc("date", "month")
    months = knots.groupBy("series_id", month.alias("month")).agg(F.avg("value").alias("value"))
    months = months.withColumn("at", (F.year("month") * 12 + F.month("month")).cast("double"))

    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        rows, out = rows.sort_values("at"), []
        if len(rows) >= LEAST_MONTHS:
            x, y, month = (rows[c].to_numpy() for c in ("at", "value", "month"))
            breaks = split_trend(x, y)
            for k, (a, b) in enumerate(zip(breaks, breaks[1:]), 1):
                dx, mean = x[a:b] - x[a:b].mean(), y[a:b].mean()
                slope = (dx * (y[a:b] - mean)).sum() / (dx * dx).sum()
                out.append((rows["series_id"].iloc[0], k, month[a], month[b - 1], b - a, mean + slope * dx[0], mean + slope * dx[-1]))
        return pd.DataFrame(out, columns=["series_id", "segment", "first_month", "last_month", "n_months", "start_value", "end_value"])

    return months.groupBy("series_id").applyInPandas(
        runs, "series_id string, segment int, first_month date, last_month date, n_months int, start_value double, end_value double")


def forecast_last_run(knots: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecasts along the line of each series' last trend run.

    The line is fitted to the knots of the run.  How far the last knot lies off
    it fades with the days ahead, as fast as such distances faded within the
    run: at once if they were noise, not at all if the series wanders.  Series
    without runs are left out.  Columns: series_id, date, horizon, value.
    """
    since = trend_runs(knots).groupBy("series_id").agg(F.max("first_month").alias("_since"))
    day = F.datediff("date", F.lit(ORIGIN).cast("date"))
    own = knots.join(since, "series_id").where(F.col("date") >= F.col("_since")).select("series_id", "date", "value", day.alias("_t"))
    lines = own.groupBy("series_id").agg(F.regr_slope("value", "_t").alias("_b"), F.regr_intercept("value", "_t").alias("_a"))
    order = Window.partitionBy("series_id").orderBy("_t")
    off = own.join(lines, "series_id").withColumn("_off", F.col("value") - F.col("_a") - F.col("_b") * F.col("_t"))
    off = off.withColumns({"_was": F.lag("_off").over(order), "_gap": F.col("_t") - F.lag("_t").over(order)})
    fits = off.groupBy("series_id", "_a", "_b").agg(
        F.count("_was").alias("_n"), F.max("date").alias("_last"), F.max("_t").alias("_end"), F.max_by("_off", "_t").alias("_off"), F.avg("_gap").alias("_gap"),
        F.try_divide(F.sum(F.col("_off") * F.col("_was")), F.sum(F.col("_was") * F.col("_was"))).alias("_stays"))
    ahead = fits.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    stays = F.greatest(F.coalesce("_stays", F.lit(0.0)), F.lit(0.0))
    stays = F.when(F.col("_n") * (1 - stays) < WANDERS, 1.0).otherwise(stays)
    value = F.col("_a") + F.col("_b") * (F.col("_end") + F.col("horizon")) + F.col("_off") * F.pow(stays, F.col("horizon") / F.col("_gap"))
    return ahead.select("series_id", F.date_add("_last", F.col("horizon")).alias("date"), "horizon", value.alias("value"))


def rolling_errors(knots: DataFrame, starts: int = 4, step_months: int = 3, horizon: int = 30) -> DataFrame:
    """How well three forecasts would have done lately.

    Each series is forecast ``starts`` times from what lies before the start of
    a month, the last time from its last month and ``step_months`` earlier each
    time before.  The forecasts are held against the knots that followed.
    Columns: series_id, n_checked (knots) and the mean of |forecast - value| /
    |value| for the last trend run (error_run), for one line through all
    (error_line) and for the recent drift (error_drift).
    """
    ends = knots.groupBy("series_id").agg(F.trunc(F.max("date"), "month").alias("_end"))
    cut = ends.select("series_id", F.explode(F.array(*[F.add_months("_end", -k * step_months) for k in range(starts)])).alias("_start"))
    past = knots.join(cut, "series_id").where(F.col("date") < F.col("_start"))
    past = past.select(F.concat_ws("@", "series_id", "_start").alias("series_id"), "date", "value")
    models = {"error_run": forecast_last_run(past, horizon), "error_line": forecast_trend(past, horizon), "error_drift": forecast_drift(past, horizon, min_knots=2)}
    found = None
    for name, forecast in models.items():
        own = forecast.select("series_id", "date", F.lit(name).alias("_model"), F.col("value").alias("_forecast"))
        found = own if found is None else found.unionByName(own)
    series = F.regexp_extract("series_id", "(?s)^(.*)@", 1)
    checked = found.groupBy("series_id", "date").pivot("_model", list(models)).agg(F.first("_forecast")).dropna()
    checked = checked.withColumn("series_id", series).join(knots, ["series_id", "date"])
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("value")) / F.abs("value")).alias(name)
    return checked.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_checked"), *map(error, models))
