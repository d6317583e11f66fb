"""Forecasts and forecast checks on knots (one usable value per series and date).

The trend model is ordinary least squares of value on the days passed.  Its fit is two built-in aggregates
(``regr_slope``, ``regr_intercept``) with partial aggregation, so a series
of any length is fitted without gathering it in one place.  The rolling
backtest uses running sums over the knots of a series.  The seasonal model
(trend plus yearly Fourier terms, a simplified form of the additive model
of Taylor and Letham, "Forecasting at Scale", 2018) needs a small
least-squares solve per series and runs in ``applyInPandas`` over that
series' knots, at most one per calendar day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR_DAYS = 365.25
#: The day from which trend fits count; near the data, so that intercepts stay small.
ORIGIN = "2010-01-01"


def _with_t(knots: DataFrame) -> DataFrame:
    first = F.min("date").over(Window.partitionBy("series_id"))
    return knots.withColumns({"_first": first, "_t": F.datediff("date", first).cast("double")})


def forecast_trend(knots: DataFrame, horizon: int = 30, min_knots: int = 2) -> DataFrame:
    """Least-squares line per series, ``horizon`` days past its last knot.

    Days count from one fixed date for all series, so the fit is a single
    aggregate.
    """
    origin = F.lit(ORIGIN).cast("date")
    t = F.datediff("date", origin).cast("double")
    fits = (knots.groupBy("series_id")
            .agg(F.regr_slope("value", t).alias("_b"), F.regr_intercept("value", t).alias("_a"),
                 F.max("date").alias("_last"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= min_knots))
    steps = fits.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    date = F.date_add("_last", F.col("horizon"))
    return steps.select("series_id", date.alias("date"), F.col("horizon").cast("int"),
                        (F.col("_a") + F.col("_b") * F.datediff(date, origin)).alias("value"))


def forecast_drift(knots: DataFrame, horizon: int = 30, min_knots: int = 60, half_life_days: float = 365.0,
                   z: float = 1.2816) -> DataFrame:
    """Forecasts from the last knot on, with the range that holds 80% of outcomes.

    The trend is the mean change a day, in which a change counts half for
    every ``half_life_days`` it lies before the last knot.  The spread around
    that trend grows with the square root of the days ahead; ``z`` is its
    multiple for the range.  Columns: series_id, date, horizon, value, lower, upper.
    """
    series = Window.partitionBy("series_id")
    before = series.orderBy("date")
    age = F.datediff(F.max("date").over(series), "date")
    steps = knots.select("series_id", "date", "value", F.pow(F.lit(0.5), age / F.lit(half_life_days)).alias("_w"),
                         (F.col("value") - F.lag("value").over(before)).alias("_dy"),
                         F.datediff("date", F.lag("date").over(before)).alias("_dt"))
    w, dy, dt = F.col("_w"), F.col("_dy"), F.col("_dt")
    fits = steps.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("date").alias("_last"), F.max_by("value", "date").alias("_level"),
        F.sum(F.when(dt.isNotNull(), w)).alias("_sw"), F.sum(w * dy).alias("_sy"), F.sum(w * dt).alias("_st"),
        F.sum(w * dy * dy / dt).alias("_syy")).where(F.col("_n") >= max(min_knots, 2))
    drift = F.col("_sy") / F.col("_st")
    # The weighted mean of (dy - drift * dt)^2 / dt, multiplied out.
    variance = (F.col("_syy") - drift * F.col("_sy")) / F.col("_sw")
    ahead = fits.select("series_id", "_last", "_level", drift.alias("_drift"), F.greatest(variance, F.lit(0.0)).alias("_var"),
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    value = F.col("_level") + F.col("_drift") * F.col("horizon")
    reach = F.lit(z) * F.sqrt(F.col("_var") * F.col("horizon"))
    return ahead.select("series_id", F.date_add("_last", F.col("horizon")).alias("date"), "horizon", value.alias("value"),
                        (value - reach).alias("lower"), (value + reach).alias("upper"))


def backtest_trend(knots: DataFrame, min_history: int = 10) -> DataFrame:
    """Rolling-origin errors of the trend model.

    Knot i (from ``min_history`` + 1 on) is predicted by a line fitted on
    knots 1..i-1.  Per series: predictions ``n``, mean absolute error
    ``mae`` and mean absolute percentage error ``mape`` (as a fraction).
    """
    w = Window.partitionBy("series_id").orderBy("date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    t, y = F.col("_t"), F.col("value")
    sums = _with_t(knots).withColumns({
        "_i": F.row_number().over(w),
        "_n": F.count(F.lit(1)).over(before).cast("double"),
        "_st": F.sum(t).over(before), "_sy": F.sum(y).over(before),
        "_stt": F.sum(t * t).over(before), "_sty": F.sum(t * y).over(before),
    }).where(F.col("_i") > min_history)
    n, st, sy, stt, sty = (F.col(c) for c in ("_n", "_st", "_sy", "_stt", "_sty"))
    b = (n * sty - st * sy) / (n * stt - st * st)
    a = (sy - b * st) / n
    err = a + b * t - y
    return (sums.withColumn("_err", err).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("_err")).alias("mae"),
        F.avg(F.abs("_err") / F.abs(y)).alias("mape")))


def _design(t: np.ndarray, orders: int) -> np.ndarray:
    cols = [np.ones_like(t), t]
    for j in range(1, orders + 1):
        angle = 2.0 * np.pi * j * t / YEAR_DAYS
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


_FORECAST_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("horizon", T.IntegerType()), T.StructField("value", T.DoubleType()),
])


def forecast_seasonal(knots: DataFrame, horizon: int = 30, orders: int = 3,
                      min_knots: int = 16, min_span_days: int = 730) -> DataFrame:
    """Trend plus ``orders`` yearly sine/cosine pairs, fitted by least squares.

    Only series with at least ``min_knots`` knots spanning at least
    ``min_span_days`` days are forecast.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        dates = pd.to_datetime(pdf["date"])
        first, last = dates.iloc[0], dates.iloc[-1]
        if len(pdf) < min_knots or (last - first).days < min_span_days:
            return pd.DataFrame(columns=_FORECAST_SCHEMA.fieldNames())
        t = (dates - first).dt.days.to_numpy(dtype=float)
        coef, *_ = np.linalg.lstsq(_design(t, orders), pdf["value"].to_numpy(dtype=float), rcond=None)
        steps = np.arange(1, horizon + 1)
        future_t = (last - first).days + steps.astype(float)
        return pd.DataFrame({
            "series_id": pdf["series_id"].iloc[0],
            "date": [(last + pd.Timedelta(days=int(h))).date() for h in steps],
            "horizon": steps.astype("int32"),
            "value": _design(future_t, orders) @ coef,
        })

    return knots.select("series_id", "date", "value").groupBy("series_id").applyInPandas(
        fit, _FORECAST_SCHEMA)
