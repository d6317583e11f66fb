"""Bring series to calendar days: linear, nearest-knot, spline and ensemble.

Input is knots, one usable value per (series_id, date).  Every method emits
one row per calendar day from a series' first to its last knot, keeps knot
values unchanged and never extrapolates.  A knot and the gap to the next
knot form a segment; each segment explodes into its days, and the value of
a day is a column expression over the segment, so the day grid never
leaves the JVM.

Only the natural cubic spline needs a linear solve per series (a
tridiagonal system over its knots).  That solve runs in ``applyInPandas``
on the knots alone, which number at most one per calendar day of the
series, and returns one second derivative per knot; the days are then
evaluated by column expressions like the other methods.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _w():
    return Window.partitionBy("series_id").orderBy("date")


def _segments(knots: DataFrame, k: int = 0) -> DataFrame:
    """Knots with their successor; with ``k`` > 0 also the 2k knots around
    the segment as candidates for nearest-knot means."""
    seg = knots.withColumns({"_d1": F.lead("date").over(_w()), "_v1": F.lead("value").over(_w())})
    if k > 0:
        around = _w().rowsBetween(1 - k, k)
        seg = seg.withColumn("_cands", F.collect_list(F.struct("date", "value")).over(around))
    return seg


def _explode_days(seg: DataFrame, *extra: str) -> DataFrame:
    last_day = F.coalesce(F.date_sub("_d1", 1), F.col("date"))
    return seg.select(
        "series_id", F.col("date").alias("_d0"), F.col("value").alias("_v0"), "_d1", "_v1", *extra,
        F.explode(F.sequence("date", last_day)).alias("date"))


def _is_knot() -> Column:
    return F.col("date") == F.col("_d0")


def _linear() -> Column:
    return (F.col("_v0")
            + (F.col("_v1") - F.col("_v0")) * F.datediff("date", "_d0") / F.datediff("_d1", "_d0"))


def _knn(k: int) -> Column:
    """Mean of the k candidates nearest to the day; the earlier knot wins a tie."""
    ranked = F.array_sort(F.transform(
        "_cands", lambda c: F.struct(F.abs(F.datediff(c["date"], F.col("date"))).alias("dist"),
                                     c["date"].alias("date"), c["value"].alias("value"))))
    nearest = F.slice(ranked, 1, k)
    total = F.aggregate(nearest, F.lit(0.0), lambda acc, c: acc + c["value"])
    return total / F.size(nearest)


def _spline() -> Column:
    """Natural cubic spline on the segment, from both knots' second derivatives."""
    h = F.datediff("_d1", "_d0")
    a = F.datediff("_d1", "date")
    b = F.datediff("date", "_d0")
    m0, m1 = F.col("_m0"), F.col("_m1")
    return (m0 * a * a * a / (h * 6) + m1 * b * b * b / (h * 6)
            + (F.col("_v0") / h - m0 * h / 6) * a + (F.col("_v1") / h - m1 * h / 6) * b)


def interp_linear(knots: DataFrame) -> DataFrame:
    """Linear interpolation in days: v0 + (v1 - v0) * (d - d0) / (d1 - d0)."""
    days = _explode_days(_segments(knots))
    value = F.when(_is_knot(), F.col("_v0")).otherwise(_linear())
    return days.select("series_id", "date", value.alias("value"), _is_knot().alias("is_knot"))


def interp_knn(knots: DataFrame, k: int = 2) -> DataFrame:
    """Mean of the k knots nearest in days (all knots when fewer than k)."""
    days = _explode_days(_segments(knots, k), "_cands")
    value = F.when(_is_knot(), F.col("_v0")).otherwise(_knn(k))
    return days.select("series_id", "date", value.alias("value"), _is_knot().alias("is_knot"))


def natural_spline_m(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Second derivatives of the natural cubic spline through (x, y).

    Solves the tridiagonal system with the Thomas algorithm; two or fewer
    knots give zeros (a straight line).
    """
    n = len(x)
    m = np.zeros(n)
    if n < 3:
        return m
    h = np.diff(x).astype(float)
    slope = np.diff(y) / h
    rhs = 6.0 * np.diff(slope)
    diag = 2.0 * (h[:-1] + h[1:])
    lower = h[:-1].copy()
    upper = h[1:].copy()
    size = n - 2
    c = np.zeros(size)
    d = np.zeros(size)
    c[0] = upper[0] / diag[0]
    d[0] = rhs[0] / diag[0]
    for i in range(1, size):
        denom = diag[i] - lower[i] * c[i - 1]
        c[i] = upper[i] / denom
        d[i] = (rhs[i] - lower[i] * d[i - 1]) / denom
    inner = np.zeros(size)
    inner[-1] = d[-1]
    for i in range(size - 2, -1, -1):
        inner[i] = d[i] - c[i] * inner[i + 1]
    m[1:-1] = inner
    return m


_M_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()), T.StructField("_m", T.DoubleType()),
])


def _spline_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    x = pdf["_x"].to_numpy(dtype=float)
    y = pdf["value"].to_numpy(dtype=float)
    return pd.DataFrame({"series_id": pdf["series_id"].to_numpy(), "date": pdf["date"].to_numpy(),
                         "value": y, "_m": natural_spline_m(x, y)})


def spline_knots(knots: DataFrame) -> DataFrame:
    """Knots with the natural spline's second derivative ``_m`` at each."""
    with_x = knots.select("series_id", "date", "value",
                          F.datediff("date", F.lit("1970-01-01").cast("date")).alias("_x"))
    return with_x.groupBy("series_id").applyInPandas(_spline_group, _M_SCHEMA)


def interp_spline(knots: DataFrame) -> DataFrame:
    """Natural cubic spline in day number through all knots of each series."""
    seg = _segments(spline_knots(knots)).withColumns(
        {"_m0": F.col("_m"), "_m1": F.lead("_m").over(_w())})
    days = _explode_days(seg, "_m0", "_m1")
    value = F.when(_is_knot(), F.col("_v0")).otherwise(_spline())
    return days.select("series_id", "date", value.alias("value"), _is_knot().alias("is_knot"))


def interp_ensemble(knots: DataFrame, k: int = 2,
                    weights: tuple[float, float, float] | None = None) -> DataFrame:
    """Weighted mean of linear, nearest-knot (k) and spline values.

    ``weights`` are (linear, nearest-knot, spline); the default is equal
    weights, the plain mean of the three.
    """
    seg = _segments(spline_knots(knots), k).withColumns(
        {"_m0": F.col("_m"), "_m1": F.lead("_m").over(_w())})
    days = _explode_days(seg, "_cands", "_m0", "_m1")
    if weights is None:
        mixed = (_linear() + _knn(k) + _spline()) / 3
    else:
        wl, wk, ws = (float(w) for w in weights)
        mixed = (_linear() * wl + _knn(k) * wk + _spline() * ws) / (wl + wk + ws)
    value = F.when(_is_knot(), F.col("_v0")).otherwise(mixed)
    return days.select("series_id", "date", value.alias("value"), _is_knot().alias("is_knot"))


def _sweeps(x: np.ndarray, y: np.ndarray):
    """Forward and backward elimination terms of the natural spline system.

    Forward: M[j] = p[j] + q[j] * M[j+1] using rows 1..j only.  Backward:
    M[j] = u[j] + v[j] * M[j-1] using rows j..n-2 only.  Removing knot i
    leaves rows up to i-2 and from i+2 unchanged, so both sweeps serve
    every leave-one-out system at once.
    """
    n = len(x)
    h = np.diff(x)
    r = np.zeros(n)
    r[1:-1] = 6.0 * ((y[2:] - y[1:-1]) / h[1:] - (y[1:-1] - y[:-2]) / h[:-1])
    p, q, u, v = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    for j in range(1, n - 1):
        den = h[j - 1] * q[j - 1] + 2.0 * (h[j - 1] + h[j])
        p[j] = (r[j] - h[j - 1] * p[j - 1]) / den
        q[j] = -h[j] / den
    for j in range(n - 2, 0, -1):
        den = 2.0 * (h[j - 1] + h[j]) + h[j] * v[j + 1]
        u[j] = (r[j] - h[j] * u[j + 1]) / den
        v[j] = -h[j - 1] / den
    return h, p, q, u, v


def leave_one_out(x: np.ndarray, y: np.ndarray, k: int = 2) -> dict[str, np.ndarray]:
    """Estimates of every inner knot from all other knots, per method.

    Linear, nearest-knot mean (k, earlier knot wins ties), natural cubic
    spline (exact, through the sweeps of ``_sweeps``) and their mean.
    """
    n = len(x)
    if n < 3:
        return {method: np.zeros(0) for method in ("linear", "knn", "spline", "ensemble")}
    h, p, q, u, v = _sweeps(x, y)
    i = np.arange(1, n - 1)
    lo, hi = i - 1, i + 1
    hm, ra, rb = x[hi] - x[lo], x[hi] - x[i], x[i] - x[lo]
    slope = (y[hi] - y[lo]) / hm
    lin = y[lo] + slope * rb

    # The k nearest are among the k on either side; a stable sort lets the earlier win ties.
    near = i[:, None] + np.array([d for d in range(-k, k + 1) if d])
    inside = (near >= 0) & (near < n)
    near = np.clip(near, 0, n - 1)
    order = np.argsort(np.where(inside, np.abs(x[near] - x[i, None]), np.inf), axis=1, kind="stable")[:, :k]
    used = np.take_along_axis(inside, order, axis=1)
    knn = (np.take_along_axis(y[near], order, axis=1) * used).sum(axis=1) / used.sum(axis=1)

    # Rows of the reduced system at the two knots around the gap; an end knot has no curvature.
    left, right = lo > 0, hi < n - 1
    before, after = np.maximum(lo - 1, 0), np.minimum(hi + 1, n - 1)
    hl, hr = np.where(left, h[before], 1.0), np.where(right, h[np.minimum(hi, n - 2)], 1.0)
    a11 = np.where(left, hl * q[before] + 2.0 * (hl + hm), 1.0)
    a12 = np.where(left, hm, 0.0)
    b1 = np.where(left, 6.0 * (slope - (y[lo] - y[before]) / hl) - hl * p[before], 0.0)
    a22 = np.where(right, 2.0 * (hm + hr) + hr * v[after], 1.0)
    a21 = np.where(right, hm, 0.0)
    b2 = np.where(right, 6.0 * ((y[after] - y[hi]) / hr - slope) - hr * u[after], 0.0)
    det = a11 * a22 - a12 * a21
    m_lo, m_hi = (b1 * a22 - a12 * b2) / det, (a11 * b2 - a21 * b1) / det
    spl = (m_lo * ra ** 3 / (6 * hm) + m_hi * rb ** 3 / (6 * hm)
           + (y[lo] / hm - m_lo * hm / 6) * ra + (y[hi] / hm - m_hi * hm / 6) * rb)
    return {"linear": lin, "knn": knn, "spline": spl, "ensemble": (lin + knn + spl) / 3}


_HOLDOUT_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
])


def holdout_errors(knots: DataFrame, k: int = 2, min_knots: int = 4) -> DataFrame:
    """Hide each inner knot in turn and score how well each method recovers it.

    One row per series (with at least ``min_knots`` knots) and method:
    held-out knots ``n``, mean absolute error and root mean squared error.
    """
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        if len(pdf) < min_knots:
            return pd.DataFrame(columns=_HOLDOUT_SCHEMA.fieldNames())
        x = pdf["_x"].to_numpy(dtype=float)
        y = pdf["value"].to_numpy(dtype=float)
        actual = y[1:-1]
        rows = []
        for method, est in leave_one_out(x, y, k).items():
            err = est - actual
            rows.append((pdf["series_id"].iloc[0], method, len(err),
                         float(np.mean(np.abs(err))), float(np.sqrt(np.mean(err * err)))))
        return pd.DataFrame(rows, columns=_HOLDOUT_SCHEMA.fieldNames())

    with_x = knots.select("series_id", "date", "value",
                          F.datediff("date", F.lit("1970-01-01").cast("date")).alias("_x"))
    return with_x.groupBy("series_id").applyInPandas(score, _HOLDOUT_SCHEMA)
