"""Interpolation, imputation, indicators and forecasts on worked examples,
and the spline-based jobs against a dense NumPy solve on real tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from macroseries.operators import calendar as cal
from macroseries.operators import forecast as fc
from macroseries.operators import indicators as ind
from macroseries.operators import interpolate as ip
from macroseries.operators.current import knots as knots_of
from macroseries.sources.tables import read_table

D0 = dt.date(2021, 1, 1)


def _knots(spark, points, series="S"):
    rows = [(series, D0 + dt.timedelta(days=d), float(v)) for d, v in points]
    return spark.createDataFrame(rows, "series_id string, date date, value double")


def _by_day(df, series="S"):
    return {(r.date - D0).days: r.value for r in df.where(F.col("series_id") == series).collect()}


WORKED = [(0, 10), (4, 18), (8, 14), (12, 22)]


def test_linear_worked_values(spark):
    got = _by_day(ip.interp_linear(_knots(spark, WORKED)))
    assert len(got) == 13
    assert got[1] == 12 and got[2] == 14 and got[5] == 17 and got[6] == 16 and got[10] == 18
    assert got[0] == 10 and got[12] == 22


@pytest.mark.parametrize("k,expected", [(2, {1: 14, 2: 14, 5: 16, 6: 16, 10: 18}),
                                         (3, {1: 14, 2: 14, 5: 14, 6: 14, 10: 18})])
def test_knn_worked_values(spark, k, expected):
    got = _by_day(ip.interp_knn(_knots(spark, WORKED), k))
    for day, value in expected.items():
        assert got[day] == pytest.approx(value)


def test_spline_and_ensemble_worked_values(spark):
    spline = _by_day(ip.interp_spline(_knots(spark, WORKED)))
    for day, value in {1: 12.9375, 2: 15.5, 5: 17.375, 6: 16, 10: 16.5}.items():
        assert spline[day] == pytest.approx(value)
    ens = _by_day(ip.interp_ensemble(_knots(spark, WORKED)))
    for day, value in {1: 12.979167, 2: 14.5, 5: 16.791667, 6: 16, 10: 17.5}.items():
        assert ens[day] == pytest.approx(value, abs=1e-6)


@pytest.mark.parametrize("method", [ip.interp_linear, ip.interp_knn, ip.interp_spline, ip.interp_ensemble])
def test_edge_cases(spark, method):
    one = _by_day(method(_knots(spark, [(3, 5)])))
    assert one == {3: 5.0}
    two = _by_day(method(_knots(spark, [(0, 1), (4, 5)])))
    assert len(two) == 5 and two[0] == 1 and two[4] == 5
    if method is not ip.interp_knn:
        assert two[2] == pytest.approx(3.0)
    # Two series with different ranges do not affect each other.
    both = _knots(spark, WORKED).unionByName(_knots(spark, [(20, 1), (22, 3)], "T"))
    out = method(both)
    assert _by_day(out, "T") == pytest.approx({20: 1.0, 21: 2.0, 22: 3.0})
    assert len(_by_day(out, "S")) == 13
    assert method(_knots(spark, [])).count() == 0


def test_leap_day_is_a_day(spark):
    rows = [("S", dt.date(2024, 2, 28), 1.0), ("S", dt.date(2024, 3, 1), 3.0)]
    got = ip.interp_linear(spark.createDataFrame(rows, "series_id string, date date, value double"))
    assert {r.date: r.value for r in got.collect()}[dt.date(2024, 2, 29)] == pytest.approx(2.0)


def _dense_m(x, y):
    n = len(x)
    if n < 3:
        return np.zeros(n)
    a = np.zeros((n, n))
    r = np.zeros(n)
    a[0, 0] = a[-1, -1] = 1
    h = np.diff(x)
    for j in range(1, n - 1):
        a[j, j - 1], a[j, j], a[j, j + 1] = h[j - 1], 2 * (h[j - 1] + h[j]), h[j]
        r[j] = 6 * ((y[j + 1] - y[j]) / h[j] - (y[j] - y[j - 1]) / h[j - 1])
    return np.linalg.solve(a, r)


def _spline_at(x, y, m, xs):
    i = np.clip(np.searchsorted(x, xs, side="right") - 1, 0, len(x) - 2)
    h = x[i + 1] - x[i]
    a, b = x[i + 1] - xs, xs - x[i]
    return m[i] * a ** 3 / (6 * h) + m[i + 1] * b ** 3 / (6 * h) + (y[i] / h - m[i] * h / 6) * a \
        + (y[i + 1] / h - m[i + 1] * h / 6) * b


def _series_arrays(pdf):
    x = np.array([(d - dt.date(1970, 1, 1)).days for d in pdf["date"]], dtype=float)
    return x, pdf["value"].to_numpy(dtype=float)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spline_matches_dense_solve(spark, folder):
    knots = knots_of(read_table(spark, data_dir(folder), "observations"))
    got = ip.interp_spline(knots).toPandas()
    kp = knots.toPandas()
    for sid, grp in kp.groupby("series_id"):
        grp = grp.sort_values("date")
        x, y = _series_arrays(grp)
        days = got[got.series_id == sid].sort_values("date")
        xs, _ = _series_arrays(days)
        expected = _spline_at(x, y, _dense_m(x, y), xs) if len(x) > 1 else y
        assert np.allclose(days["value"].to_numpy(dtype=float), expected, rtol=1e-9, atol=1e-6), sid


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_holdout_matches_dense_refits(spark, folder):
    knots = knots_of(read_table(spark, data_dir(folder), "observations"))
    got = {(r.series_id, r.method): r for r in ip.holdout_errors(knots).collect()}
    kp = knots.toPandas()
    checked = 0
    for sid, grp in kp.groupby("series_id"):
        grp = grp.sort_values("date")
        x, y = _series_arrays(grp)
        if len(x) < 4:
            assert (sid, "spline") not in got
            continue
        errs = []
        for i in range(1, len(x) - 1):
            xr, yr = np.delete(x, i), np.delete(y, i)
            errs.append(_spline_at(xr, yr, _dense_m(xr, yr), np.array([x[i]]))[0] - y[i])
        errs = np.array(errs)
        row = got[(sid, "spline")]
        assert row.n == len(errs)
        assert row.mae == pytest.approx(np.mean(np.abs(errs)), rel=1e-7)
        assert row.rmse == pytest.approx(np.sqrt(np.mean(errs ** 2)), rel=1e-7)
        lin = np.array([y[i - 1] + (y[i + 1] - y[i - 1]) * (x[i] - x[i - 1]) / (x[i + 1] - x[i - 1]) - y[i]
                        for i in range(1, len(x) - 1)])
        assert got[(sid, "linear")].mae == pytest.approx(np.mean(np.abs(lin)), rel=1e-9)
        checked += 1
    assert checked > 0


def test_impute_mean_example(spark):
    rows = [("S", D0 + dt.timedelta(days=i), v) for i, v in enumerate([0.0, 2.0, 4.0, None])]
    rows.append(("E", D0, None))
    cur = spark.createDataFrame(rows, "series_id string, date date, value double")
    got = {(r.series_id, (r.date - D0).days): (r.value, r.imputed) for r in cal.impute_mean(cur).collect()}
    assert [got[("S", i)] for i in range(4)] == [(3.0, True), (2.0, False), (4.0, False), (3.0, True)]
    assert got[("E", 0)][0] is None


def test_trend_forecast_example(spark):
    got = fc.forecast_trend(_knots(spark, [(0, 1), (1, 3), (2, 5), (3, 7)]), horizon=2).collect()
    assert sorted((r.horizon, r.value) for r in got) == [(1, pytest.approx(9.0)), (2, pytest.approx(11.0))]
    assert fc.forecast_trend(_knots(spark, [(0, 1)])).count() == 0


def test_seasonal_forecast_matches_lstsq(spark):
    rng = np.random.default_rng(3)
    days = np.sort(rng.choice(np.arange(0, 1200), size=80, replace=False))
    values = 50 + 0.01 * days + 3 * np.sin(2 * np.pi * days / 365.25) + rng.normal(size=len(days))
    got = fc.forecast_seasonal(_knots(spark, list(zip(days.tolist(), values.tolist())))).toPandas()
    t = days.astype(float)
    cols = [np.ones_like(t), t]
    for j in (1, 2, 3):
        cols += [np.sin(2 * np.pi * j * t / 365.25), np.cos(2 * np.pi * j * t / 365.25)]
    coef = np.linalg.lstsq(np.column_stack(cols), values, rcond=None)[0]
    ft = t[-1] + np.arange(1, 31)
    fcols = [np.ones_like(ft), ft]
    for j in (1, 2, 3):
        fcols += [np.sin(2 * np.pi * j * ft / 365.25), np.cos(2 * np.pi * j * ft / 365.25)]
    expected = np.column_stack(fcols) @ coef
    got = got.sort_values("horizon")
    assert list(got["horizon"]) == list(range(1, 31))
    assert np.allclose(got["value"].to_numpy(), expected, rtol=1e-9)
    short = fc.forecast_seasonal(_knots(spark, [(d, 1.0 + d) for d in range(0, 700, 30)]))
    assert short.count() == 0


def test_ratio_zero_gdp_and_range(spark):
    catalog = spark.createDataFrame([("M", "equity_index", "R"), ("G", "gdp", "R")],
                                    "series_id string, kind string, region string")
    k = _knots(spark, [(0, 10), (1, 20), (5, 30)], "M").unionByName(_knots(spark, [(0, 2), (2, -2)], "G"))
    got = {(r.date - D0).days: r.ratio for r in ind.daily_ratio(k, catalog).collect()}
    # GDP crosses zero on day 1; day 5 is past the last GDP knot.
    assert got == {0: 5.0, 1: None}


def test_weighted_ensemble_and_api(spark):
    from macroseries import api

    k = _knots(spark, WORKED)
    equal = _by_day(api.interp_ensemble(k, weights=(1, 1, 1)))
    assert equal[1] == pytest.approx(12.979167, abs=1e-6)
    linear_only = _by_day(api.interp_ensemble(k, weights=(1, 0, 0)))
    assert linear_only[1] == pytest.approx(12.0)
    assert api.forecast(_knots(spark, [(0, 1), (1, 3), (2, 5), (3, 7)]), horizon=1).collect()[0].value \
        == pytest.approx(9.0)
    closes = api.downsample(k, "week", "close").collect()
    assert sum(1 for _ in closes) >= 2
