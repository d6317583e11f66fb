"""Trend changes and daily values of quarterly figures on worked and brute-force cases."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from macroseries.operators.quarters import daily_with_quarter_means
from macroseries.operators.trends import forecast_last_run, line_errors, rolling_errors, split_trend, trend_runs


def fitted(x, y):
    slope, start = np.polyfit(x - x[0], y, 1)
    return slope, start, ((y - start - slope * (x - x[0])) ** 2).sum()


def best_split(x, y):
    """Every split tried."""
    n, found = len(x), []
    least = max(12, math.ceil(0.15 * n))
    for k in range(1, n // least + 1):
        splits = [(0, *b, n) for b in itertools.combinations(range(least, n - least + 1), k - 1)]
        splits = [s for s in splits if min(np.diff(s)) >= least]
        e, s = min((sum(fitted(x[a:b], y[a:b])[2] for a, b in zip(s, s[1:])), s) for s in splits)
        found.append((n * math.log(max(e / n, 1e-9)) + 3 * k * math.log(n), s))
    return list(min(found)[1])


def test_the_best_of_all_splits():
    rng = np.random.default_rng(1)
    for n in (24, 36, 41, 60):
        x = np.sort(rng.choice(np.arange(2 * n), n, replace=False)).astype(float)
        y = np.where(x < x[n // 2], x, 3 * x[n // 2] - 2 * x) + rng.normal(0, rng.choice([0.1, 5]), n)
        assert split_trend(x, y) == best_split(x, y)
        errors = line_errors(x + 24000, y + 1e6)
        assert errors[3, 20] == pytest.approx(fitted(x[3:20], y[3:20])[2], rel=1e-6)


def test_planted_breaks_are_found_exactly(spark):
    months = [dt.date(2000 + k // 12, k % 12 + 1, 1) for k in range(100)]
    value = lambda k: 10.0 + k if k < 40 else (200.0 - 3 * k if k < 75 else 5.0)
    rows = [("a", m + dt.timedelta(days=d), value(k) + s) for k, m in enumerate(months) for d, s in ((0, -1.0), (9, 1.0))]
    rows += [("flat", m, 7.0) for m in months[:24]] + [("short", m, 7.0) for m in months[:23]]
    found = sorted(map(tuple, trend_runs(spark.createDataFrame(rows, "series_id string, date date, value double")).collect()))
    want = [("a", 1, months[0], months[39], 40, 10.0, 49.0), ("a", 2, months[40], months[74], 35, 80.0, -22.0), ("a", 3, months[75], months[99], 25, 5.0, 5.0), ("flat", 1, months[0], months[23], 24, 7.0, 7.0)]
    assert [r[:5] for r in found] == [r[:5] for r in want]
    assert np.allclose([r[5:] for r in found], [r[5:] for r in want])


def broken_line(k):
    """Up by 2 a day for two years, then down by 1 a day."""
    return 100.0 + 2 * k if k < 730 else 1560.0 - (k - 730)


def test_forecast_goes_on_with_the_last_trend(spark):
    first = dt.date(2020, 1, 1)  # a run begins on the first of January 2022, day 731
    rows = [("line", first + dt.timedelta(days=k), broken_line(k)) for k in range(1400)]
    rows += [("noise", d, v + (-1) ** k) for k, (_, d, v) in enumerate(rows)] + [("short", first, 1.0)]
    knots = spark.createDataFrame(rows, "series_id string, date date, value double")
    found = forecast_last_run(knots, 5).collect()
    assert {(r.series_id, r.horizon, r.date) for r in found} == {(s, h, first + dt.timedelta(days=1399 + h)) for s in ("line", "noise") for h in range(1, 6)}
    for r in found:
        assert r.value == pytest.approx(broken_line(1399 + r.horizon), abs=1e-6 if r.series_id == "line" else 0.02)
    errors = {r.series_id: r for r in rolling_errors(knots, starts=3, step_months=1).collect()}
    assert set(errors) == {"line", "noise"}
    assert errors["line"].error_run < 1e-6 < 0.1 < errors["line"].error_line
    assert errors["line"].n_checked == 3 * 30  # August, September and October, 30 days ahead each


def smoothest(starts, figures):
    """All days at once, from the equations of the constrained minimum."""
    ends = [dt.date(s.year + (s.month == 10), (s.month + 2) % 12 + 1, 1) for s in starts]
    n = (ends[-1] - starts[0]).days
    steps, means = np.diff(np.eye(n), axis=0), np.zeros((len(starts), n))
    for k, (s, e) in enumerate(zip(starts, ends)):
        means[k, (s - starts[0]).days : (e - starts[0]).days] = 1 / (e - s).days
    system = np.block([[2 * steps.T @ steps, means.T], [means, np.zeros((len(starts), len(starts)))]])
    return np.linalg.solve(system, np.concatenate([np.zeros(n), figures]))[:n]


def test_quarter_means_with_the_least_change(spark):
    q = [dt.date(y, m, 1) for y in (2019, 2020, 2021) for m in (1, 4, 7, 10)]
    series = {"all": (q, [5.0, 7, 6, 9, 20, 1, 1, 4, 4, 4, 8, 2]), "gaps": ([q[0], q[3], q[4], q[9]], [1.0, 5, 4, 30]), "one": ([q[2]], [3.5]), "same": (q[:5], [2.5] * 5)}
    rows = [(s, d, float(v)) for s, (dates, values) in series.items() for d, v in zip(dates, values)] + [("all", dt.date(2019, 2, 1), 99.0), ("none", dt.date(2019, 1, 2), 1.0)]
    found = daily_with_quarter_means(spark.createDataFrame(rows, "series_id string, date date, value double")).orderBy("date").collect()
    assert {r.series_id for r in found} == set(series)
    for s, (dates, values) in series.items():
        own = [r for r in found if r.series_id == s]
        assert [r.date for r in own] == [dates[0] + dt.timedelta(days=k) for k in range(len(own))]
        assert np.allclose([r.value for r in own], smoothest(dates, values), atol=1e-7)
    assert {r.value for r in found if r.series_id in ("one", "same")} == {3.5, 2.5}
