"""Seasonal adjustment by what it must leave alone, and round trips by trying all of them."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from macroseries.operators.fx import NO_GAIN, gaining_trip, gaining_trips
from macroseries.operators.seasons import seasonally_adjusted, yearly_pattern


@pytest.mark.parametrize("periods, years, missing", [(12, 8, 0), (12, 23, 9), (4, 8, 0), (4, 30, 5)])
def test_patterns_go_and_the_rest_stays(periods, years, missing):
    rng = np.random.default_rng(years)
    at = np.arange(3, 3 + periods * (years + (missing > 0) * 2))
    at = np.delete(at, rng.choice(np.arange(0, len(at), periods + 1), missing and 2, replace=False))
    y = 500 + np.cumsum(rng.normal(0, 3, len(at)))
    plain = y - yearly_pattern(at, y, periods)
    amounts = rng.normal(0, 40, periods)
    amounts -= amounts.mean()
    largest = np.abs(amounts).max()
    for share in (1.0, (at - at[0]) / (at[-1] - at[0])):
        changed = y + amounts[at % periods] * share
        assert np.abs(changed - yearly_pattern(at, changed, periods) - plain).max() < 0.001 * largest
    rising = 2.0 * at + 7
    assert np.abs(yearly_pattern(at, rising, periods)).max() < 0.001 * 2 * periods
    for k in range(3 * periods, len(at) - 3 * periods):
        raised = y.copy()
        raised[k] += 10
        assert (raised - yearly_pattern(at, raised, periods) - plain)[k] >= 5


def test_which_series_and_dates_are_adjusted(spark):
    catalog = spark.createDataFrame([("m", "Monthly"), ("q", "Quarterly"), ("d", "Daily, Close"), ("short", "Monthly")], "series_id string, frequency string")
    month = lambda k: dt.date(2000 + k // 12, k % 12 + 1, 1)
    rows = [("m", month(k), float(k % 12 == 11) * 12 + k) for k in range(96)] + [("q", month(k), 5.0) for k in range(96)]
    rows += [("d", month(k), 1.0) for k in range(96)] + [("short", month(k), 1.0) for k in range(95)] + [("m", dt.date(2001, 1, 2), 99.0)]
    found = seasonally_adjusted(spark.createDataFrame(rows, "series_id string, date date, value double"), catalog).collect()
    assert {s: sum(r.series_id == s for r in found) for s in ("m", "q", "d", "short")} == {"m": 96, "q": 32, "d": 0, "short": 0}
    by_date = [r.adjusted for r in sorted(found, key=lambda r: r.date) if r.series_id == "m"]
    assert np.allclose(np.diff(by_date)[:10], 1)  # the December peak is gone
    assert np.allclose([r.adjusted for r in found if r.series_id == "q"], 5)


def all_trips(rates):
    n = len(rates)
    for k in range(2, n + 1):
        for path in itertools.permutations(range(n), k):
            if path[0] == min(path):
                yield np.prod([rates[a, b] for a, b in zip(path, (*path[1:], path[0]))])


def test_trips_equal_trying_all():
    rng, outcomes = np.random.default_rng(3), set()
    for _ in range(150):
        n = rng.integers(2, 7)
        worth = rng.uniform(0.1, 90, n)
        rates = worth[:, None] / worth * rng.uniform(0.94, 1.02, (n, n)) * (rng.random((n, n)) < 0.7)
        np.fill_diagonal(rates, 0)
        trip = gaining_trip(rates)
        gains = any(p > NO_GAIN for p in all_trips(rates))
        outcomes.add(gains)
        assert (trip is not None) == gains
        if gains:
            assert trip[0] == trip[-1] and len(set(trip)) == len(trip) - 1 and rates[trip[:-1], trip[1:]].prod() > NO_GAIN
    assert outcomes == {True, False}


def test_days_with_a_gain(spark):
    day = dt.date(2024, 1, 1)
    rows = [("p", "A", "B", day, 2.0), ("p", "B", "C", day, 2.0), ("p", "C", "A", day, 0.26), ("p", "B", "A", day, 0.5), ("q", "A", "B", day, 2.0), ("q", "B", "A", day, 0.5), ("q", "B", "C", day, -1.0)]
    found = gaining_trips(spark.createDataFrame(rows, "provider string, base string, quote string, last_update date, rate double")).collect()
    assert [(r.provider, sorted(r.path[:-1]), round(r.product, 9)) for r in found] == [("p", ["A", "B", "C"], 1.04)]
