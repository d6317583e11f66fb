"""Gap filling against a dense solution and against the mean, on made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np

from macroseries.operators.calendar import impute_mean
from macroseries.operators.smoother import MOVEMENTS, fill_gaps, smoothed


def test_equals_the_conditional_mean():
    """The level given all observations, from the joint normal distribution."""
    rng = np.random.default_rng(2)
    t = np.cumsum(rng.integers(1, 5, 40)).astype(float)
    y = np.cumsum(rng.normal(0, 1, 40)) + rng.normal(0, 1, 40) + 20
    y[[0, 7, 8, 9, 30, 39]] = np.nan
    level, error = smoothed(t, y)
    seen = ~np.isnan(y)
    found = []
    for movement in MOVEMENTS:
        joint = 1e7 + movement * np.minimum.outer(t - t[0], t - t[0])
        weights = np.linalg.solve(joint[np.ix_(seen, seen)] + np.eye(seen.sum()), joint[seen])
        found.append(np.abs(y[seen][0] + weights.T @ (y[seen] - y[seen][0]) - level).max())
    assert min(found) < 1e-4 and (error > 0).all() and error[8] > error[20]


def test_hidden_values_are_recovered_better_than_by_the_mean(spark):
    rng = np.random.default_rng(3)
    rows, truth = [], {}
    for s in range(4):
        values = 100 + np.cumsum(rng.normal(0, 1, 300)) + rng.normal(0, s, 300)
        for k, v in enumerate(values):
            date = dt.date(2020, 1, 1) + dt.timedelta(days=k)
            hidden = rng.random() < 0.1
            if hidden:
                truth[f"s{s}", date] = v
            rows.append((f"s{s}", date, (0.0, None)[k % 2] if hidden else float(v), None, None))
    rows += [("none", dt.date(2020, 1, 1), None, None, None), ("one", dt.date(2020, 1, 1), 5.0, None, None), ("one", dt.date(2020, 1, 9), None, None, None)]
    history = spark.createDataFrame(rows, "series_id string, date date, value double, vintage_date date, loaded_at timestamp_ntz")
    found = {(r.series_id, r.date): r for r in fill_gaps(history).collect()}
    assert len(found) == len(rows) and {k for k, r in found.items() if r.filled and k[0][0] == "s"} == set(truth)
    assert found["none", dt.date(2020, 1, 1)].value is None and abs(found["one", dt.date(2020, 1, 9)].value - 5) < 1e-6
    means = {(r.series_id, r.date): r.value for r in impute_mean(history.select("series_id", "date", "value")).collect()}
    miss = lambda values: np.mean([abs(values[k] - v) for k, v in truth.items()])
    assert miss({k: r.value for k, r in found.items()}) < 0.5 * miss(means)
    assert np.mean([abs(found[k].value - v) < 3 * found[k].error + 10 for k, v in truth.items()]) > 0.95
