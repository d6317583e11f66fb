"""Small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from macroseries.operators import calendar, feeds, fx, indicators

D = dt.date.fromisoformat
VALUES = "series_id string, date date, value double"
HISTORY = VALUES + ", vintage_date date, loaded_at timestamp_ntz"
RAW = "series_id string, fetch_id long, arrived_at timestamp_ntz, line_no int, date string, value string"
T1, T2, T3 = (dt.datetime(2024, 3, k) for k in (1, 2, 3))


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.fixture
def catalog(spark):
    kinds = [("M", "equity_index", "Daily, Close"), ("G", "gdp", "Quarterly"), ("B", "bond_yield", "Daily, Close"), ("P", "policy_rate", "Daily, Close"), ("U", "unemployment", "Monthly")]
    return spark.createDataFrame([(*k, "X") for k in kinds], "series_id string, kind string, frequency string, region string")


def test_rates_through_a_third_currency_and_back(spark):
    day = D("2024-01-02")
    quotes = [("p", "A", "B", 2.0), ("p", "B", "A", 0.4), ("p", "A", "C", 6.0), ("p", "C", "B", 0.25), ("p", "A", "D", 4.0), ("p", "D", "B", 0.75), ("q", "A", "B", 4.0)]
    latest = spark.createDataFrame([(p, a, b, day, r) for p, a, b, r in quotes], "provider string, base string, quote string, last_update date, rate double")
    assert rows(fx.cross_rates(latest)) == [("p", day, "A", "B", 2.0, 2, 1.5, 3.0)]
    (check,) = rows(fx.inverse_check(latest))
    assert check == ("p", day, "A", "B", 0.8, pytest.approx(0.2))
    assert ("AB", day, 3.0, 2) in rows(fx.rate_series(latest)) and len(rows(fx.rate_series(latest))) == 6


def test_gaps_and_coverage(spark, catalog):
    # 2024-01-05 is a Friday.
    dates = {"M": ["2024-01-05", "2024-01-08", "2024-01-11", "2024-01-13", "2024-01-16"], "U": ["2024-01-01", "2024-03-01", "2024-03-15"], "G": ["2023-10-01", "2024-07-01"]}
    knots = spark.createDataFrame([(s, D(d), 1.0) for s, own in dates.items() for d in own], VALUES)
    assert set(rows(calendar.weekday_gaps(knots.where("series_id = 'M'")))) == {("M", D("2024-01-09"), D("2024-01-10"), 2), ("M", D("2024-01-12"), D("2024-01-15"), 2)}
    found = {r[0]: r[1:] for r in rows(calendar.coverage(catalog, knots))}
    assert found["M"] == (D("2024-01-05"), D("2024-01-16"), 5, 8, 4)
    assert found["U"] == (D("2024-01-01"), D("2024-03-15"), 3, 3, 1)
    assert found["G"] == (D("2023-10-01"), D("2024-07-01"), 2, 4, 2)
    assert found["B"] == (None, None, 0, 0, 0)


def test_dates_off_the_calendar(spark, catalog):
    lines = [("M", "2024-01-05"), ("M", "2024-01-06"), ("U", "2024-02-01"), ("U", "2024-02-29"), ("G", "2024-04-01"), ("G", "2024-05-01"), ("G", "2024-02-30")]
    raw = spark.createDataFrame([(s, 1, T1, k, d, "1") for k, (s, d) in enumerate(lines)], RAW)
    assert {(r.line_no, r.series_id) for r in feeds.nonconforming_dates(raw, catalog).collect()} == {(1, "M"), (3, "U"), (5, "G")}


def test_indicators_of_a_region(spark, catalog):
    values = [("G", "2023-01-01", 100.0), ("G", "2023-10-01", 110.0), ("G", "2024-01-01", 121.0), ("M", "2024-01-02", 200.0), ("M", "2024-03-29", 284.0), ("M", "2024-04-01", 999.0),
              ("B", "2024-01-02", 4.5), ("B", "2024-01-03", 4.0), ("P", "2024-01-02", 5.25)]
    knots = spark.createDataFrame([(s, D(d), v) for s, d, v in values], VALUES)
    growth = {r.date: (r.qoq, r.qoq_annualized, r.yoy) for r in indicators.gdp_growth(knots, catalog).collect()}
    assert growth[D("2024-01-01")] == pytest.approx((0.1, 0.4641, 0.21)) and growth[D("2023-10-01")] == (None, None, None)
    assert rows(indicators.yield_policy_spread(knots, catalog)) == [("X", D("2024-01-02"), 4.5, 5.25, -0.75)]
    assert rows(indicators.quarterly_ratio(knots, catalog)) == [("X", D("2024-01-01"), 242.0, 2, 121.0, 2.0)]


def test_the_figure_known_on_a_day(spark, catalog):
    published = [("2023-07-01", 50.0, "2023-11-01"), ("2023-10-01", 80.0, "2024-02-01"), ("2023-07-01", 60.0, "2024-02-10"), ("2023-10-01", 0.0, "2024-02-11")]
    history = spark.createDataFrame([("G", D(d), v, D(k), T1) for d, v, k in published], HISTORY)
    market = spark.createDataFrame([("M", D(d), 240.0) for d in ("2023-10-31", "2024-01-31", "2024-02-01", "2024-02-12")], VALUES)
    found = [r[1:] for r in rows(indicators.point_in_time_ratio(market, history, catalog))]
    assert found == [(D("2024-01-31"), 240.0, D("2023-07-01"), 50.0, 4.8), (D("2024-02-01"), 240.0, D("2023-10-01"), 80.0, 3.0), (D("2024-02-12"), 240.0, D("2023-10-01"), 80.0, 3.0)]


def test_each_file_against_the_one_before(spark):
    # Made-up rows: repeated lines, unreadable text, no series, and a file whose last line came after the next file.
    lines = [("a", 1, T1, 1, "2024-01-01", "1"), ("a", 1, T1, 2, "2024-01-02", "2"), ("a", 1, T1, 2, "2024-01-02", "2"), ("a", 1, T1, 3, "2024-01-03", "."), ("a", 1, T1, 4, "no date", "4"),
             ("a", 3, T1, 1, "2024-01-02", "2.0"), ("a", 3, T3, 2, "2024-01-03", None), ("a", 3, T1, 3, "2024-01-04", "7"),
             ("a", 2, T2, 1, "2024-01-02", "5"), ("a", 2, T2, 2, "2024-01-02", "2"), ("a", 2, T2, 3, "2024-01-03", "3"), ("a", 2, T2, 3, "2024-01-03", "x"),
             ("b", 1, T1, 1, None, "1"), (None, 1, T1, 1, "2024-01-01", "1"), (None, 2, T1, 1, "2024-01-01", "1")]
    assert rows(feeds.snapshot_changes(spark.createDataFrame(lines, RAW))) == [
        (1, "a", None, 3, 0, 0, 0), (1, "b", None, 0, 0, 0, 0), (1, None, None, 0, 0, 0, 0),
        (2, "a", 1, 0, 1, 1, 1), (2, None, 1, 0, 0, 0, 0), (3, "a", 2, 1, 0, 1, 1)]


def test_history_against_the_latest_file(spark):
    lines = [(1, T1, 1, "2024-01-01", "7"), (2, T2, 1, "2024-01-02", "1"), (2, T2, 2, "2024-01-03", "2"), (2, T2, 3, "2024-01-04", "."), (2, T2, 4, "2024-01-06", "5")]
    raw = spark.createDataFrame([("a", *x) for x in lines], RAW)
    held = [("2024-01-01", 7.0), ("2024-01-02", 1.0), ("2024-01-03", 9.0), ("2024-01-04", 0.0), ("2024-01-05", 4.0)]
    history = spark.createDataFrame([("a", D(d), v, None, T1) for d, v in held], HISTORY)
    assert rows(feeds.reconcile(raw, history)) == [("a", D("2024-01-03"), "revised", 2.0, 9.0), ("a", D("2024-01-05"), "withdrawn", None, 4.0), ("a", D("2024-01-06"), "not_loaded", 5.0, None)]


@pytest.mark.parametrize("buckets", [1, feeds.FILE_BUCKETS])
def test_rows_of_the_latest_file(spark, monkeypatch, buckets):
    monkeypatch.setattr(feeds, "FILE_BUCKETS", buckets)
    # Made-up rows: a file whose lines came at different times, one with a repeated line, and rows without a series or file.
    lines = [("a", 1, T2, 1, "2024-01-01", "1"), ("a", 2, T1, 1, "2024-01-01", "2"), ("a", 2, T3, 2, None, None), ("b", 1, T1, 1, "x", "1"), ("b", 2, T1, 1, "x", "1"), ("b", 2, T1, 1, "x", "1"),
             (None, 1, T1, 1, "2024-01-01", "1"), ("c", None, T1, 1, "2024-01-01", "1")]
    latest = feeds.latest_snapshot_rows(spark.createDataFrame(lines, RAW))
    assert latest.columns == [c.split()[0] for c in RAW.split(", ")] and rows(latest) == sorted([lines[1], lines[2], lines[4], lines[5]], key=str)
