"""From download to history, with feeds served as files.  All feeds, series and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from macroseries.functions.parse import csv_fields
from macroseries.operators.current import current_values
from macroseries.operators.forecast import forecast_drift
from macroseries.operators.indicators import recessions
from macroseries.plans import daily
from macroseries.plans.tables import create_table, table_append
from macroseries.session import run_folder
from macroseries.sources.feeds import landed_bodies, landed_csv_scan
from macroseries.sources.tables import SCHEMAS

D = dt.date.fromisoformat
CATALOG = "series_id string, feed_url string, date_header string, value_header string, active boolean"
BODIES = {
    "0001": b'"DATE","VALUE"\r\n"2024-01-01","1,234.5"\r\n"2024-01-02","10.50"\r\n\r\n"2024-01-03","3"\r\n"2024-01-03","4"',
    "BAD": b"<html>\n<p>down, for now</p>\n",
    "REV": b"DATE,VALUE\n2024-01-01,2\n2024-01-02,.\n2024/01/03,5\n",
    "SWAP": b"note,VALUE,DATE\nx,7,2024-01-01\n",
}


@pytest.fixture
def catalog(spark, tmp_path):
    for name, body in BODIES.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "feed.csv").write_bytes(body)
    return spark.createDataFrame(
        [(s, (tmp_path / s / "feed.csv").as_uri(), "DATE", "VALUE", True) for s in [*BODIES, "GONE"]], CATALOG)


def new_history(spark, name, rows=()):
    table = f"{name}_{run_folder(spark, 't').rsplit('-', 1)[-1]}"
    create_table(spark, table, SCHEMAS["observations"], run_folder(spark, name))
    if rows:
        table_append(spark.createDataFrame(rows, SCHEMAS["observations"]), table)
    return table


@pytest.mark.parametrize("line,fields", [
    ("a,b", ["a", "b"]), (",5", ["", "5"]), ("", [""]), ('"1,2","x ""y"""', ["1,2", 'x "y"']), ('"",', ["", ""]), (" a ,", [" a ", ""])])
def test_fields_of_a_line(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(csv_fields("line")).first()[0] == fields


def test_fetched_feeds_land_as_raw_rows(spark, catalog):
    folder = run_folder(spark, "land")
    rows = daily.fetch_and_land(catalog.select("series_id", catalog.feed_url.alias("url")), "2024-01-05", folder)
    got = {(r.series_id, r.line_no): (r.header, r.date, r.value) for r in rows.collect()}
    assert got["0001", 1] == ("DATE,VALUE", "2024-01-01", "1,234.5")
    assert ("0001", 3) not in got and got["0001", 5] == ("DATE,VALUE", "2024-01-03", "4")
    assert not any(s == "GONE" for s, _ in got)
    assert rows.select("series_id", "fetch_id").distinct().count() == rows.select("fetch_id").distinct().count() == 4
    errors = spark.read.parquet(f"{folder}/downloads").where("error is not null").collect()
    assert [(r.series_id, r.body) for r in errors] == [("GONE", None)]


def test_downloaded_bodies_are_not_joined_or_broadcast(spark, catalog, monkeypatch):
    stored, write = [], daily.write_parquet
    monkeypatch.setattr(daily, "write_parquet", lambda df, *args: stored.append(df) or write(df, *args))
    requests = catalog.select("series_id", catalog.feed_url.alias("url")).union(spark.createDataFrame([("NOWHERE", None)], "series_id string, url string"))
    answers = daily.store_downloads(requests, "2024-01-05", run_folder(spark, "answers")).collect()
    assert [r.series_id for r in sorted(answers, key=lambda r: r.fetch_id)] == sorted([*BODIES, "GONE"])
    plan = stored[0]._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan[:plan.index("MapInPandas")]


def test_files_load_by_their_header_names(spark, catalog, tmp_path):
    history = new_history(spark, "files", [("REV", D("2024-01-01"), 2.0, None, None)])

    def load():
        folder = run_folder(spark, "files")
        rows = daily.load_csv_files(spark, str(tmp_path), catalog, history, f"{history}_staging", folder)
        return {(r.series_id, str(r.date), r.value) for r in rows.collect()}, folder

    first, folder = load()
    assert first == {("0001", "2024-01-01", 0.0), ("0001", "2024-01-02", 10.5), ("0001", "2024-01-03", 3.0),
                     ("0001", "2024-01-03", 4.0), ("REV", "2024-01-02", 0.0), ("SWAP", "2024-01-01", 7.0)}
    assert [r.series_id for r in spark.read.schema("series_id string").parquet(f"{folder}/skipped").collect()] == ["BAD"]
    assert load()[0] == set()


def test_daily_run_reports_and_loads_changes(spark, catalog):
    history = new_history(spark, "daily", [("REV", D("2024-01-01"), 1.0, D("2024-01-02"), None),
                                           ("REV", D("2024-01-02"), None, None, None)])

    def run():
        report = daily.run_daily_feeds(spark, catalog, "2024-01-05", history, run_folder(spark, "daily"))
        return {r.series_id: tuple(r)[1:] for r in report.collect()}

    assert run() == {"0001": ("ok", 3, 0, 0), "REV": ("ok", 0, 1, 1), "BAD": ("bad_header", 0, 0, 0),
                     "SWAP": ("bad_header", 0, 0, 0), "GONE": ("missing", 0, 0, 0)}
    current = {(r.series_id, str(r.date)): r.value for r in current_values(spark.table(history)).collect()}
    assert current["REV", "2024-01-01"] == 2.0 and current["0001", "2024-01-03"] == 4.0
    size = spark.table(history).count()
    assert run()["REV"] == ("ok", 0, 0, 2) and spark.table(history).count() == size


def test_steady_rise_goes_on(spark):
    start = D("2024-01-01")
    rows = [("UP", start + dt.timedelta(days=2 * i), 100.0 + 3 * i) for i in range(80)]
    rows += [("SHORT", start + dt.timedelta(days=i), 1.0) for i in range(59)]
    got = forecast_drift(spark.createDataFrame(rows, "series_id string, date date, value double")).collect()
    assert {r.series_id for r in got} == {"UP"} and len(got) == 30
    for r in got:
        assert r.value == pytest.approx(100 + 1.5 * (r.date - start).days) and r.lower <= r.value <= r.upper


def test_recession_with_the_fall_of_the_market(spark):
    quarters = ["2020-01-01", "2020-04-01", "2020-07-01", "2020-10-01", "2021-01-01", "2021-07-01", "2021-10-01"]
    rows = [("G", D(q), v) for q, v in zip(quarters, [100.0, 90.0, 80.0, 85.0, 84.0, 70.0, 60.0])]
    rows += [("M", D(d), v) for d, v in [("2020-03-31", 50.0), ("2020-05-05", 20.0), ("2020-09-30", 10.0), ("2020-10-01", 1.0)]]
    history = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMAS["observations"])
    catalog = spark.createDataFrame([("G", "R", "gdp"), ("M", "R", "equity_index")], "series_id string, region string, kind string")
    row, = recessions(history, catalog).collect()
    assert tuple(row)[:4] == ("R", D("2020-04-01"), D("2020-07-01"), 2)
    assert row.gdp_change == pytest.approx(-0.2) and row.market_change == pytest.approx(-0.8)


def test_series_ids_with_any_character(spark, tmp_path):
    ids = ["A B%é", "a+b", "50%25", "plain"]
    for name in ids:
        (tmp_path / name).mkdir()
        (tmp_path / name / "x y.csv").write_text("DATE,VALUE\n2024-01-01,5\n")
    assert {r.series_id for r in landed_csv_scan(spark, str(tmp_path)).collect()} == set(ids)
    assert {(r.series_id, r.file_name) for r in landed_bodies(spark, str(tmp_path)).collect()} == {(s, f"{s}/x y.csv") for s in ids}
    catalog = spark.createDataFrame([(s, "DATE", "VALUE") for s in ids], "series_id string, date_header string, value_header string")
    history = new_history(spark, "any_id")
    loaded = daily.load_csv_files(spark, str(tmp_path), catalog, history, f"{history}_staging", run_folder(spark, "any_id"))
    assert {(r.series_id, r.value) for r in loaded.collect()} == {(s, 5.0) for s in ids}


def test_days_on_which_the_indicator_changed(spark, tmp_path):
    bodies = {"M": "DATE,VALUE\n2024-01-01,100\n2024-01-11,.\n2024-01-21,90\n", "G": "DATE,VALUE\n2024-01-01,50\n2024-01-31,80\n", "H": "<html>"}
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    kinds = {"M": "equity_index", "G": "gdp", "H": "gdp", "GONE": "equity_index"}
    catalog = spark.createDataFrame([(s, (tmp_path / s).as_uri(), "DATE", "VALUE", True, k, "X" if s in "MG" else "Y") for s, k in kinds.items()], CATALOG + ", kind string, region string")
    at = dt.datetime(2024, 2, 1)
    known = [("M", "2024-01-01", 100.0), ("M", "2024-01-11", 60.0), ("G", "2024-01-01", 50.0), ("G", "2024-01-31", 50.0)]
    history = new_history(spark, "refresh", [(s, D(d), v, None, at) for s, d, v in known])
    run = lambda: sorted(tuple(r) for r in daily.refresh_indicator(spark, catalog, "2024-02-02", history, run_folder(spark, "refresh")).collect())
    assert run() == [("X", D("2024-01-11"), 60 / 50, None), ("X", D("2024-01-21"), None, 90 / 70)]
    assert run() == []


def test_a_late_run_still_makes_its_revisions_current(spark, catalog):
    at = dt.datetime(2024, 2, 1)
    history = new_history(spark, "late_run", [("REV", D("2024-01-01"), 9.0, D("2024-03-01"), at)])
    run = lambda: {r.series_id: (r.n_new, r.n_revised, r.n_same) for r in daily.run_daily_feeds(spark, catalog, "2024-01-05", history, run_folder(spark, "late_run")).collect()}
    assert run()["REV"] == (1, 1, 0)
    assert run()["REV"] == (0, 0, 2)
    current = {(r.series_id, r.date): r.value for r in current_values(spark.table(history)).collect()}
    assert current["REV", D("2024-01-01")] == 2.0


def test_lines_of_many_bodies_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(daily, "BODIES_PER_TASK", 2)
    bodies = [(k, f"S{k}", "ok", f"DATE,S{k}\n2024-01-02,1.5\n") for k in range(40)]
    labelled = spark.createDataFrame(bodies, "fetch_id long, series_id string, status string, body string")
    found = daily.compare_with_history(labelled, spark.createDataFrame([], SCHEMAS["observations"]))
    assert re.search(r"hashpartitioning\(fetch_id#\d+L, 20\)", found._jdf.queryExecution().executedPlan().toString())
    assert {r.change for r in found.collect()} == {"new"} and found.count() == 40
