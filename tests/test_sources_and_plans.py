"""Sources (CSV, JSON, downloads), approximate jobs, snapshot landing and plan shape."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from macroseries.functions.parse import decimal_value, iso_date
from macroseries.operators import fx
from macroseries.plans import feeds, history
from macroseries.session import run_folder
from macroseries.sources import feeds as src
from macroseries.sources.fx import nested_rates_scan, pair_list_scan
from macroseries.sources.tables import read_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_parsers_on_odd_text(spark):
    rows = [("2024-01-02", " 10.50 "), ("2024/01/02", "10.5"), ("01/02/2024", "-3"),
            ("2023-02-30", "NaN"), (" 2024-01-02", "1,234.5"), ("DATE", "#N/A"),
            ("2024-02-29", "."), (None, None), ("2024-1-02", "1e3"), ("2024-12-31", "-0.0")]
    df = spark.createDataFrame(rows, "date string, value string")
    got = df.select(iso_date("date").alias("d"), decimal_value("value").alias("v")).collect()
    assert [r.d for r in got] == [dt.date(2024, 1, 2), None, None, None, None, None,
                                  dt.date(2024, 2, 29), None, None, dt.date(2024, 12, 31)]
    assert [r.v for r in got] == [10.5, 10.5, -3.0, None, None, None, None, None, None, -0.0]


def test_landed_csv_positional_with_series_from_path(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    _write(f"{root}/AAA/f1.csv", "DATE,AAA\n2024-01-02,1.5\n2024-01-03,.\n")
    _write(f"{root}/BBB/f2.csv", "observation_date,VALUE\n2024-01-02,7\n")
    got = sorted(tuple(r) for r in src.landed_csv_scan(spark, root).collect())
    assert got == [("AAA", "AAA/f1.csv", "2024-01-02", "1.5"), ("AAA", "AAA/f1.csv", "2024-01-03", "."),
                   ("BBB", "BBB/f2.csv", "2024-01-02", "7")]


def test_feed_fetch_returns_body_or_error(spark):
    root = tempfile.mkdtemp(prefix="fetch-")
    _write(f"{root}/s1.csv", "DATE,S1\n2024-01-02,1.0\n2024-01-03,2.0\n")
    manifest = spark.createDataFrame([("S1", f"file://{root}/s1.csv"), ("S2", f"file://{root}/missing.csv")],
                                     "series_id string, url string")
    got = {r.series_id: r for r in src.feed_fetch(manifest, timeout=2).collect()}
    assert got["S1"].body.startswith("DATE,S1") and got["S1"].error is None
    assert got["S2"].body is None and got["S2"].error
    rows = sorted(tuple(r) for r in src.body_rows(src.feed_fetch(manifest, timeout=2)).collect())
    assert rows == [("S1", 1, "2024-01-02", "1.0"), ("S1", 2, "2024-01-03", "2.0")]


def test_manifest_window(spark):
    catalog = spark.createDataFrame([("S", "https://h.invalid/s.csv?id=S", 3650, True),
                                     ("T", "https://h.invalid/t.csv", None, False)],
                                    "series_id string, feed_url string, lookback_days int, active boolean")
    got = src.manifest(catalog, "2024-12-31").collect()
    assert [r.url for r in got] == ["https://h.invalid/s.csv?id=S&cosd=2015-01-03&coed=2024-12-31"]


def test_fx_files(spark):
    root = tempfile.mkdtemp(prefix="fx-")
    # Made-up currency codes and rates; one list has a lower-case code, a
    # repeated code and a double space.
    _write(f"{root}/pairs.csv", "base;with_pairs\nAAA;BBB ccc  BBB\nBBB;AAA\n")
    record = {"base": "AAA", "rates": {"BBB": 2.0, "CCC": None}, "last_update": "2024-01-02",
              "provider": "p", "received_at": "2024-01-02T05:00:00"}
    _write(f"{root}/rates.json", "\n".join([json.dumps(record)] * 2) + "\n")
    pairs = pair_list_scan(spark, f"{root}/pairs.csv")
    assert sorted(tuple(r) for r in fx.pair_list(pairs).collect()) == [
        ("AAA", "BBB"), ("AAA", "CCC"), ("BBB", "AAA")]
    rates = nested_rates_scan(spark, f"{root}/rates.json")
    flat = sorted((r.quote, r.rate) for r in fx.flatten_rates(rates).collect())
    assert flat == [("BBB", 2.0), ("CCC", None)]
    latest = fx.latest_rates(rates, pairs).collect()
    assert [(r.base, r.quote, r.rate) for r in latest] == [("AAA", "BBB", 2.0)]


def test_approx_distinct_dates_within_five_percent(spark):
    raw = read_table(spark, data_dir("sf0.01"), "raw_observations")
    exact = {r.series_id: r.n for r in raw.select("series_id", iso_date("date").alias("d"))
             .where("d IS NOT NULL").groupBy("series_id").agg(F.countDistinct("d").alias("n")).collect()}
    got = {r.series_id: r.n_dates for r in feeds.approx_distinct_dates(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == exact.keys()
    for sid, n in exact.items():
        assert abs(got[sid] - n) <= 0.05 * n


def test_quantiles_within_one_percent_rank(spark):
    got = feeds.approx_value_quantiles(spark, data_dir("sf0.01")).toPandas().set_index("series_id")
    from macroseries.operators.current import knots
    values = knots(read_table(spark, data_dir("sf0.01"), "observations")).toPandas()
    for sid, grp in values.groupby("series_id"):
        ordered = sorted(grp["value"])
        n = len(ordered)
        for q, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got.loc[sid, col]]
            assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks), (sid, col)


def test_snapshot_land_replaces_only_newer_series(spark):
    location = os.path.join(run_folder(spark, "test_land"), "store")
    cols = "fetch_id bigint, series_id string, line_no int, date string, value string, file_name string, arrived_at timestamp_ntz"
    t = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([(1, "A", 1, "2024-01-01", "1", "A/1", t), (2, "B", 1, "2024-01-01", "2", "B/2", t)], cols)
    feeds.land_snapshots(first, location)
    later = spark.createDataFrame([(3, "A", 1, "2024-01-02", "3", "A/3", t + dt.timedelta(days=1)),
                                   (1, "A", 1, "2024-01-01", "1", "A/1", t)], cols)
    got = sorted((r.series_id, r.fetch_id) for r in feeds.land_snapshots(later, location).collect())
    assert got == [("A", 3), ("B", 2)]


def test_history_sort_positions(spark):
    df = history.history_sort(spark, data_dir("sf0.001"))
    pos = [r.pos for r in df.select("pos").collect()]
    assert sorted(pos) == list(range(1, len(pos) + 1))
    ordered = df.orderBy("pos").collect()
    keys = [(r.date is not None, r.date, r.series_id) for r in ordered]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or dt.date.min, k[2]))


@pytest.mark.parametrize("job", [feeds.stale_feeds, feeds.snapshot_changes, history.latest_value_per_series])
def test_no_cartesian_products(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_census_prunes_raw_columns(spark):
    plan = feeds.missing_value_census(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<series_id:string,date:string,value:string>" in plan


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [history.latest_value_per_series, feeds.missing_value_census,
                                 feeds.snapshot_changes, feeds.date_value_dedupe])
def test_jvm_only_jobs_have_no_python_stage(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_interpolation_python_runs_on_knots_only(spark):
    from macroseries.plans import alignment

    plan = _plan(alignment.interp_spline(spark, data_dir("sf0.001")))
    # One grouped pandas step (the spline solve); the day grid is a JVM explode.
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert "Generate explode" in plan
    assert "FlatMapGroupsInPandas" not in _plan(alignment.interp_linear(spark, data_dir("sf0.001")))


def test_current_values_group_by_series_and_date(spark):
    from macroseries.operators.current import current_values

    plan = _plan(current_values(read_table(spark, data_dir("sf0.001"), "observations")))
    assert "hashpartitioning(series_id" in plan and "date" in plan.split("hashpartitioning(")[1].split(")")[0]


def test_rows_of_a_file_are_shuffled_once_to_join_their_file(spark):
    from macroseries.operators.feeds import file_dates

    raw = read_table(spark, data_dir("sf0.001"), "raw_observations")
    files = raw.select("series_id", "fetch_id").hint("merge")
    assert _plan(file_dates(raw).join(files, ["series_id", "fetch_id"])).count("Exchange hashpartitioning") == 2


def test_rows_of_older_files_are_dropped_before_the_shuffle(spark):
    from macroseries.operators.feeds import latest_snapshot_rows

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(latest_snapshot_rows(read_table(spark, data_dir("sf0.001"), "raw_observations")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [_bucket" in plan.split("Exchange hashpartitioning(series_id")[1].split("Exchange")[0]


def test_landed_csv_feeds_load_like_table_rows(spark):
    from macroseries.plans.load import stage_increment
    from macroseries.sources.tables import SCHEMAS

    root = tempfile.mkdtemp(prefix="landed-")
    # Made-up feed files: a repeated header line, an HTML error page saved
    # as a file, missing-value tokens, a thousands comma and padded values.
    _write(f"{root}/AAA/f1.csv", "DATE,AAA\n2024-01-02,1.50\nDATE,AAA\n2024-01-03,.\n2024-01-04, 2.0 \n")
    _write(f"{root}/BBB/f2.csv", "observation_date,VALUE\n2024-01-02,\"1,000\"\n2024/01/03,4\n2024-01-05,#N/A\n")
    _write(f"{root}/CCC/f3.csv", "DATE,CCC\n<html><body>Service unavailable</body></html>\n")
    landed = src.landed_csv_scan(spark, root)
    assert landed.count() == 8
    empty = spark.createDataFrame([], SCHEMAS["observations"])
    got = sorted((r.series_id, r.date.isoformat(), r.value) for r in stage_increment(landed, empty).collect())
    assert got == [("AAA", "2024-01-02", 1.5), ("AAA", "2024-01-03", 0.0), ("AAA", "2024-01-04", 2.0),
                   ("BBB", "2024-01-02", 0.0), ("BBB", "2024-01-05", 0.0)]


def test_interpolated_days_are_never_broadcast(spark):
    from macroseries.operators.indicators import daily_ratio

    catalog = spark.createDataFrame([("m", "A", "equity_index"), ("g", "A", "gdp")], "series_id string, region string, kind string")
    # Two GDP figures 300 years apart: few knots, many days.
    knots = [("g", dt.date(1700, 1, 1), 1.0), ("g", dt.date(2000, 1, 1), 3.0), ("m", dt.date(1850, 1, 1), 4.0)]
    for method in ("linear", "spline"):
        ratio = daily_ratio(spark.createDataFrame(knots, "series_id string, date date, value double"), catalog, method)
        assert [(r.region, r.date) for r in ratio.collect()] == [("A", dt.date(1850, 1, 1))]
        assert re.search(r"\w+Join", _plan(ratio)).group() == "SortMergeJoin"


def test_duplicate_audit_sorts_rows_instead_of_holding_distinct_ones(spark):
    from macroseries.sources.tables import SCHEMAS

    day, load = dt.date(2024, 1, 2), dt.datetime(2024, 1, 3)
    rows = [("A", day, math.nan, None, load)] * 3 + [("A", day, math.nan, None, load + dt.timedelta(1))] + [("A", None, None, day, load)] * 2 + [("A", None, 0.0, day, load), ("A", None, -0.0, day, load)]
    audit = history.hist.duplicate_audit(spark.createDataFrame(rows, SCHEMAS["observations"]))
    assert [tuple(r) for r in audit.collect()] == [("A", 8, 4, 1)]
    plan = _plan(audit).split("== Initial Plan ==")[0]
    assert plan.count("HashAggregate") == 2 and "keys=[series_id" in plan and plan.count("Window") == 1
