"""Incremental loads on small hand-built feeds."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from macroseries.plans import load
from macroseries.plans.tables import create_table
from macroseries.session import run_folder
from macroseries.sources.tables import SCHEMAS

RAW_COLS = "fetch_id bigint, series_id string, line_no int, date string, value string, file_name string, arrived_at timestamp_ntz"


def _raw(spark, rows):
    t0 = dt.datetime(2021, 3, 5, 6, 0)
    data = [(fid, sid, n, d, v, f"{sid}/{fid}.csv", t0 + dt.timedelta(hours=fid))
            for fid, sid, n, d, v in rows]
    return spark.createDataFrame(data, RAW_COLS)


# Snapshot 1: a trailing zero, a missing value, a duplicate date and value.
SNAP1 = [(1, "S", 1, "2021-03-01", "10.50"), (1, "S", 2, "2021-03-02", "."),
         (1, "S", 3, "2021-03-03", "7.25"), (1, "S", 4, "2021-03-03", "7.25"),
         (1, "S", 5, "DATE", "S"), (1, "S", 6, " 2021-03-09", "1")]
# Snapshot 2: 10.5 unchanged, missing again, a revision, a new date.
SNAP2 = [(2, "S", 1, "2021-03-01", "10.5"), (2, "S", 2, "2021-03-02", "."),
         (2, "S", 3, "2021-03-03", "7.5"), (2, "S", 4, "2021-03-04", "8")]


def _tables(spark):
    tag = uuid.uuid4().hex[:8]
    return run_folder(spark, "test_load"), f"h_{tag}", f"s_{tag}"


def test_load_cycle_replay_and_revision(spark):
    folder, history, staging = _tables(spark)
    first = load.load_cycle(spark, _raw(spark, SNAP1), history, staging, folder)
    assert sorted((r.date.isoformat(), r.value) for r in first.collect()) == [
        ("2021-03-01", 10.5), ("2021-03-02", 0.0), ("2021-03-03", 7.25)]
    assert spark.table(history).count() == 3
    assert spark.table(staging).count() == 0

    replay = load.load_cycle(spark, _raw(spark, SNAP1), history, staging, folder)
    assert replay.count() == 0
    assert spark.table(history).count() == 3

    second = load.load_cycle(spark, _raw(spark, SNAP2), history, staging, folder)
    assert sorted((r.date.isoformat(), r.value) for r in second.collect()) == [
        ("2021-03-03", 7.5), ("2021-03-04", 8.0)]
    assert spark.table(history).count() == 5
    assert spark.table(staging).count() == 0


def test_load_does_not_depend_on_partitioning(spark):
    folder, history, staging = _tables(spark)
    raw = _raw(spark, SNAP1 + SNAP2).repartition(7)
    got = load.stage_increment(raw, spark.createDataFrame([], SCHEMAS["observations"]))
    one = load.stage_increment(raw.coalesce(1), spark.createDataFrame([], SCHEMAS["observations"]))
    assert sorted(got.collect()) == sorted(one.collect())


def test_literal_merge_doubles_history(spark):
    folder, history, _ = _tables(spark)
    raw = _raw(spark, SNAP1)
    sizes = []
    for _ in range(3):
        load.literal_merge_run(spark, raw, history, folder)
        spark.catalog.refreshTable(history)
        sizes.append(spark.table(history).count())
    # Three staged rows, then history plus history plus what is new again.
    assert sizes == [3, 6, 12]


def test_merge_literal_counts_match_classic_rule(spark):
    staging = spark.createDataFrame([("S", dt.date(2021, 3, d), float(d)) for d in (1, 2, 3)],
                                    "series_id string, date date, value double")
    history = staging.limit(0)
    for expected in (3, 9, 21):
        history = load.merge_literal(staging, history).unionByName(history)
        assert history.count() == expected


def test_bad_feed_is_skipped(spark):
    folder, history, staging = _tables(spark)
    catalog = spark.createDataFrame(
        [("A", "DATE", "A", True), ("B", "DATE", "B", True)],
        "series_id string, date_header string, value_header string, active boolean")
    fetch_log = spark.createDataFrame(
        [(1, "A", dt.date(2021, 3, 5), dt.datetime(2021, 3, 5), 200, "DATE,A", "A/1.csv"),
         # Made-up failure: a 200 response whose body is an HTML error page.
         (2, "B", dt.date(2021, 3, 5), dt.datetime(2021, 3, 5), 200, "<html>", "B/2.csv")],
        "fetch_id bigint, series_id string, run_date date, requested_at timestamp_ntz, "
        "http_status int, first_line string, file_name string")
    raw = _raw(spark, [(1, "A", 1, "2021-03-01", "1.0"), (2, "B", 1, "2021-03-01", "2.0")])
    got = load.load_many(spark, catalog, fetch_log, raw, history, staging, folder)
    assert [r.series_id for r in got.collect()] == ["A"]
    status = {r.fetch_id: r.status for r in spark.read.parquet(f"{folder}/status").collect()}
    assert status == {1: "ok", 2: "bad_header"}
    again = load.load_many(spark, catalog, fetch_log, raw, history, staging, folder)
    assert again.count() == 0


def test_vintage_replay_keeps_reversals_and_skips_applied_files(spark):
    folder, history, _ = _tables(spark)
    ledger = history.replace("h_", "l_")
    create_table(spark, history, SCHEMAS["observations"], f"{folder}/history")
    raw = _raw(spark, [(1, "S", 1, "2021-03-01", "1.0"), (2, "S", 1, "2021-03-01", "2.0"),
                       (3, "S", 1, "2021-03-01", "1.0"), (3, "S", 2, "2021-03-02", "."),
                       (4, "S", 1, "2021-03-01", "1.0"), (4, "S", 2, "2021-03-02", ".")])
    fetch_log = spark.createDataFrame([(i, dt.date(2021, 3, i)) for i in (1, 2, 3, 4)],
                                      "fetch_id bigint, run_date date")
    got = load.vintage_replay_run(spark, raw, fetch_log, history, ledger, folder)
    rows = sorted((r.date.day, r.fetch_id, r.value) for r in got.collect())
    # A, B, A gives three rows; an unreadable value is NULL and counts once.
    assert rows == [(1, 1, 1.0), (1, 2, 2.0), (1, 3, 1.0), (2, 3, None)]
    spark.catalog.refreshTable(history)
    assert spark.table(history).where(F.col("vintage_date").isNotNull()).count() == 4
    again = load.vintage_replay_run(spark, raw, fetch_log, history, ledger, folder)
    assert again.count() == 0


def test_vintage_replay_redoes_a_run_that_died_before_its_history_append(spark):
    folder, history, _ = _tables(spark)
    ledger = history.replace("h_", "l_")
    create_table(spark, history, SCHEMAS["observations"], f"{folder}/history")
    create_table(spark, ledger, load.LEDGER_SCHEMA, f"{folder}/ledger")
    raw = _raw(spark, [(1, "S", 1, "2021-03-01", "1.0"), (2, "S", 1, "2021-03-01", "2.0")])
    fetch_log = spark.createDataFrame([(1, dt.date(2021, 3, 1)), (2, dt.date(2021, 3, 2))],
                                      "fetch_id bigint, run_date date")
    # A run that recorded both files and two changes, then died before
    # appending to history.
    spark.createDataFrame([("S", 1, dt.datetime(2021, 3, 3), 2), ("S", 2, dt.datetime(2021, 3, 3), 2)],
                          load.LEDGER_SCHEMA).write.insertInto(ledger)
    got = load.vintage_replay_run(spark, raw, fetch_log, history, ledger, folder)
    assert sorted((r.fetch_id, r.value) for r in got.collect()) == [(1, 1.0), (2, 2.0)]
    spark.catalog.refreshTable(history)
    assert spark.table(history).count() == 2
    assert load.vintage_replay_run(spark, raw, fetch_log, history, ledger, folder).count() == 0


def test_upsert_replay_changes_nothing(spark):
    location = os.path.join(run_folder(spark, "test_upsert"), "current")
    updates = spark.createDataFrame(
        [("S", dt.date(2021, 3, 1), 1.0, "raw"), ("S", dt.date(2020, 3, 1), 2.0, "history")],
        "series_id string, date date, value double, source string")
    first = sorted(load.upsert_by_key(updates, location).collect())
    second = sorted(load.upsert_by_key(updates, location).collect())
    assert first == second and len(first) == 2
    newer = spark.createDataFrame([("S", dt.date(2021, 3, 1), 5.0, "raw")],
                                  "series_id string, date date, value double, source string")
    third = {r.date: r.value for r in load.upsert_by_key(newer, location).collect()}
    assert third == {dt.date(2021, 3, 1): 5.0, dt.date(2020, 3, 1): 2.0}


@pytest.mark.parametrize("fill,expected", [(0.0, 0.0), (None, None)])
def test_fill_choice(spark, fill, expected):
    raw = _raw(spark, [(1, "S", 1, "2021-03-02", "#N/A")])
    empty = spark.createDataFrame([], SCHEMAS["observations"])
    assert load.stage_increment(raw, empty, fill).collect()[0].value == expected
