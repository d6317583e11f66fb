"""Tables that later jobs read: revisions, replays in steps, odd codes, empty results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from macroseries.functions.parse import iso_date
from macroseries.operators.current import current_values
from macroseries.plans import feeds, history, load
from macroseries.plans.alignment import write_forecasts
from macroseries.plans.tables import create_table
from macroseries.session import run_folder
from macroseries.sources.feeds import body_rows
from macroseries.sources.tables import SCHEMAS
from macroseries.streaming.loads import stream_latest, stream_load

RAW = "fetch_id bigint, series_id string, line_no int, file_name string, arrived_at timestamp_ntz, date string, value string"


def _raw(spark, rows):
    """Rows of (fetch id and day of arrival, series, line, date, value)."""
    return spark.createDataFrame([(f, s, n, f"{s}/{f}.csv", dt.datetime(2021, 4, f), d, v) for f, s, n, d, v in rows], RAW)


def _names(spark):
    folder = run_folder(spark, "over_time")
    tag = folder.rsplit("-", 1)[-1]
    return folder, f"hist_{tag}", f"other_{tag}"


def _known(spark, name, folder):
    create_table(spark, name, SCHEMAS["observations"], f"{folder}/history")
    row = [("S", dt.date(2021, 3, 1), 1.0, dt.date(2021, 3, 2), dt.datetime(2021, 3, 2))]
    spark.createDataFrame(row, SCHEMAS["observations"]).write.insertInto(name)


def _current(spark, name):
    spark.catalog.refreshTable(name)
    return {(r.series_id, r.date.day): r.value for r in current_values(spark.table(name)).collect()}


def test_loaded_revision_becomes_current(spark):
    folder, name, staging = _names(spark)
    _known(spark, name, folder)
    load.load_cycle(spark, _raw(spark, [(1, "S", 1, "2021-03-01", "5.0"), (2, "S", 1, "2021-03-01", "4.0")]), name, staging, folder)
    assert _current(spark, name) == {("S", 1): 4.0}


def test_streamed_revision_becomes_current(spark):
    folder, name, _ = _names(spark)
    _known(spark, name, folder)
    _raw(spark, [(1, "S", 1, "2021-03-01", "7.0")]).write.parquet(f"{folder}/landing")
    stream_load(spark, f"{folder}/landing", name, f"{folder}/checkpoint", folder)
    assert _current(spark, name) == {("S", 1): 7.0}


def test_replay_file_by_file_and_after_a_repair(spark):
    folder, name, ledger = _names(spark)
    raw = _raw(spark, [(k, "S", 1, "2021-03-01", v) for k, v in enumerate(("1", "2", "1", "1"), 1)])
    log = spark.createDataFrame([(k, dt.date(2021, 4, 9)) for k in range(1, 5)], "fetch_id bigint, run_date date")
    run = lambda files: load.vintage_replay_run(spark, raw.where(F.col("fetch_id") <= files), log, name, ledger, folder).count()
    assert [run(3), run(3), run(4)] == [3, 0, 0]
    assert _current(spark, name) == {("S", 1): 1.0}
    history.repair_history(spark, name, f"{folder}/repaired")
    assert run(4) == 0


def test_digit_only_codes_and_empty_results(spark):
    folder = run_folder(spark, "codes")
    landed = feeds.land_snapshots(_raw(spark, [(1, "0001", 1, "2021-03-01", "1")]), f"{folder}/a")
    assert [r.series_id for r in landed.collect()] == ["0001"]
    assert feeds.land_snapshots(_raw(spark, []), f"{folder}/b").collect() == []
    forecasts = spark.createDataFrame([("0001", dt.date(2021, 3, 1), 1, 2.0)], "series_id string, date date, horizon int, value double")
    assert [r.series_id for r in write_forecasts(forecasts, f"{folder}/c").collect()] == ["0001"]
    assert write_forecasts(forecasts.limit(0), f"{folder}/d").collect() == []


def test_stream_goes_on_after_a_page_without_dates(spark):
    folder = run_folder(spark, "page")
    for k, row in enumerate([(1, "S", 1, "<html>", None), (2, "S", 1, "2021-03-01", "3")]):
        _raw(spark, [row]).write.mode("append").parquet(f"{folder}/landing")
        got = stream_latest(spark, f"{folder}/landing", f"{folder}/table", f"{folder}/checkpoint").count()
        assert got == k


def test_small_batch_leaves_written_files_alone(spark):
    folder = run_folder(spark, "latest")
    table = f"{folder}/table".removeprefix("file:")
    files = lambda: {f: os.stat(f"{table}/{f}").st_mtime_ns for f in os.listdir(table) if f.endswith(".parquet")}
    rows = [(1, "S", 1, "2021-03-01", "3"), (1, "S", 2, "2021-03-02", "4")], [(2, "S", 1, "2021-03-02", "5")]
    kept = {}
    for batch in rows:
        _raw(spark, batch).write.mode("append").parquet(f"{folder}/landing")
        got = stream_latest(spark, f"{folder}/landing", table, f"{folder}/checkpoint")
        assert kept.items() <= files().items()
        kept = files()
    assert sorted((r.date.day, r.value, r.fetch_id) for r in got.collect()) == [(1, 3.0, 1), (2, 5.0, 2)]


def test_dates_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("2024-01-02",), ("2024-01-02\n",), ("2024-02-30",)], "d string").select(iso_date("d").alias("d"))
    assert [r.d for r in df.collect()] == [dt.date(2024, 1, 2), None, None]


def test_quoted_fields_of_a_download(spark):
    body = 'DATE,V\r\n"2021-03-01","10.5"\r\n\r\n2021-03-02,"1,200.5"\n2021-03-03\n'
    rows = body_rows(spark.createDataFrame([("S", body), ("T", None)], "series_id string, body string")).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, "2021-03-01", "10.5"), (3, "2021-03-02", "1,200.5"), (4, "2021-03-03", None)]


def test_good_rows_of_a_quarantined_file_are_loaded(spark):
    folder, name, staging = _names(spark)
    catalog = spark.createDataFrame([("S", "DATE", "S", ".")], "series_id string, date_header string, value_header string, missing_token string")
    bad = feeds.quarantine_and_load(_raw(spark, [(1, "S", 1, "2021-03-01", "6"), (1, "S", 2, "03/02/2021", "7")]), catalog, name, staging, folder)
    assert bad.count() == 1 and _current(spark, name) == {("S", 1): 6.0}


def test_compacted_years_have_few_files(spark):
    folder = run_folder(spark, "compact")
    rows = [(f"S{k}", dt.date(2000 + k % 3, 1, 1), 1.0, None, dt.datetime(2021, 1, 1)) for k in range(300)]
    assert history.compact_by_year(spark.createDataFrame(rows, SCHEMAS["observations"]).repartition(40), f"{folder}/t").count() == 300
    for year in (2000, 2001, 2002):
        assert sum(f.endswith(".parquet") for f in os.listdir(f"{folder}/t/year={year}".removeprefix("file:"))) <= history.FILES_PER_YEAR


def test_increment_is_one_aggregate(spark):
    plan = load.stage_increment(_raw(spark, []), spark.createDataFrame([], SCHEMAS["observations"]))._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
