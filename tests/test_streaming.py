"""Streaming jobs: results equal the batch jobs, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir
from macroseries.functions.parse import decimal_value, iso_date
from macroseries.operators.feeds import label_requests
from macroseries.plans.load import stage_increment
from macroseries.plans.tables import create_table
from macroseries.session import run_folder
from macroseries.sources.tables import SCHEMAS, read_table
from macroseries.streaming import loads as streams

SMALL = "sf0.001"


def _land_in_two_parts(df, folder, order_col):
    """Land the earlier half of the rows (by ``order_col``) now; return the rest."""
    key = F.unix_micros(F.col(order_col).cast("timestamp"))
    cut = df.select(key.alias("_k")).approxQuantile("_k", [0.5], 0.0)[0]
    df.where(key <= cut).repartition(3).write.mode("append").parquet(folder)
    return df.where(key > cut)


def test_stream_load_equals_batch_across_restart(spark):
    raw = read_table(spark, data_dir(SMALL), "raw_observations")
    history = read_table(spark, data_dir(SMALL), "observations")
    folder = run_folder(spark, "test_stream_load")
    landing = os.path.join(folder, "landing")
    name = "stream_hist_" + folder.rsplit("-", 1)[-1]
    create_table(spark, name, SCHEMAS["observations"], os.path.join(folder, "history"))
    history.write.insertInto(name)
    rest = _land_in_two_parts(raw, landing, "arrived_at")
    ck = os.path.join(folder, "checkpoint")
    since = dt.datetime.now().replace(microsecond=0)
    streams.stream_load(spark, landing, name, ck, folder, max_files=1, since=since)
    rest.repartition(3).write.mode("append").parquet(landing)
    got = streams.stream_load(spark, landing, name, ck, folder, max_files=1, since=since)
    expected = stage_increment(raw, history)
    assert_same_rows(got.collect(), expected.collect(), "stream load")
    again = streams.stream_load(spark, landing, name, ck, folder, max_files=1)
    assert again.count() == 0


def test_stream_distinct_and_latest_across_restart(spark):
    raw = read_table(spark, data_dir(SMALL), "raw_observations")
    folder = run_folder(spark, "test_stream_state")
    landing = os.path.join(folder, "landing")
    rest = _land_in_two_parts(raw, landing, "arrived_at")
    out, ck1 = os.path.join(folder, "distinct"), os.path.join(folder, "ck1")
    table, ck2 = os.path.join(folder, "latest"), os.path.join(folder, "ck2")
    streams.stream_distinct(spark, landing, out, ck1, max_files=1)
    streams.stream_latest(spark, landing, table, ck2, max_files=1)
    rest.repartition(3).write.mode("append").parquet(landing)
    distinct = streams.stream_distinct(spark, landing, out, ck1, max_files=1)
    latest = streams.stream_latest(spark, landing, table, ck2, max_files=1)

    typed = raw.select("series_id", iso_date("date").alias("date"), decimal_value("value").alias("value"),
                       "arrived_at", "fetch_id", "line_no").where(F.col("date").isNotNull())
    expected_distinct = typed.select("series_id", "date", "value").distinct()
    assert distinct.count() == expected_distinct.count()
    assert_same_rows(distinct.select("series_id", "date", "value").collect(), expected_distinct.collect(), "distinct")

    best = typed.groupBy("series_id", "date").agg(
        F.max(F.struct("arrived_at", "fetch_id", "line_no", "value")).alias("b")).select(
        "series_id", "date", F.col("b.value").alias("value"), F.col("b.fetch_id").alias("fetch_id"))
    assert_same_rows(latest.collect(), best.collect(), "latest")


def test_stream_fetch_status_across_restart(spark):
    fetch_log = read_table(spark, data_dir(SMALL), "fetch_log")
    catalog = read_table(spark, data_dir(SMALL), "series_catalog")
    folder = run_folder(spark, "test_stream_status")
    landing = os.path.join(folder, "landing")
    rest = _land_in_two_parts(fetch_log, landing, "requested_at")
    table, ck = os.path.join(folder, "counts"), os.path.join(folder, "ck")
    streams.stream_fetch_status(spark, landing, catalog, table, ck, max_files=1)
    rest.repartition(2).write.mode("append").parquet(landing)
    got = streams.stream_fetch_status(spark, landing, catalog, table, ck, max_files=1)
    expected = label_requests(fetch_log, catalog).groupBy("series_id", "status").count()
    assert_same_rows(got.select("series_id", "status", "n").collect(), expected.collect(), "status")
