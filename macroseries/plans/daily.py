"""The daily run from download to history.

Every feed is downloaded once and its answer, body or error, is kept in
shared storage before anything else happens.  All later steps read the
stored answers, so a lost executor never asks a provider again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.parse import decimal_value, iso_date, without_missing
from macroseries.operators.current import current_values, knots
from macroseries.operators.indicators import GDP_KIND, MARKET_KIND, daily_ratio, region_series
from macroseries.operators.ordering import with_position
from macroseries.plans.load import load_cycle
from macroseries.plans.tables import create_table, table_append, write_parquet
from macroseries.sources import feeds as src
from macroseries.sources.tables import SCHEMAS

#: Downloads that one second's run can number.
IDS_PER_SECOND = 10**9
#: Bodies whose lines one task compares; a body of a few kilobytes in storage has thousands of lines.
BODIES_PER_TASK = 64


def store_downloads(requests: DataFrame, run_date: str, location: str) -> DataFrame:
    """Download every distinct (series_id, url) and store the answers under ``location``.

    A failed download has a NULL body and its error, and does not stop the
    others.  Every download has its own ``fetch_id``; later runs have larger ones.
    A request without a series or an address is left out.
    """
    spark = requests.sparkSession
    now = _dt.datetime.now(_dt.UTC)
    numbered = with_position(requests.select("series_id", "url").distinct(), [F.col("series_id"), F.col("url")], "_no")
    answers = src.feed_fetch(numbered.dropna(subset=["series_id", "url"]), keep=("_no",)).select(
        (F.lit(int(now.timestamp()) * IDS_PER_SECOND) + F.col("_no")).alias("fetch_id"), "series_id",
        F.lit(run_date).cast("date").alias("run_date"), F.col("url").alias("request_url"), "http_status", "body", "error",
        F.lit(now.replace(tzinfo=None)).cast("timestamp_ntz").alias("arrived_at"))
    write_parquet(answers, location)
    return spark.read.schema(answers.schema).parquet(location)


def fetch_and_land(requests: DataFrame, run_date: str, location: str) -> DataFrame:
    """Download feeds and land their lines as raw rows, with what was requested.

    The answers, errors included, stay under ``location``/downloads and the
    rows under ``location``/rows.  The loads take the rows as they are.
    """
    answers = store_downloads(requests, run_date, f"{location}/downloads")
    described = answers.withColumns({
        "header": F.array_join(src.header_fields(F.col("body")), ","),
        "file_name": F.concat_ws("/", "series_id", F.concat("fetch_id", F.lit(".csv")))})
    rows = src.body_rows(described, "fetch_id", "run_date", "request_url", "header", "file_name", "arrived_at").select(
        "fetch_id", "series_id", "run_date", "request_url", "header", "line_no", "date", "value", "file_name", "arrived_at")
    write_parquet(rows, f"{location}/rows")
    return requests.sparkSession.read.schema(rows.schema).parquet(f"{location}/rows")


def load_csv_files(spark: SparkSession, root: str, catalog: DataFrame, history: str, staging: str,
                   location: str) -> DataFrame:
    """Load the headed CSV files under ``root/<series_id>/``; return the appended rows.

    The header names the columns, in any order, as the catalog says for the
    series.  Files without either name are listed under ``location``/skipped.
    """
    names = catalog.select("series_id", "date_header", "value_header")
    header = src.header_fields(F.col("body"))
    files = src.landed_bodies(spark, root).join(names, "series_id", "left").withColumns({
        "_date": F.coalesce(F.array_position(header, F.col("date_header")), F.lit(0)).cast("int"),
        "_value": F.coalesce(F.array_position(header, F.col("value_header")), F.lit(0)).cast("int"),
        "header": F.array_join(header, ",")})
    named = (F.col("_date") > 0) & (F.col("_value") > 0)
    write_parquet(files.where(~named).select("series_id", "file_name", "header"), f"{location}/skipped")
    rows = src.body_lines(files.where(named), "series_id", "_date", "_value").select(
        "series_id", src.text_field(F.col("_date") - 1).alias("date"), src.text_field(F.col("_value") - 1).alias("value"))
    return load_cycle(spark, rows, history, staging, location)


def feed_status(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored answers with ``status``: missing, bad_header or ok."""
    names = catalog.select("series_id", "date_header", "value_header").distinct()
    as_named = src.header_fields(F.col("body")) == F.array("date_header", "value_header")
    status = (F.when(F.col("body").isNull(), "missing").when(F.coalesce(as_named, F.lit(False)), "ok")
              .otherwise("bad_header"))
    return answers.join(names, "series_id").withColumn("status", status)


def compare_with_history(labelled: DataFrame, history: DataFrame) -> DataFrame:
    """Each date of the good bodies as ``new``, ``revised`` or ``same`` against history.

    The last line of a date counts.  A missing value equals a missing value.
    ``held_vintage`` is that of the value in history.
    """
    good = labelled.where(F.col("status") == "ok")
    tasks = max(good.sparkSession.sparkContext.defaultParallelism, good.count() // BODIES_PER_TASK)
    rows = src.body_rows(good.repartition(tasks, "fetch_id")).select(
        "series_id", iso_date("date").alias("date"), "line_no", without_missing(decimal_value("value")).alias("value"))
    feed = (rows.where(F.col("date").isNotNull()).groupBy("series_id", "date")
            .agg(F.max(F.struct("line_no", "value")).alias("_last"))
            .select("series_id", "date", F.col("_last.value").alias("value")))
    held = current_values(history.join(labelled.select("series_id"), "series_id", "left_semi")).select(
        "series_id", "date", without_missing("value").alias("_held"), F.lit(True).alias("_known"), F.col("vintage_date").alias("held_vintage"))
    change = (F.when(F.col("_known").isNull(), "new").when(F.col("value").eqNullSafe(F.col("_held")), "same")
              .otherwise("revised"))
    return feed.join(held, ["series_id", "date"], "left").select("series_id", "date", "value", change.alias("change"), "held_vintage")


def run_daily_feeds(spark: SparkSession, catalog: DataFrame, run_date: str, history: str, location: str) -> DataFrame:
    """Download, check, land and load every active series; report what changed.

    New and revised values are appended with ``run_date`` as their vintage,
    which makes a revision the current value; a second run appends nothing.  If a
    run is late and history holds a newer vintage, the revision gets that one.
    The comparison is stored before history grows, so the report stays true.
    ``location`` is a new folder for each run.
    Columns: series_id, status, n_new, n_revised, n_same.
    """
    create_table(spark, history, SCHEMAS["observations"], f"{location}/history")
    active = catalog.where(F.col("active"))
    answers = store_downloads(active.select("series_id", F.col("feed_url").alias("url")), run_date, f"{location}/downloads")
    labelled = feed_status(answers, active)
    found = compare_with_history(labelled, spark.table(history))
    write_parquet(found, f"{location}/changes")
    changes = spark.read.schema(found.schema).parquet(f"{location}/changes")
    table_append(changes.where(F.col("change") != "same").select(
        "series_id", "date", F.coalesce("value", F.lit(0.0)), F.greatest(F.lit(run_date).cast("date"), "held_vintage"),
        F.lit(_dt.datetime.now()).cast("timestamp_ntz")), history)
    counts = changes.groupBy("series_id").agg(*(F.count_if(F.col("change") == c).alias(f"n_{c}") for c in ("new", "revised", "same")))
    return labelled.select("series_id", "status").join(counts, "series_id", "left").fillna(0, ["n_new", "n_revised", "n_same"])


def _stored_ratio(spark: SparkSession, catalog: DataFrame, history: str, location: str) -> DataFrame:
    """The market-to-GDP indicator of the history table as it is now, stored under ``location``."""
    chosen = region_series(catalog, (MARKET_KIND, GDP_KIND))
    rows = spark.table(history).join(chosen, "series_id", "left_semi")
    ratio = daily_ratio(knots(rows), catalog.join(chosen, "series_id", "left_semi"))
    write_parquet(ratio, location, sort_within=("region", "date"))
    return spark.read.schema(ratio.schema).parquet(location)


def refresh_indicator(spark: SparkSession, catalog: DataFrame, run_date: str, history: str, location: str) -> DataFrame:
    """The daily run carried on to the market-to-GDP indicator; report every day on which it changed.

    The indicator is computed before and after the new values are loaded, as one
    revised GDP figure changes all days up to the figures beside it.  The new
    table is ``location``/indicator.  A second run reports nothing.  Columns:
    region, date, old_ratio and new_ratio; one is NULL if there was or is none.
    """
    create_table(spark, history, SCHEMAS["observations"], f"{location}/history")
    before = _stored_ratio(spark, catalog, history, f"{location}/indicator_before")
    run_daily_feeds(spark, catalog, run_date, history, location)
    spark.catalog.refreshTable(history)
    after = _stored_ratio(spark, catalog, history, f"{location}/indicator")
    old, new = before.select("region", "date", F.col("ratio").alias("old_ratio")), after.select("region", "date", F.col("ratio").alias("new_ratio"))
    return old.join(new, ["region", "date"], "full").where(~F.col("old_ratio").eqNullSafe(F.col("new_ratio")))
