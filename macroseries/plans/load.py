"""Incremental loads: stage what is new, append it, empty staging.

A feed file repeats the whole requested window, so most of its rows are
already in history.  A load cleans the rows, keeps the distinct ones that
history does not hold (one null-safe aggregate over both) and appends only those, so
replaying the same files appends nothing.  The increment is written to the
staging table before anything is appended, which fixes it before history
changes; history is then appended by column position and staging emptied.

History tables use the observations layout (series_id, date, value,
vintage_date, loaded_at); every appended row carries the load's timestamp,
which also identifies the rows one run added.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macroseries.functions.parse import decimal_value, iso_date
from macroseries.operators.clean import clean_rows, fill_zero
from macroseries.operators.current import current_values
from macroseries.operators.feeds import label_requests
from macroseries.operators.setops import except_distinct, union_all
from macroseries.plans.tables import (
    create_table,
    staging_reset,
    table_append,
    write_parquet,
)
from macroseries.sources.tables import HISTORY_SCHEMA, SCHEMAS

OBS = ("series_id", "date", "value")
STAGING_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("vintage_date", T.DateType())])


def stage_increment(raw: DataFrame, history: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """Cleaned raw rows that history does not hold, one per (series_id, date, value).

    Dates must be real yyyy-MM-dd dates; values are parsed leniently and a
    missing value becomes ``fill`` (0.0 as history stores it; None keeps
    NULL).  A value revised since the last load is a new row; trailing
    zeros and outer spaces never make a row new.
    """
    return new_observations(raw, history, fill).select(*OBS)


def new_observations(raw: DataFrame, history: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """The increment with ``vintage_date``, the day its value last arrived.

    The date makes a loaded revision the current value of its date.  Rows
    without ``arrived_at`` count as arriving today.
    """
    arrived = F.to_date("arrived_at") if "arrived_at" in raw.columns else F.current_date()
    rows = clean_rows(raw.withColumn("vintage_date", arrived), fill, ("vintage_date",)).withColumn("_held", F.lit(False))
    held = history.select(*OBS, F.lit(None).cast("date").alias("vintage_date"), F.lit(True).alias("_held"))
    found = rows.unionAll(held).groupBy(*OBS).agg(F.max("vintage_date").alias("vintage_date"), F.max("_held").alias("_held"))
    return found.where(~F.col("_held")).drop("_held")


def merge_new(staging: DataFrame, history: DataFrame) -> DataFrame:
    """Rows to append: staged rows history lacks, so a replay appends nothing."""
    return except_distinct(staging, history)


def merge_literal(staging: DataFrame, history: DataFrame) -> DataFrame:
    """Rows the classic merge appends: all staging plus all history, values zero-filled.

    Appending them doubles history on every run; kept for parity runs.
    """
    return union_all(staging, fill_zero(history.select(*OBS)))


def ensure_tables(spark: SparkSession, history: str, staging: str, location: str) -> None:
    """Create the history and staging tables under ``location`` if absent."""
    create_table(spark, history, SCHEMAS["observations"], f"{location}/history")
    create_table(spark, staging, STAGING_SCHEMA, f"{location}/staging")


def _stamp(df: DataFrame, loaded_at: _dt.datetime) -> DataFrame:
    return df.select(*OBS, "vintage_date", F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"))


def load_cycle(spark: SparkSession, raw: DataFrame, history: str, staging: str, location: str,
               fill: float | None = 0.0) -> DataFrame:
    """One full load: create tables, stage, append, empty staging.

    Returns the rows this run appended (series_id, date, value).
    """
    ensure_tables(spark, history, staging, location)
    increment = new_observations(raw, spark.table(history), fill)
    increment.write.insertInto(staging, overwrite=True)
    loaded_at = _dt.datetime.now()
    table_append(_stamp(spark.table(staging), loaded_at), history)
    staging_reset(spark, staging)
    return appended_rows(spark, history, loaded_at)


def appended_rows(spark: SparkSession, history: str, loaded_at: _dt.datetime) -> DataFrame:
    """The rows one load appended, found by their load timestamp."""
    stamp = F.lit(loaded_at).cast("timestamp_ntz")
    return spark.table(history).where(F.col("loaded_at") == stamp).select(*OBS)


def load_by_frequency(spark: SparkSession, raw: DataFrame, catalog: DataFrame, frequency: str,
                      history: str, staging: str, location: str) -> DataFrame:
    """Load cycle over the landed files of every series of one frequency."""
    chosen = catalog.where(F.col("frequency") == frequency).select("series_id")
    return load_cycle(spark, raw.join(chosen, "series_id", "left_semi"), history, staging, location)


def load_many(spark: SparkSession, catalog: DataFrame, fetch_log: DataFrame, raw: DataFrame,
              history: str, staging: str, location: str) -> DataFrame:
    """Load every active series in one job, from good files only.

    Every request is labelled and the labels are written as a status
    table (``location``/status); raw rows of any request that is not ``ok``
    are skipped, so one bad feed never blocks the others.
    """
    labelled = label_requests(fetch_log, catalog).select(
        "fetch_id", "series_id", "run_date", "requested_at", "http_status", "status")
    write_parquet(labelled, f"{location}/status", mode="overwrite")
    status = spark.read.parquet(f"{location}/status")
    good = status.where(F.col("status") == "ok").select("series_id", "fetch_id")
    active = catalog.where(F.col("active")).select("series_id")
    rows = raw.join(good, ["series_id", "fetch_id"], "left_semi").join(active, "series_id", "left_semi")
    return load_cycle(spark, rows, history, staging, location)


def append_increment(spark: SparkSession, raw: DataFrame, history: str, staging: str,
                     location: str) -> DataFrame:
    """Append the staged increment to a positional (series_id, date, value)
    history table and return the whole resulting history."""
    create_table(spark, history, HISTORY_SCHEMA, f"{location}/history")
    create_table(spark, staging, HISTORY_SCHEMA, f"{location}/staging")
    stage_increment(raw, spark.table(history)).write.insertInto(staging, overwrite=True)
    table_append(spark.table(staging), history)
    staging_reset(spark, staging)
    return spark.table(history)


def literal_merge_run(spark: SparkSession, raw: DataFrame, history: str, location: str) -> DataFrame:
    """Parity run of the classic merge into a positional history table.

    The rows (staging plus zero-filled history) are checkpointed before the
    append, because they are read from the table being appended to.
    Returns the appended rows; a second run appends again.
    """
    create_table(spark, history, HISTORY_SCHEMA, f"{location}/history")
    table = spark.table(history)
    rows = merge_literal(stage_increment(raw, table), table).checkpoint()
    table_append(rows, history)
    return rows


def replay_changes(raw: DataFrame, fetch_log: DataFrame, history: DataFrame,
                   applied: DataFrame | None = None) -> DataFrame:
    """Revision-aware replay: the value changes landed files bring, in order.

    The state of each (series_id, date) starts from history's current value.
    Files are taken by arrival time then fetch id; within a file the row
    with the highest line number counts.  A row is a change when its value
    differs from the state (NULL differs from a number; no state counts as
    different).  Files listed in ``applied`` (series_id, fetch_id) are
    skipped, so a replay yields nothing.  Output: series_id, date, value,
    vintage_date (the file's run date), fetch_id, position (the delivery's
    place among those of its date).

    The replay is a ``lag`` over each (series_id, date): its window holds
    the deliveries of one observation, never a whole series.
    """
    typed = raw.select("series_id", "fetch_id", "line_no",
                       iso_date("date").alias("date"), decimal_value("value").alias("value"))
    typed = typed.where(F.col("date").isNotNull())
    if applied is not None:
        typed = typed.join(applied, ["series_id", "fetch_id"], "left_anti")
    per_file = typed.groupBy("series_id", "fetch_id", "date").agg(
        F.max(F.struct("line_no", "value")).alias("_last"))
    arrivals = raw.groupBy("series_id", "fetch_id").agg(F.max("arrived_at").alias("arrived_at"))
    rows = per_file.join(arrivals, ["series_id", "fetch_id"]).select(
        "series_id", "date", F.col("_last.value").alias("value"), "fetch_id", "arrived_at",
        F.lit(1).alias("_src"))
    start = current_values(history).select(
        "series_id", "date", "value", F.lit(None).cast("bigint").alias("fetch_id"),
        F.lit(None).cast("timestamp_ntz").alias("arrived_at"), F.lit(0).alias("_src"))
    w = Window.partitionBy("series_id", "date").orderBy("_src", "arrived_at", "fetch_id")
    prev = F.lag(F.struct(F.col("value").alias("v"))).over(w)
    seq = start.unionByName(rows).withColumn("_prev", prev).withColumn("position", F.row_number().over(w))
    changed = seq.where((F.col("_src") == 1) & (
        F.col("_prev").isNull() | ~F.col("value").eqNullSafe(F.col("_prev.v"))))
    run_dates = fetch_log.select("fetch_id", F.col("run_date").alias("vintage_date")).dropDuplicates(["fetch_id"])
    return changed.join(run_dates, "fetch_id", "left").select(
        "series_id", "date", "value", "vintage_date", "fetch_id", "position")


LEDGER_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("run_stamp", T.TimestampNTZType()), T.StructField("n_changes", T.LongType()),
])


#: In place of a number of changes, marks the ledger row that closes a run.
RUN_CLOSED = -1


def applied_files(spark: SparkSession, history: str, ledger: str) -> DataFrame:
    """(series_id, fetch_id) of files whose replay run completed.

    A run writes its ledger rows first (with its stamp and the number of
    rows it will append), then its history rows (stamped within the same
    second) and last a ledger row that closes it.  A run without that row
    counts as complete when history holds all its rows, so files of a run
    that died before its history append are replayed, and a history rewritten
    later changes nothing for closed runs.
    """
    entries = spark.table(ledger)
    closed = entries.where(F.col("n_changes") == RUN_CLOSED).select("run_stamp")
    entries = entries.where(F.col("n_changes") != RUN_CLOSED)
    runs = entries.select("run_stamp", "n_changes").distinct().join(closed, "run_stamp", "left_anti")
    landed = (spark.table(history).withColumn("loaded_at", F.date_trunc("second", "loaded_at").cast("timestamp_ntz")).join(runs.select(F.col("run_stamp").alias("loaded_at")), "loaded_at",
                                        "left_semi")
              .groupBy("loaded_at").agg(F.count(F.lit(1)).alias("_landed")))
    done = (runs.join(landed, F.col("run_stamp") == F.col("loaded_at"), "left")
            .where((F.col("n_changes") == 0) | (F.coalesce(F.col("_landed"), F.lit(0)) == F.col("n_changes")))
            .select("run_stamp").unionAll(closed))
    return entries.join(done, "run_stamp", "left_semi").select("series_id", "fetch_id").distinct()


def vintage_replay_run(spark: SparkSession, raw: DataFrame, fetch_log: DataFrame, history: str,
                       ledger: str, location: str) -> DataFrame:
    """Replay landed files into history with vintages; returns this run's appends.

    Files of completed runs (see ``applied_files``) are skipped, so a replay
    appends nothing.  The changes are checkpointed before anything is
    written because they are computed from the history being appended to;
    the ledger rows go first, then the history rows, so a run that dies in
    between is redone rather than doubled.
    """
    create_table(spark, history, SCHEMAS["observations"], f"{location}/history")
    create_table(spark, ledger, LEDGER_SCHEMA, f"{location}/ledger")
    applied = applied_files(spark, history, ledger).checkpoint()
    changes = replay_changes(raw, fetch_log, spark.table(history), applied).checkpoint()
    n_changes = changes.count()
    run_stamp = _dt.datetime.now().replace(microsecond=0)
    new_files = raw.select("series_id", "fetch_id").distinct().join(applied, ["series_id", "fetch_id"], "left_anti")
    table_append(new_files.select("series_id", "fetch_id", F.lit(run_stamp).cast("timestamp_ntz"),
                                  F.lit(n_changes).cast("bigint")), ledger)
    # Later deliveries of a date get a later time, so that the last one is current.
    loaded_at = F.timestamp_add("MICROSECOND", F.col("position"), F.lit(run_stamp).cast("timestamp_ntz"))
    table_append(changes.select(*OBS, "vintage_date", loaded_at), history)
    table_append(spark.createDataFrame([(None, None, run_stamp, RUN_CLOSED)], LEDGER_SCHEMA), ledger)
    return changes.drop("position")


def current_updates(raw: DataFrame, history: DataFrame) -> DataFrame:
    """One value per (series_id, date): the latest arrived raw row, else history.

    Columns: series_id, date, value, source ('raw' or 'history').
    """
    typed = raw.select("series_id", iso_date("date").alias("date"), decimal_value("value").alias("value"),
                       "arrived_at", "fetch_id", "line_no").where(F.col("date").isNotNull())
    latest = typed.groupBy("series_id", "date").agg(
        F.max(F.struct("arrived_at", "fetch_id", "line_no", "value")).alias("_r"))
    from_raw = latest.select("series_id", "date", F.col("_r.value").alias("value"),
                             F.lit("raw").alias("source"))
    from_history = (current_values(history).join(from_raw, ["series_id", "date"], "left_anti")
                    .select("series_id", "date", "value", F.lit("history").alias("source")))
    return from_raw.unionByName(from_history)


def upsert_by_key(updates: DataFrame, location: str, keys=("series_id", "date")) -> DataFrame:
    """Upsert rows into a Parquet table partitioned by year of ``date``.

    Only the years the updates touch are rewritten (dynamic partition
    overwrite).  The merged rows are checkpointed first, since the table
    being replaced is one of their inputs.  Applying the same updates twice
    leaves the table unchanged.
    """
    spark = updates.sparkSession
    updates = updates.withColumn("year", F.year("date"))
    try:
        existing = spark.read.schema(updates.schema).parquet(location)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None
    if existing is not None:
        years = updates.select("year").distinct()
        kept = (existing.join(years, "year", "left_semi")
                .join(updates.select(*keys), list(keys), "left_anti"))
        merged = updates.unionByName(kept.select(*updates.columns)).checkpoint()
    else:
        merged = updates
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(location))
    return spark.read.schema(updates.schema).parquet(location).drop("year")
