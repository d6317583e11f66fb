"""Structured Streaming versions of the load jobs.

Files land in a folder; each job reads that folder as a stream with a
fixed schema and keeps its progress (and any state) in a checkpoint, so a
stopped job resumes where it left off.  ``trigger(availableNow=True)``
processes what has landed and stops, which is how a scheduled run uses
them; a continuous deployment would use a processing-time trigger.

No watermark is used: snapshots repeat decades-old dates, and a watermark
would drop their revisions as late data.  State therefore grows with the
number of distinct keys, which is bounded by series times calendar days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.functions.parse import decimal_value, iso_date
from macroseries.functions.status import request_status
from macroseries.plans.load import new_observations
from macroseries.plans.tables import create_table, table_append
from macroseries.session import shared_dir
from macroseries.sources.feeds import body_rows
from macroseries.sources.provider import read_feeds
from macroseries.sources.tables import SCHEMAS


def raw_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Landed raw rows as a stream, read with the fixed all-text schema."""
    reader = spark.readStream.schema(SCHEMAS["raw_observations"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_load(spark: SparkSession, landing: str, history: str, checkpoint: str,
                location: str, max_files: int | None = None,
                since: _dt.datetime | None = None) -> DataFrame:
    """Append each micro-batch's new (series_id, date, value) rows to history.

    Every batch cleans its rows (NULL values become 0.0) and subtracts a
    fresh read of history, which includes rows of earlier batches.  If a
    batch is replayed after a failure, the rows it already appended are in
    history and are subtracted, so the load stays exactly-once in effect.
    Returns the rows appended since ``since`` (default: the start of this
    call), so a restarted load can report everything it appended.
    """
    shared_dir(spark)
    since = since or _dt.datetime.now()
    create_table(spark, history, SCHEMAS["observations"], f"{location}/history")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        session.catalog.refreshTable(history)
        new = new_observations(batch, session.table(history)).checkpoint()
        stamp = F.lit(_dt.datetime.now()).cast("timestamp_ntz")
        table_append(new.select("series_id", "date", "value", "vintage_date", stamp), history)

    _run(raw_stream(spark, landing, max_files).writeStream.foreachBatch(append_batch), checkpoint)
    spark.catalog.refreshTable(history)
    stamp = F.lit(since).cast("timestamp_ntz")
    return spark.table(history).where(F.col("loaded_at") >= stamp).select("series_id", "date", "value")


def stream_distinct(spark: SparkSession, landing: str, out: str, checkpoint: str,
                    max_files: int | None = None) -> DataFrame:
    """Emit each distinct typed (series_id, date, value) once to ``out``.

    Seen keys live in the state store of the checkpoint, so repeats in
    later files, and a restart, emit nothing twice.
    """
    typed = raw_stream(spark, landing, max_files).select(
        "series_id", iso_date("date").alias("date"), decimal_value("value").alias("value"))
    distinct = typed.where(F.col("date").isNotNull()).dropDuplicates(["series_id", "date", "value"])
    _run(distinct.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema(distinct.schema).parquet(out)


def _latest(rows: DataFrame) -> DataFrame:
    """The latest row (arrival time, then fetch id, then line number) of every series and date."""
    row = F.struct("arrived_at", "fetch_id", "line_no", "value")
    return rows.groupBy("series_id", "date").agg(F.max(row).alias("_l")).select("series_id", "date", "_l.*")


def stream_latest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """The latest received value of every series and date.

    The latest row per key is a streaming aggregate kept in state.  Each batch
    appends the rows of its keys to ``table`` and leaves the files of earlier
    batches alone; the newest row of a key replaces the others on reading.  A
    batch that is replayed after a failure appends the same rows again, which
    changes nothing.
    """
    typed = raw_stream(spark, landing, max_files).select(
        "series_id", iso_date("date").alias("date"), decimal_value("value").alias("value"),
        "arrived_at", "fetch_id", "line_no").where(F.col("date").isNotNull())

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(table)

    _run(_latest(typed).writeStream.outputMode("update").foreachBatch(append), checkpoint)
    return _latest(spark.read.schema(typed.schema).parquet(table)).select("series_id", "date", "value", "fetch_id")


def stream_fetch_status(spark: SparkSession, requests_landing: str, catalog: DataFrame,
                        table: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Running count of request outcomes per series as the request log streams in.

    The counts are a streaming aggregate (one state row per series and
    status); each batch writes the full, small result table.
    """
    reader = spark.readStream.schema(SCHEMAS["fetch_log"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    headers = catalog.select("series_id", "date_header", "value_header")
    labelled = reader.parquet(requests_landing).join(headers, "series_id", "left").withColumn(
        "status", request_status())
    counts = labelled.groupBy("series_id", "status").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.parquet(table)


def stream_feed_rows(spark: SparkSession, manifest: str, out: str, checkpoint: str, **days: str | int) -> DataFrame:
    """Download the run days not read yet and land the lines of every answer under ``out``.

    ``days`` are the options ``from``, ``until`` and ``groups`` of the feed
    source.  Columns: series_id, run_date, line_no, date, value.  An answer
    without a body gives no line.
    """
    rows = body_rows(read_feeds(spark, manifest, stream=True, **days), "run_date")
    _run(rows.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.schema(rows.schema).parquet(out)
