"""Feed sources: downloading provider CSVs and reading landed files.

A provider serves one series per CSV with a header line (its own names for
date and value).  Downloads run on executors, spread over the manifest by
``mapInPandas``, and return each body or error as data so that one failing
feed never fails the job.  Landed files are read positionally with an
all-text schema; the series id comes from the file's folder.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macroseries.functions.parse import csv_fields

CSV_TEXT_SCHEMA = T.StructType([T.StructField("date", T.StringType()),
                                T.StructField("value", T.StringType())])
#: Bodies that a task holds before it passes them on.
HELD_BODIES = 16
FETCH_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def request_url(feed_url: Column, as_of: Column, lookback_days: Column) -> Column:
    """The feed address with the requested window: ``cosd`` (start) and ``coed`` (end)."""
    start = F.date_sub(as_of, lookback_days)
    sep = F.when(feed_url.contains("?"), F.lit("&")).otherwise(F.lit("?"))
    return F.concat(feed_url, sep, F.lit("cosd="), start.cast("string"), F.lit("&coed="), as_of.cast("string"))


def manifest(catalog: DataFrame, as_of: str, default_days: int = 21900) -> DataFrame:
    """(series_id, url) of every active catalog series for a run on ``as_of``."""
    days = F.coalesce(F.col("lookback_days"), F.lit(default_days))
    return catalog.where(F.col("active")).select(
        "series_id", request_url(F.col("feed_url"), F.lit(as_of).cast("date"), days).alias("url"))


def _fetch_one(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as err:
        return err.code, None, f"HTTP {err.code}"
    except Exception as err:
        return None, None, f"{type(err).__name__}: {err}"


def feed_fetch(requests: DataFrame, timeout: float = 10.0, parallelism: int | None = None,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Download every (series_id, url) and return (series_id, url, http_status, body, error).

    Requests are spread over ``parallelism`` tasks (default: the session's
    default parallelism); each task downloads its share one by one.  The
    columns ``keep`` of a request follow its answer, so that answers need no
    join to be told apart.
    """
    n = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    asked = requests.select("series_id", "url", *keep)
    schema = T.StructType([*FETCH_SCHEMA.fields, *asked.schema.fields[2:]])

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for first in range(0, len(pdf), HELD_BODIES):
                some = pdf.iloc[first : first + HELD_BODIES]
                out = [(sid, url, *_fetch_one(url, timeout)) for sid, url in zip(some["series_id"], some["url"])]
                answers = pd.DataFrame(out, columns=FETCH_SCHEMA.fieldNames()).astype({"http_status": "Int32"})
                yield answers.assign(**{name: some[name].to_numpy() for name in keep})

    return asked.repartition(n).mapInPandas(fetch, schema)


def header_fields(body: Column) -> Column:
    """The fields of a body's first line."""
    return csv_fields(F.split(body, r"\r?\n", 2)[0])


def body_lines(fetched: DataFrame, *keep: str) -> DataFrame:
    """Every line after the header that is not empty: ``keep``, line_no (from 1) and its fields."""
    lines = fetched.where(F.col("body").isNotNull()).select(
        *keep, F.posexplode(F.split(F.col("body"), r"\r?\n")).alias("line_no", "_line"))
    return lines.where((F.col("line_no") > 0) & (F.col("_line") != "")).select(
        *keep, F.col("line_no").cast("int"), csv_fields("_line").alias("fields"))


def text_field(position: Column | int) -> Column:
    """One of ``fields`` by its position from 0; NULL if it is empty or absent."""
    return F.nullif(F.get("fields", position), F.lit(""))


def body_rows(fetched: DataFrame, *keep: str) -> DataFrame:
    """Raw rows of downloaded bodies: one per body line after the header.

    Columns: series_id, ``keep``, line_no (from 1), date, value, the last two as text.
    """
    return body_lines(fetched, "series_id", *keep).select(
        "series_id", *keep, "line_no", text_field(0).alias("date"), text_field(1).alias("value"))


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV with every column kept as text, columns taken by position."""
    return spark.read.schema(CSV_TEXT_SCHEMA).option("header", True).option("enforceSchema", True).csv(path)


def _landed_path() -> Column:
    """The path of a row's file as it was named; Spark gives it encoded like a URL."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def landed_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read every landed CSV under ``root/<series_id>/`` as (series_id, file_name, date, value)."""
    df = csv_scan(spark, f"{root.rstrip('/')}/*/*.csv")
    path = _landed_path()
    return df.select(F.regexp_extract(path, r"([^/]+)/[^/]+$", 1).alias("series_id"),
                     F.regexp_extract(path, r"([^/]+/[^/]+)$", 1).alias("file_name"), "date", "value")


def landed_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Every landed CSV under ``root/<series_id>/`` as one row: series_id, file_name, body.

    A feed file holds one series' requested window, at most one line a day,
    so a whole file is a small value.
    """
    path = _landed_path()
    return spark.read.text(f"{root.rstrip('/')}/*/*.csv", wholetext=True).select(
        F.regexp_extract(path, r"([^/]+)/[^/]+$", 1).alias("series_id"),
        F.regexp_extract(path, r"([^/]+/[^/]+)$", 1).alias("file_name"), F.col("value").alias("body"))
