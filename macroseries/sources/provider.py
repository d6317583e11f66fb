"""Provider feeds as a Spark data source, for batch and streaming reads.

Every run day asks each feed of a manifest for its answer on that day.  The
offset of a stream is the last day it has read, so a stopped stream goes on
with the days it missed.  The manifest's addresses name the day (``{day}``),
with which a provider that keeps vintages gives the same answer again when a
day is read once more.
"""

from __future__ import annotations

import datetime as _dt
import zlib
from collections.abc import Iterator

import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from macroseries.sources.feeds import FETCH_SCHEMA, _fetch_one

ANSWER_SCHEMA = T.StructType([T.StructField("run_date", T.DateType()), *FETCH_SCHEMA.fields])
ONE_DAY = _dt.timedelta(days=1)
#: Seconds to wait for a feed's answer.
TIMEOUT = 10.0


class SeriesGroup(InputPartition):
    """The feeds whose series fall into one group, for a range of days."""

    def __init__(self, group: int, first: _dt.date, last: _dt.date) -> None:
        self.group, self.first, self.last = group, first, last


class _Feeds:
    """What batch and streaming reads share: the options, the groups and the downloads."""

    def __init__(self, options: dict[str, str]) -> None:
        self.manifest = options["manifest"]
        self.groups = int(options.get("groups", 8))
        self.first = _dt.date.fromisoformat(options["from"])
        self.until = options.get("until")

    def last_day(self) -> _dt.date:
        return _dt.date.fromisoformat(self.until) if self.until else _dt.datetime.now(_dt.UTC).date()

    def days(self, first: _dt.date, last: _dt.date) -> list[SeriesGroup]:
        return [SeriesGroup(k, first, last) for k in range(self.groups)] if first <= last else []

    def read(self, part: SeriesGroup) -> Iterator[tuple]:
        """Each task picks its own series from the manifest, so no list of feeds passes through the driver."""
        for batch in ds.dataset(self.manifest.removeprefix("file:"), format="parquet").to_batches(columns=["series_id", "url"]):
            for series, address in zip(*(column.to_pylist() for column in batch.columns)):
                if address is None or zlib.crc32((series or "").encode()) % self.groups != part.group:
                    continue
                for k in range((part.last - part.first).days + 1):
                    day = part.first + k * ONE_DAY
                    url = address.replace("{day}", day.isoformat())
                    yield (day, series, url, *_fetch_one(url, TIMEOUT))


class FeedReader(_Feeds, DataSourceReader):
    """All days from ``from`` through ``until``."""

    def partitions(self) -> list[SeriesGroup]:
        return self.days(self.first, self.last_day()) or [SeriesGroup(0, self.first, self.first - ONE_DAY)]


class FeedStreamReader(_Feeds, DataSourceStreamReader):
    """The days after the last one read, through ``until``."""

    def initialOffset(self) -> dict:
        return {"day": (self.first - ONE_DAY).isoformat()}

    def latestOffset(self) -> dict:
        return {"day": max(self.last_day(), self.first - ONE_DAY).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[SeriesGroup]:
        if end["day"] < start["day"]:
            raise ValueError(f"the stream has read through {start['day']} and can't go back to {end['day']}")
        return self.days(_dt.date.fromisoformat(start["day"]) + ONE_DAY, _dt.date.fromisoformat(end["day"]))


class FeedSource(DataSource):
    """Format ``feeds``.

    Options: ``manifest`` (Parquet with series_id and url, in a folder that
    every executor can read), ``from`` (first day), ``until`` (last day;
    without it, today in UTC) and ``groups`` (tasks that share the series).
    Each feed and day gives one row; a failed download has its error and no
    body.  A feed without an address is left out.
    """

    @classmethod
    def name(cls) -> str:
        return "feeds"

    def schema(self) -> T.StructType:
        return ANSWER_SCHEMA

    def reader(self, schema: T.StructType) -> FeedReader:
        return FeedReader(self.options)

    def streamReader(self, schema: T.StructType) -> FeedStreamReader:
        return FeedStreamReader(self.options)


def read_feeds(spark: SparkSession, manifest: str, stream: bool = False, **options: str | int) -> DataFrame:
    """The answers of every feed and day (see ``FeedSource``), as a batch or a stream."""
    spark.dataSource.register(FeedSource)
    reader = spark.readStream if stream else spark.read
    return reader.format("feeds").options(manifest=manifest, **options).load()
