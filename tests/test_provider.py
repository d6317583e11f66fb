"""Feeds as a data source: a batch and a stream read the same rows."""

from __future__ import annotations

import datetime as dt

import pytest

from macroseries.sources.feeds import body_rows
from macroseries.sources.provider import read_feeds
from macroseries.streaming.loads import stream_feed_rows

SERIES = ["A", "B é", "C"]


@pytest.fixture
def manifest(spark, tmp_path):
    """Made-up answers of three feeds on three days; C doesn't answer on the second."""
    for day in (1, 2, 3):
        (tmp_path / f"2024-05-0{day}").mkdir()
        for k, series in enumerate(SERIES):
            if (day, series) != (2, "C"):
                lines = [f"2024-04-0{d},{day}.{k}{d}" for d in range(1, day + 2)]
                (tmp_path / f"2024-05-0{day}" / f"{k}.csv").write_text("\n".join(["DATE,VALUE", *lines, ""]))
    rows = [(s, f"file://{tmp_path}/{{day}}/{k}.csv") for k, s in enumerate(SERIES)] + [("no address", None)]
    spark.createDataFrame(rows, "series_id string, url string").write.parquet(f"{tmp_path}/manifest")
    return f"{tmp_path}/manifest"


def test_stream_over_restarts_equals_batch(spark, tmp_path, manifest):
    whole = body_rows(read_feeds(spark, manifest, **{"from": "2024-05-01", "until": "2024-05-03", "groups": 2}), "run_date")
    expected = sorted(map(tuple, whole.collect()))
    assert len(expected) == 3 * (2 + 3 + 4) - 3
    assert expected[0] == ("A", dt.date(2024, 5, 1), 1, "2024-04-01", "1.01")
    counts = []
    for until in ("2024-05-01", "2024-05-01", "2024-05-03"):
        landed = stream_feed_rows(spark, manifest, f"{tmp_path}/rows", f"{tmp_path}/progress", **{"from": "2024-05-01", "until": until, "groups": 3})
        counts.append(landed.count())
    assert counts == [6, 6, 24]
    assert sorted(map(tuple, landed.collect())) == expected


def test_failed_download_is_a_row(spark, manifest):
    answers = read_feeds(spark, manifest, **{"from": "2024-05-02", "until": "2024-05-02"})
    failed = answers.where("body is null").collect()
    assert [(r.series_id, r.run_date) for r in failed] == [("C", dt.date(2024, 5, 2))] and failed[0].error
    assert answers.count() == 3


def test_no_days_no_rows(spark, manifest):
    assert read_feeds(spark, manifest, **{"from": "2024-05-02", "until": "2024-05-01"}).collect() == []
