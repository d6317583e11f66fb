"""Spark jobs for economic and market time series.

The package ingests provider CSV feeds for many series at once, loads only
new or revised observations into a history table, repairs and aligns series
on a calendar, and derives indicators and forecasts.  Every job is a
DataFrame plan keyed by ``series_id`` so that the work spreads over a
cluster as the number of series and files grows.

Layout:

* ``functions``  column expressions (strict parsing, request status)
* ``sources``    fixed-schema readers for tables, CSV feeds and rate files
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      complete jobs over a data folder, including table writes
* ``streaming``  Structured Streaming versions of the load jobs
"""

__version__ = "0.1.0"
