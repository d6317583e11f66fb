"""The public operator set under one roof.

Each name is a DataFrame operation; the jobs in ``macroseries.plans`` are
compositions of these.  Inputs named ``df`` hold observations
(series_id, date, value), one row per series and date unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macroseries.operators import calendar as _cal
from macroseries.operators import forecast as _fc
from macroseries.operators.clean import cast_lenient, dedupe, fill_zero, project, rename
from macroseries.operators.feeds import label_requests as feed_check
from macroseries.operators.history import history_order, lookback_filter
from macroseries.operators.indicators import indicator_ratio
from macroseries.operators.interpolate import interp_ensemble, interp_knn, interp_linear, interp_spline
from macroseries.operators.ordering import top_rows, with_position
from macroseries.operators.setops import except_distinct, union_all
from macroseries.plans.feeds import land_snapshots as snapshot_land
from macroseries.plans.load import load_by_frequency, load_many, merge_literal, merge_new, stage_increment
from macroseries.plans.tables import create_table as table_create
from macroseries.plans.tables import staging_reset, table_append
from macroseries.sources.feeds import csv_scan, feed_fetch
from macroseries.sources.fx import nested_rates_scan, pair_list_scan
from macroseries.streaming.loads import stream_load as load_stream

__all__ = [
    "cast_lenient", "csv_scan", "dedupe", "downsample", "except_distinct", "feed_check",
    "feed_fetch", "fill_zero", "forecast", "impute_mean", "indicator_ratio", "interp_ensemble",
    "interp_knn", "interp_linear", "interp_spline", "load_daily", "load_many", "load_quarterly",
    "load_stream", "lookback_filter", "merge_base", "nested_rates_scan", "pair_list_scan",
    "preview", "project", "rename", "resample_daily", "snapshot_land", "sort_by_date",
    "stage_increment", "staging_reset", "table_append", "table_create", "table_scan",
    "union_all", "with_position",
]


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table as stored (``SELECT *``)."""
    return spark.table(name)


def downsample(df: DataFrame, period: str = "month", how: str = "avg") -> DataFrame:
    """One value per series and period: the average (``avg``) or the close (``close``)."""
    if how == "avg":
        return _cal.downsample_mean(df, period)
    if how == "close":
        return _cal.downsample_close(df, period)
    raise ValueError(f"unknown downsampling: {how}")


def sort_by_date(df: DataFrame) -> DataFrame:
    """History in date order (NULL dates first), with a 1-based position."""
    return with_position(df, history_order())


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in date order with their positions."""
    return top_rows(df, history_order(), n)


def merge_base(staging: DataFrame, base: DataFrame, mode: str = "new") -> DataFrame:
    """Rows to append to history: ``new`` (staged rows history lacks) or
    ``literal`` (staging plus all history, zero-filled, for parity runs)."""
    if mode == "new":
        return merge_new(staging, base)
    if mode == "literal":
        return merge_literal(staging, base)
    raise ValueError(f"unknown merge mode: {mode}")


def load_daily(spark: SparkSession, raw: DataFrame, catalog: DataFrame, history: str,
               staging: str, location: str) -> DataFrame:
    """Full load cycle for the daily series of the catalog."""
    return load_by_frequency(spark, raw, catalog, _cal.DAILY, history, staging, location)


def load_quarterly(spark: SparkSession, raw: DataFrame, catalog: DataFrame, history: str,
                   staging: str, location: str) -> DataFrame:
    """Full load cycle for the quarterly series of the catalog."""
    return load_by_frequency(spark, raw, catalog, _cal.QUARTERLY, history, staging, location)


def resample_daily(df: DataFrame) -> DataFrame:
    """Every calendar day from each series' first to last date; missing days NULL."""
    return _cal.resample_daily(df)


def impute_mean(df: DataFrame) -> DataFrame:
    """Missing values (NULL, NaN, 0.0) replaced by the series mean, flagged ``imputed``."""
    return _cal.impute_mean(df)


def forecast(df: DataFrame, horizon: int = 30, seasons: int = 0) -> DataFrame:
    """Least-squares trend forecast, plus ``seasons`` yearly Fourier pairs when > 0."""
    if seasons:
        return _fc.forecast_seasonal(df, horizon, orders=seasons)
    return _fc.forecast_trend(df, horizon)
