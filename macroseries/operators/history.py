"""Operators over the history table itself: windows, audits and repairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("series_id", "date", "value", "vintage_date", "loaded_at")


def history_order() -> list[Column]:
    """Date order for inspection: NULL dates first, then series, value (NULL
    first, NaN last), vintage (NULL first) and load time."""
    return [F.col("date").asc_nulls_first(), F.col("series_id").asc_nulls_first(),
            F.col("value").asc_nulls_first(), F.col("vintage_date").asc_nulls_first(),
            F.col("loaded_at").asc_nulls_first()]


def lookback_filter(history: DataFrame, as_of: str, days) -> DataFrame:
    """Rows dated within ``days`` days before ``as_of``, both ends included.

    ``days`` is a number or a column (for example the catalog's
    lookback_days); 21,900 days is the classic 60 x 365-day window, which
    is not 60 calendar years.  Rows with NULL date are dropped.
    """
    as_of_col = F.lit(as_of).cast("date")
    days_col = days if isinstance(days, Column) else F.lit(int(days))
    return history.where(F.col("date").between(F.date_sub(as_of_col, days_col), as_of_col))


def duplicate_audit(history: DataFrame) -> DataFrame:
    """Per series: rows, exact copies, and copies differing only in loaded_at.

    The rows of a series and date are put in order once, so that copies follow
    each other and are told by the row before.  A task holds its rows only for
    that sort, and a hot series still spreads over many tasks by its dates.
    """
    row = F.struct("value", "vintage_date")
    in_order = Window.partitionBy("series_id", "date").orderBy("value", "vintage_date", "loaded_at")
    compared = history.select(
        "series_id", F.lag(row).over(in_order).eqNullSafe(row).alias("_copy"),
        F.lag("loaded_at").over(in_order).eqNullSafe(F.col("loaded_at")).alias("_same_load"))
    return compared.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_copy") & F.col("_same_load")).alias("n_exact_copies"),
        F.count_if(F.col("_copy") & ~F.col("_same_load")).alias("n_reappended"))


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per (series_id, date, value, vintage_date), earliest loaded_at.

    Rows without a date are dropped; revisions (several values for one
    date) all stay.
    """
    return (history.where(F.col("date").isNotNull())
            .groupBy("series_id", "date", "value", "vintage_date")
            .agg(F.min("loaded_at").alias("loaded_at"))
            .select(*HISTORY_COLUMNS))


def distinct_with_year(history: DataFrame) -> DataFrame:
    """Distinct dated rows over all columns plus their calendar year."""
    return (history.where(F.col("date").isNotNull()).select(*HISTORY_COLUMNS).dropDuplicates()
            .withColumn("year", F.year("date")))
